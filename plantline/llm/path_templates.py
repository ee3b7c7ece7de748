"""URL filter: host rules first, then a tree of path templates per host.

Pages that a rule covers are labelled by it and teach the tree; the other pages
are judged by it.  A page's path becomes a template level by level from the
root.  Segments that are numbers or long mixed codes are variable and become
``*`` at once.  Of the others, a branch keeps its name only if its labels differ
significantly from those of all branches under the same parent, on its host or
over all hosts; branches that are statistically alike merge into ``*``.

A template is blocked when its purity, the smoothed share of blocked pages among
its labelled pages, passes one half.  Smoothing pulls a template towards the same
path over all hosts, so that hosts without labels profit from what others taught,
and a path towards its parent.  Where the branches of a parent differ, the parent
says nothing about one without labels, which starts from one half.

A null url, or one without ``://``, has an empty host and path and forms its own
host.  Rows that repeat a page id are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.saved import saved

# (host, start of the path, verdict): a rule covers its host and all subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Standard errors by which a branch must differ from its siblings to keep its name.
DIFFERS = 3.0
# Labelled pages that a parent's purity counts for.
PRIOR = 4.0
_VARIABLE = r"^[0-9]+([.][A-Za-z]+)?$|^(?=.*[0-9])[A-Za-z0-9_-]{12,}$"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; ASCII letters lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the url, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start)
        found = F.when(covers, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_pages(pages: DataFrame, url_col: str = "url", rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Every page with its verdict.

    Columns: ``row`` (the input row), ``host``, ``path``, ``rule``, ``verdict``,
    ``template`` and ``purity`` (the smoothed share of blocked pages).
    """
    urls = pages.select(F.struct("*").alias("row"), F.col(url_col).alias("url"))
    parsed = urls.select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parsed.withColumn("found", rule_of(F.col("host"), F.col("path"), rules)).withColumn("route", _route(F.col("path")))

    templates = _templates(ruled)
    judged = ruled.join(templates, ["host", "route"])
    return judged.select(
        "row",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("purity") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )


def _route(path: Column) -> Column:
    """The segments of a path with numbers and codes as ``*``."""
    segments = F.split(F.btrim(path, F.lit("/")), "/")
    return F.transform(segments, lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s))


def _templates(ruled: DataFrame) -> DataFrame:
    """Template and purity of every route of every host.

    Pages are counted per route first, so all that follows works on distinct
    routes and on sums that combine before they are shuffled.
    """
    blocked = F.coalesce((F.col("found.verdict") == "block").cast("long"), F.lit(0))
    counted = ruled.groupBy("host", "route").agg(
        F.count(F.lit(1)).alias("pages"), F.count("found").alias("n"), F.sum(blocked).alias("b")
    )
    routes = saved(counted, "url-routes")

    # Every node of the tree is a start of a route, known by its hash; its parent is one segment shorter.
    def start(length: Column) -> Column:
        return F.xxhash64(F.slice("route", F.lit(1), length))

    steps = routes.select("*", F.posexplode("route").alias("level", "segment"))
    steps = steps.withColumn("above", start(F.col("level"))).withColumn("node", start(F.col("level") + 1))
    on_host = steps.where("n > 0").groupBy("host", "above", "node").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    anywhere = on_host.groupBy("above", "node").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    differs_here = _differing(on_host, ["host", "above"]).where("differs").select("host", "node", F.lit(True).alias("here"))
    usual = _differing(anywhere, ["above"]).select("node", F.col("n").alias("all_n"), F.col("b").alias("all_b"), F.col("differs").alias("there"))
    unlike = usual.where("there").join(anywhere.select("above", "node"), "node").select("above", F.lit(True).alias("unlike")).distinct()

    known = steps.join(differs_here, ["host", "node"], "left").join(usual, "node", "left").join(unlike, "above", "left")
    name = F.when(F.coalesce("here", F.lit(False)) | F.coalesce("there", F.lit(False)), F.col("segment")).otherwise("*")
    step = F.struct(
        "level",
        name.alias("name"),
        F.coalesce("all_n", F.lit(0)).alias("n"),
        F.coalesce("all_b", F.lit(0)).alias("b"),
        F.coalesce("unlike", F.lit(False)).alias("unlike"),
    )
    walked = known.groupBy("host", "route").agg(F.array_sort(F.collect_list(step)).alias("steps"))  # one for each segment
    share = F.aggregate("steps", F.lit(0.5), lambda above, s: _smoothed(s["b"], s["n"], F.when(s["unlike"], 0.5).otherwise(above)))
    template = F.concat(F.lit("/"), F.array_join(F.col("steps")["name"], "/"))
    routes = routes.join(walked.select("host", "route", template.alias("template"), share.alias("usual")), ["host", "route"])

    prior = F.sum(F.col("usual") * F.col("pages")) / F.sum("pages")
    purity = routes.groupBy("host", "template").agg(_smoothed(F.sum("b"), F.sum("n"), prior).alias("purity"))
    return routes.join(purity, ["host", "template"]).select("host", "route", "template", "purity")


def _smoothed(blocked: Column, labelled: Column, prior: Column) -> Column:
    return (blocked + PRIOR * prior) / (labelled + PRIOR)


def _differing(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Nodes with whether their share of blocked pages differs from that of all nodes of their parent.

    The margin is Bernstein's, which holds for a few pages too.
    """
    siblings = nodes.groupBy(*parent).agg((F.sum("b") / F.sum("n")).alias("share"))
    share, n = F.col("share"), F.col("n")
    margin = DIFFERS * F.sqrt(share * (1 - share) / n) + DIFFERS**2 / (3 * n)
    return nodes.join(siblings, parent).withColumn("differs", F.abs(F.col("b") / n - share) > margin)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_pages(pages).select("row.page_id", "host", "path", "rule", "verdict", "template", "purity")

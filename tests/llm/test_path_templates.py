"""Templates and purities of URL paths against a plain version over dictionaries."""

import math
import random
from collections import defaultdict

import pytest

from plantline.llm import path_templates


def _judge(urls):
    """(template, purity) per url, for paths whose segments are all names."""
    split = [url.split("://")[1].split("/", 1) for url in urls]
    pages = [(host, tuple(path.split("/")), _rule(host, path)) for host, path in split]
    here, there = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for host, route, rule in pages:
        for end in range(len(route) + 1 if rule else 0):
            for count in (here[host, route[:end]], there[route[:end]]):
                count[0] += 1
                count[1] += rule == "block"

    def differs(node, parent):
        (n, b), (all_n, all_b) = node, parent
        share = all_b / all_n if all_n else 0
        return n > 0 and abs(b / n - share) > 3 * math.sqrt(share * (1 - share) / n) + 3 / n

    unlike = {node[:-1] for node in list(there) if node and differs(there[node], there[node[:-1]])}
    found, sums = [], defaultdict(lambda: [0, 0, 0, 0])
    for host, route, rule in pages:
        names, usual = [], 0.5
        for end in range(1, len(route) + 1):
            node, above = route[:end], route[: end - 1]
            named = differs(here[host, node], here[host, above]) or differs(there[node], there[above])
            names.append(node[-1] if named else "*")
            usual = (there[node][1] + 4 * (0.5 if above in unlike else usual)) / (there[node][0] + 4)
        found.append((host, "/" + "/".join(names)))
        for i, x in enumerate((1, usual, rule is not None, rule == "block")):
            sums[found[-1]][i] += x
    purity = {t: (b + 4 * usual / pages) / (n + 4) for t, (pages, usual, n, b) in sums.items()}
    return [(t[1], round(purity[t], 9)) for t in found]


def _rule(host, path):
    if host.endswith("a.com"):
        return "block" if path.startswith("x/bad") else "allow"
    return None


RULES = [("a.com", "/", "allow"), ("a.com", "/x/bad", "block")]


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_match_plain_version(spark, seed):
    rng = random.Random(seed)
    hosts = ["a.com", "a.com", "w.a.com", "b.net", "c.net"]
    urls = [f"x://{rng.choice(hosts)}/" + "/".join([rng.choice("xy"), *rng.choices(["bad", "good", "new"], k=rng.randrange(1, 6))]) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["row"]["page_id"]: (r["template"], round(r["purity"], 9)) for r in path_templates.judge_pages(rows, rules=RULES).collect()}
    assert [got[i] for i in range(len(urls))] == _judge(urls)


def test_fifth_segment_decides(spark):
    urls = [f"x://{host}/a/b/c/d/{last}/{i}" for host in ("a.com", "b.net") for last in ("bad", "good") for i in range(40)]
    rules = [("a.com", "/", "allow"), ("a.com", "/a/b/c/d/bad", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = path_templates.judge_pages(pages, rules=rules).where("rule IS NULL").collect()
    assert {(r["template"], r["verdict"]) for r in rows} == {("/*/*/*/*/bad/*", "block"), ("/*/*/*/*/good/*", "allow")}


def test_no_pages(spark):
    assert path_templates.judge_pages(spark.createDataFrame([], "url string, host string")).count() == 0

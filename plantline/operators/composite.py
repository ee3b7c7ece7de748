"""Records that hold several measurements, any of them possibly null.

A record's schema names the measurements it has; versions of a topic's schema may
differ in them.  Records stay one row each, with a column per measurement of any
version, until readings or messages are made of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions import avro
from plantline.operators import means, publish
from plantline.sources.registry import Registry


def _measurement(path: tuple[str, ...]) -> str | None:
    return path[1] if len(path) == 2 and path[0] == "data" else None


def measurements(registry: Registry, topics) -> dict[str, list[int]]:
    """Ids of the schemas that have each measurement."""
    found: dict[str, list[int]] = {}
    for schema_id, entry in sorted(registry.for_subjects(f"{t}-value" for t in topics).items()):
        for leaf in entry.fields:
            name = _measurement(leaf.path)
            if name and leaf.type != "union":
                found.setdefault(name, []).append(schema_id)
    return found


def column_of(measurement: str) -> str:
    return f"data_{measurement}"


def fields(registry: Registry, topics) -> dict[str, tuple]:
    """What to decode: time, label and every measurement."""
    out = {"ts_s": (avro.slot_of(("timestamp",)), "l"), "label": (avro.slot_of(("label",)), "s")}
    return out | {column_of(m): (avro.slot_of(("data", m)), "d") for m in measurements(registry, topics)}


def flat_readings(records: DataFrame, registry: Registry, topics) -> DataFrame:
    """One row per record and measurement that its schema has; null where the record has no value."""
    each = [
        F.when(F.col("schema_id").isin(ids), F.struct(F.lit(m).alias("measurement"), F.col(column_of(m)).alias("value")))
        for m, ids in measurements(registry, topics).items()
    ]
    rows = records.select("*", F.explode(F.filter(F.array(*each), lambda m: m.isNotNull())).alias("m"))
    return rows.select("topic", "partition", "offset", "m.measurement", "key", F.col("schema_id").cast("int").alias("schema_id"), "label", "ts_s", "m.value")


def window_means(records: DataFrame, registry: Registry, topics) -> DataFrame:
    """Per topic, label and window the number of records and the mean of each measurement's values."""
    ends = means.window_ends(F.col("ts_s"), means.MEAN_WINDOW_S, means.MEAN_SLIDE_S)
    rows = records.where("label IS NOT NULL").withColumn("window_end", F.explode(ends))
    averages = [F.avg(column_of(m)).cast("float").alias(column_of(m)) for m in measurements(registry, topics)]
    return rows.groupBy("topic", "label", "window_end").agg(F.count(F.lit(1)).cast("int").alias("n"), *averages)


def mean_messages(windows: DataFrame, registry: Registry, topics, suffix: str = "Mean") -> DataFrame:
    """Window means as messages on ``<topic>Mean``, keyed by the window end text."""
    entries = {f"{t}{suffix}": registry.latest(f"{t}{suffix}-value") for t in topics}

    def value(path: tuple[str, ...]) -> Column:
        known = {("data", "label"): "label", ("data", "timestamp"): "window_end", ("count",): "n"}
        name = known.get(path, column_of(path[-1]))
        return F.col(name) if name in windows.columns else F.lit(None).cast("float")

    def values(_, entry):
        return {".".join(leaf.path): value(leaf.path) for leaf in entry.fields}

    topic = F.concat("topic", F.lit(suffix))
    key = F.col("window_end").cast("string").cast("binary")
    return windows.select(topic.alias("topic"), key.alias("key"), publish.encode_by_topic(topic, entries, values).alias("value"))

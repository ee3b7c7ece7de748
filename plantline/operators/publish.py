"""Encode job results into keyed, schema-framed topic messages.

Each output topic has a registry subject; messages are framed with the id of
the subject's latest version and its Avro binary body, built as column
expressions (``plantline.functions.avro``).  One projection encodes all
topics of a job, choosing the schema per row by topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions import avro
from plantline.sources.registry import Registry, SchemaEntry

MESSAGE_COLUMNS = ["topic", "key", "value"]


def encode_by_topic(
    topic: Column, entries: dict[str, SchemaEntry], values_for: Callable[[str, SchemaEntry], dict[str, Column]]
) -> Column:
    """Framed value per row: the schema of the row's output topic."""
    out = None
    for name, entry in entries.items():
        body = avro.frame(entry.schema_id, avro.encode_record(entry.schema, values_for(name, entry)))
        out = F.when(topic == name, body) if out is None else out.when(topic == name, body)
    return out


def _fill(entry: SchemaEntry, rule: Callable[[tuple[str, ...]], Column]) -> dict[str, Column]:
    return {".".join(leaf.path): rule(leaf.path) for leaf in entry.fields}


def reencode_readings(readings: DataFrame, registry: Registry, topics) -> DataFrame:
    """Readings rewritten in the latest schema of ``<topic>-value``."""
    entries = {t: registry.latest(f"{t}-value") for t in topics}

    def values(_, entry):
        def rule(path):
            if path == ("timestamp",):
                return F.col("ts_s")
            if path == ("label",):
                return F.col("label")
            return F.col("value")

        return _fill(entry, rule)

    value = encode_by_topic(F.col("topic"), entries, values)
    return readings.select("topic", "partition", "offset", "key", value.alias("value"))


def _mean_values(_, entry):
    def rule(path):
        if path == ("data", "label"):
            return F.col("label")
        if path == ("data", "timestamp"):
            return F.col("window_end")
        if path == ("count",):
            return F.col("n")
        return F.col("mean")

    return _fill(entry, rule)


def _mean_value(registry: Registry, suffix: str) -> Column:
    entries = {f"{s}{suffix}": registry.latest(f"{s}{suffix}-value") for s in _subjects(registry, suffix)}
    return encode_by_topic(F.concat(F.col("topic"), F.lit(suffix)), entries, _mean_values)


def mean_messages(means: DataFrame, registry: Registry, suffix: str = "Mean") -> DataFrame:
    """Mean rows as messages on ``<sensor>Mean``, keyed by the window end text."""
    return means.select(
        F.concat(F.col("topic"), F.lit(suffix)).alias("topic"),
        F.col("window_end").cast("string").cast("binary").alias("key"),
        _mean_value(registry, suffix).alias("value"),
    )


def label_topic_messages(means: DataFrame, registry: Registry, postfix: Column, suffix: str = "Mean") -> DataFrame:
    """The same mean messages addressed to one topic per label: ``<label><postfix>``."""
    return means.select(
        F.concat(F.col("label"), postfix).alias("topic"),
        F.col("window_end").cast("string").cast("binary").alias("key"),
        _mean_value(registry, suffix).alias("value"),
    )


def alert_messages(alert_records: DataFrame, registry: Registry, topic: str = "events") -> DataFrame:
    """Alert records as messages on ``events``, keyed by the title."""
    entry = registry.latest(f"{topic}-value")

    def rule(path):
        return {("title",): F.col("title"), ("timestamp",): F.col("day"), ("is_alert",): F.col("is_alert")}[path]

    body = avro.frame(entry.schema_id, avro.encode_record(entry.schema, _fill(entry, rule)))
    return alert_records.select(F.lit(topic).alias("topic"), F.col("title").cast("binary").alias("key"), body.alias("value"))


def augmented_messages(records: DataFrame, registry: Registry, suffix: str = "Augumented") -> DataFrame:
    """Fanned-out scored records as messages on ``<sensor>Augumented``, keyed by label."""
    sensors = list(_subjects(registry, suffix))
    entries = {f"{s}{suffix}": registry.latest(f"{s}{suffix}-value") for s in sensors}

    def values(_, entry):
        def rule(path):
            if path == ("label",):
                return F.col("label")
            if path == ("timestamp",):
                return F.col("timestamp")
            if path == ("predictedState",):
                return F.col("predicted_state")
            return F.col("measurement")

        return _fill(entry, rule)

    df = records.withColumn("_out", F.concat(F.col("sensor"), F.lit(suffix)))
    return df.select(
        F.col("_out").alias("topic"),
        F.col("label").cast("binary").alias("key"),
        encode_by_topic(F.col("_out"), entries, values).alias("value"),
    )


def _subjects(registry: Registry, suffix: str):
    """Sensor names with an output subject ``<sensor><suffix>-value``."""
    tail = f"{suffix}-value"
    return sorted({e.subject[: -len(tail)] for e in registry.entries.values() if e.subject.endswith(tail)})

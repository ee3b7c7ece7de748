"""Validate and decode raw topic records into flat readings.

Every record of a sensor topic ends in exactly one of two places: the decoded
readings, or the quarantine with the first reason it fails.  Validation and
decoding are one projection over the scan (see ``plantline.functions.avro``);
the only shuffle is the removal of verbatim repeats of a broker record, keyed
by its identity ``(topic, partition, offset)``, which is uniformly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions import avro
from plantline.sources.registry import Registry, SchemaEntry
from plantline.sources.tables import REACTOR_TOPICS, SENSOR_TOPICS

IDENTITY = ["topic", "partition", "offset"]

# Quarantine reasons in the order they are checked.
REASONS = ("null_value", "short_value", "bad_magic", "unknown_schema", "wrong_subject", "malformed")


def header_schema_id(value: Column) -> Column:
    """Bytes 2-5 of a framed value as an unsigned big-endian integer."""
    return F.conv(F.hex(value.substr(2, 4)), 16, 10).cast("long")


def _case(key: Column, mapping: dict, default=None) -> Column:
    out = None
    for k, v in mapping.items():
        cond = key == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default)) if default is not None else out


def _layouts(entries: dict[int, SchemaEntry]) -> tuple[dict[int, list], dict[int, int]]:
    """Distinct leaf layouts and the layout index of each schema id."""
    shapes: dict[tuple, int] = {}
    layout_of: dict[int, int] = {}
    for sid, e in sorted(entries.items()):
        sig = e.fields
        if sig not in shapes:
            shapes[sig] = len(shapes)
        layout_of[sid] = shapes[sig]
    layouts = {idx: list(sig) for sig, idx in shapes.items()}
    return layouts, layout_of


READING_FIELDS = {
    "ts_s": (avro.slot_of(("timestamp",)), "l"),
    "label": (avro.slot_of(("label",)), "s"),
    "value": (avro.slot_under(("data",), 0), "d"),
}

REACTOR_FIELDS = {
    "ts_s": (avro.slot_of(("timestamp",)), "l"),
    "label": (avro.slot_of(("label",)), "s"),
    "n2": (avro.slot_of(("data", "n2")), "d"),
    "h2": (avro.slot_of(("data", "h2")), "d"),
    "nh3": (avro.slot_of(("data", "nh3")), "d"),
}


def classify_records(
    messages: DataFrame,
    registry: Registry,
    topics=SENSOR_TOPICS,
    fields=READING_FIELDS,
    keep=("key", "arrival", "headers"),
    keep_raw: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Every record of ``topics``, once, with its ``reason`` (null when valid).

    Valid records carry the decoded ``fields``; the schema is the one the
    record's own id names, which must belong to subject ``<topic>-value``.
    ``keep_raw`` adds the stored bytes as ``raw_value``.

    Verbatim repeats (same topic, partition, offset) are removed right after
    decoding, unless the records come from a source without any (``distinct``
    false).  Removing repeats here also stops Catalyst from pushing later filters
    on decoded fields into the decode projections, where inlining would multiply
    the expression tree.
    """
    topics = list(topics)
    subjects = [f"{t}-value" for t in topics]
    entries = registry.for_subjects(subjects)
    all_ids = {sid: e.subject for sid, e in registry.entries.items()}
    layouts, layout_of = _layouts(entries)

    v = F.col("value")
    raw = ["topic", "partition", "offset", "key", "value", "timestamp"]
    if "headers" in keep:
        raw.append("headers")
    df = messages.where(F.col("topic").isin(topics)).select(*raw)
    df = df.select(
        *[c for c in raw if c != "timestamp"],
        F.col("timestamp").alias("arrival"),
        F.when(F.octet_length(v) >= 5, header_schema_id(v)).alias("schema_id"),
    )
    df = df.withColumn("_subject", _case(F.col("schema_id"), all_ids))
    subject_of = F.col("_subject")
    pre_reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) < 5, F.lit("short_value"))
        .when(F.hex(v.substr(1, 1)) != F.lit("00"), F.lit("bad_magic"))
        .when(subject_of.isNull(), F.lit("unknown_schema"))
        .when(subject_of != F.concat(F.col("topic"), F.lit("-value")), F.lit("wrong_subject"))
    )
    df = df.withColumn("_pre", pre_reason)
    df = df.withColumn("_layout", F.when(F.col("_pre").isNull(), _case(F.col("schema_id"), layout_of)))
    df, _ = avro.decode_columns(df, "value", "_layout", layouts)
    fits = (F.col("_avro_status") == avro.OK) & (F.col("_avro_end") == F.octet_length(v) + 1)
    reason = F.coalesce(F.col("_pre"), F.when(~fits, F.lit("malformed")))
    good = reason.isNull()
    out = [F.col(c) for c in ("topic", "partition", "offset")]
    out += [F.col(c) for c in keep]
    if keep_raw:
        out.append(F.col("value").alias("raw_value"))
    out += [F.col("schema_id"), reason.alias("reason")]
    for name, (pick, kind) in fields.items():
        out.append(F.when(good, avro.leaf_value(layouts, "_layout", pick, kind)).alias(name))
    df = df.select(*out)
    return df.dropDuplicates(IDENTITY) if distinct else df


def decoded_readings(messages: DataFrame, registry: Registry, topics=SENSOR_TOPICS) -> DataFrame:
    """Valid sensor readings, one per broker record (verbatim repeats once).

    Columns: topic, partition, offset, key, schema_id, label, ts_s, value,
    arrival.  Redelivered records at other offsets stay: they are readings.
    """
    df = classify_records(messages, registry, topics, READING_FIELDS, keep=("key", "arrival"))
    df = df.where(F.col("reason").isNull())
    return df.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.col("schema_id").cast("int").alias("schema_id"),
        "label",
        "ts_s",
        "value",
        "arrival",
    )


def quarantined(messages: DataFrame, registry: Registry, topics=SENSOR_TOPICS) -> DataFrame:
    """Records that cannot be decoded, with the first reason, one per record."""
    df = classify_records(messages, registry, topics, {}, keep=("key", "arrival"), keep_raw=True)
    df = df.where(F.col("reason").isNotNull())
    return df.select(
        "topic", "partition", "offset", "key", F.col("raw_value").alias("value"), "schema_id", "reason", "arrival"
    )


def reactor_readings(messages: DataFrame, registry: Registry) -> DataFrame:
    """Valid reactor gas readings with their three mole fractions."""
    df = classify_records(messages, registry, REACTOR_TOPICS, REACTOR_FIELDS, keep=("key", "arrival"))
    return df.where(F.col("reason").isNull()).drop("reason")


def clock_fault(ts_s: Column, arrival_s: Column) -> Column:
    """``future`` for times over a minute after arrival, ``stale`` for over a week before it, else null."""
    return F.when(ts_s > arrival_s + 60, "future").when(ts_s < arrival_s - 604800, "stale")


def decode_with_latest(messages: DataFrame, registry: Registry, topics=SENSOR_TOPICS) -> DataFrame:
    """Sensor records read as the shipped jobs read them.

    Bytes from position 6 on are read with the latest schema of the topic's
    subject, whatever id the header names, and trailing bytes are ignored.
    ``ok`` is false when the record ends early or has a bad length or varint;
    misrouted or garbage records may still decode to nonsense.
    """
    topics = list(topics)
    latest = {t: registry.latest(f"{t}-value") for t in topics}
    entries = {e.schema_id: e for e in latest.values()}
    layouts, layout_of = _layouts(entries)
    topic_layout = {t: layout_of[e.schema_id] for t, e in latest.items()}
    df = messages.where(F.col("topic").isin(topics) & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "value"
    )
    df = df.withColumn("_layout", _case(F.col("topic"), topic_layout))
    df, _ = avro.decode_columns(df, "value", "_layout", layouts)
    ok = F.col("_avro_status") == avro.OK
    out = [F.col("topic"), F.col("partition"), F.col("offset"), ok.alias("ok")]
    for name, (pick, kind) in READING_FIELDS.items():
        out.append(F.when(ok, avro.leaf_value(layouts, "_layout", pick, kind)).alias(name))
    df = df.select(*out).select("topic", "partition", "offset", "ok", "label", "ts_s", "value")
    return df.dropDuplicates(IDENTITY)

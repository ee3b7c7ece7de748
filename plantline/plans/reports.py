"""Data-quality and operations reports over the raw and decoded records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.keys import header_text, unit_of
from plantline.functions.workspace import fresh_dir
from plantline.operators import records, scans
from plantline.plans import inputs
from plantline.sources.tables import REACTOR_TOPICS, SCHEMAS, SENSOR_TOPICS, read_messages, read_table

# Start of the replay window used by ``replay_from_time``.
REPLAY_START = "2026-03-16 00:00:00+00:00"

# Per topic and partition: record count, offset range, gaps and arrival range,
# stated in SQL over the raw broker records.
TOPIC_PARTITION_REPORT_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS n, count(*) AS rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM sensor_messages
GROUP BY topic, "partition"
"""

# Replay from a point in time, stated in SQL over the raw broker records.
REPLAY_FROM_TIME_SQL = """
WITH starts AS (
  SELECT topic, "partition", min("offset") AS start_offset
  FROM sensor_messages
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
  GROUP BY topic, "partition"
)
SELECT DISTINCT m.topic, m."partition", m."offset", m.key, m.value, m."timestamp" AS arrival
FROM sensor_messages m JOIN starts s USING (topic, "partition")
WHERE m."offset" >= s.start_offset
"""

# Trace ids seen at more than one offset, stated in SQL over the raw records.
TRACE_REDELIVERIES_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         decode(list_filter(headers, lambda h: h.key = 'trace')[1].value) AS trace
  FROM sensor_messages
)
SELECT topic, trace, count(*) AS n, min("offset") AS first_offset, max("offset") AS last_offset
FROM recs WHERE trace IS NOT NULL
GROUP BY topic, trace HAVING count(*) > 1
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor-topic record, classified, one per identity, with its bytes."""
    cls = records.classify_records(
        read_messages(spark, data_dir), inputs.registry(spark, data_dir), keep=("key", "arrival", "headers"), keep_raw=True
    )
    return cls


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per group of redelivered copies (same topic, key and bytes)."""
    cls = records.classify_records(
        read_messages(spark, data_dir), inputs.registry(spark, data_dir), keep=("key",), keep_raw=True
    )
    valid = cls.where(F.col("reason").isNull())
    first = F.min_by(F.struct("partition", "offset", "label", "ts_s", "value"), F.struct("partition", "offset"))
    out = valid.groupBy("topic", "key", "raw_value").agg(first.alias("_r"), F.count(F.lit(1)).alias("copies"))
    return out.select("topic", "_r.partition", "_r.offset", "key", "_r.label", "_r.ts_s", "_r.value", "copies")


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, arrival range."""
    m = read_messages(spark, data_dir)
    out = m.groupBy("topic", "partition").agg(
        F.countDistinct("offset").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n")
    return out.select(
        "topic", "partition", "n", "rows", "min_offset", "max_offset", gaps.alias("gaps"), "first_arrival", "last_arrival"
    )


def trace_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace header values seen at more than one offset of a topic."""
    m = read_messages(spark, data_dir).select("topic", "partition", "offset", "headers")
    m = m.dropDuplicates(records.IDENTITY).withColumn("trace", header_text(F.col("headers"), "trace"))
    out = m.where(F.col("trace").isNotNull()).groupBy("topic", "trace").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return out.where(F.col("n") > 1)


def replay_from(messages: DataFrame, start: str) -> DataFrame:
    """Records from each partition's first offset arriving at or after ``start``.

    ``start`` is timestamp text with its zone offset.  A topic reader does
    the same with starting offsets by timestamp; here the start offset of
    each (topic, partition) is found with one small aggregate.
    """
    start_ts = F.lit(start).cast("timestamp")
    starts = messages.where(F.col("timestamp") >= start_ts).groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset")
    )
    m = messages.join(starts, ["topic", "partition"])
    m = m.where(F.col("offset") >= F.col("start_offset"))
    return m.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("arrival")).dropDuplicates(
        records.IDENTITY
    )


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic re-read from 2026-03-16 00:00 UTC, as after a redeploy."""
    return replay_from(read_messages(spark, data_dir), REPLAY_START)


def firmware_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, quarantined records and old-schema records per producer firmware."""
    reg = inputs.registry(spark, data_dir)
    v1 = [sid for sid, e in reg.entries.items() if e.version == 1]
    df = _records(spark, data_dir).withColumn("producer", header_text(F.col("headers"), "producer"))
    return df.groupBy("topic", "producer").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_quarantined"),
        F.count(F.when(F.col("reason").isNull() & F.col("schema_id").isin(v1), 1)).alias("n_old_schema"),
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema ids carried per topic, how many decode, and their registry entry."""
    df = _records(spark, data_dir).where(
        F.col("raw_value").isNotNull()
        & (F.octet_length("raw_value") >= 5)
        & (F.hex(F.col("raw_value").substr(1, 1)) == "00")
    )
    out = df.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid")
    )
    reg = read_table(spark, data_dir, SCHEMAS).select(
        F.col("schema_id").cast("long").alias("schema_id"), "subject", "version"
    )
    return out.join(reg, "schema_id", "left").select(
        "topic", "schema_id", "n", "n_valid", "subject", "version"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quarantined records per topic and reason, by broker arrival date."""
    q = records.quarantined(read_messages(spark, data_dir), inputs.registry(spark, data_dir))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival") / 86400).cast("int"))
    return q.groupBy("topic", "reason", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stamped over a minute after arrival, or a week or more before it."""
    r = inputs.readings(spark, data_dir).withColumn("arrival_s", F.unix_seconds("arrival"))
    fault = records.clock_fault(F.col("ts_s"), F.col("arrival_s"))
    out = r.select("topic", "partition", "offset", "ts_s", "arrival_s", fault.alias("fault"))
    return out.where(F.col("fault").isNotNull())


def late_readings(spark: SparkSession, data_dir: str, delay_s: int = 60, bucket_s: int = 3600) -> DataFrame:
    """Readings behind a one-minute watermark when records arrive one at a time.

    The watermark of a reading is the largest event time seen earlier on its
    topic in arrival order, minus the delay; topics are scanned in arrival-hour
    buckets with a carry so no topic is one task.
    """
    r = inputs.readings(spark, data_dir).withColumn(
        "_bucket", F.floor(F.unix_micros("arrival") / F.lit(bucket_s * 1_000_000)).cast("long")
    )
    r = scans.max_before(r, ["topic"], "_bucket", ["arrival", "partition", "offset"], "ts_s", "_seen")
    out = r.select("topic", "partition", "offset", "ts_s", (F.col("_seen") - delay_s).alias("watermark_s"))
    return out.where(F.col("ts_s") < F.col("watermark_s"))


def _lag(df: DataFrame) -> DataFrame:
    """Arrival lag in microseconds (exact) and seconds."""
    exact = F.try_subtract(F.unix_micros("arrival"), F.try_multiply("ts_s", F.lit(1_000_000)))
    # Event times so far off that the lag does not fit a long count as the farthest.
    farthest = F.when(F.col("ts_s") > 0, F.lit(-(2**63) + 1)).otherwise(F.lit(2**63 - 1))
    lag_us = F.coalesce(exact, farthest)
    return df.withColumn("lag_us", lag_us).withColumn("lag", F.col("lag_us") / F.lit(1_000_000.0))


def _written_lags(spark: SparkSession, readings: DataFrame, group: list[str]) -> DataFrame:
    """The lags of ``readings``, written once, as exact percentiles read them several times."""
    path = fresh_dir(spark, "lags")
    _lag(readings).select(*group, "lag_us").write.parquet(path)
    return spark.read.parquet(path)


def _seconds(micros: str) -> Column:
    return F.col(micros) / F.lit(1_000_000.0)


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank lag percentiles, maximum and late count per topic and day."""
    group = ["topic", "day"]
    r = inputs.readings(spark, data_dir).withColumn("day", F.floor(F.col("ts_s") / 86400).cast("long"))
    lags = _written_lags(spark, r, group)
    qs = scans.exact_quantiles(lags, group, "lag_us", {"p50": 500, "p99": 990})
    extra = lags.groupBy(*group).agg(
        F.max(_seconds("lag_us")).alias("max"), F.count(F.when(F.col("lag_us") > 60_000_000, 1)).alias("late_60")
    )
    return qs.join(extra, group).select(*group, "n", _seconds("p50").alias("p50"), _seconds("p99").alias("p99"), "max", "late_60")


def partition_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lag percentiles per topic partition, reactor topics included, to find slow producers."""
    group = ["topic", "partition"]
    cls = records.classify_records(
        read_messages(spark, data_dir),
        inputs.registry(spark, data_dir),
        [*SENSOR_TOPICS, *REACTOR_TOPICS],
        {"ts_s": records.READING_FIELDS["ts_s"]},
        keep=("arrival",),
    )
    lags = _written_lags(spark, cls.where(F.col("reason").isNull()), group)
    qs = scans.exact_quantiles(lags, group, "lag_us", {"p50": 500, "p90": 900, "p99": 990, "max": 1000})
    return qs.select(*group, "n", *[_seconds(q).alias(q) for q in ("p50", "p90", "p99", "max")])


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per topic over the whole period."""
    r = _lag(inputs.readings(spark, data_dir))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99, 0.999], 100000)
    out = r.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("topic", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(("p50", "p90", "p99", "p999"))])


def daily_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, NaN count, min, max, mean and sample deviation per sensor and label."""
    r = inputs.readings(spark, data_dir)
    real = F.when(~F.isnan("value"), F.col("value"))
    return r.groupBy("topic", "label", F.floor(F.col("ts_s") / 86400).cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.isnan("value"), 1)).alias("n_nan"),
        F.min(real).alias("min"),
        F.max(real).alias("max"),
        F.avg(real).alias("mean"),
        F.stddev_samp(real).alias("stddev"),
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct samples per sensor topic and day (HyperLogLog++)."""
    r = inputs.readings(spark, data_dir).where(F.col("key").isNotNull())
    return r.groupBy("topic", F.floor(F.col("ts_s") / 86400).cast("long").alias("day")).agg(
        F.approx_count_distinct("key", 0.01).alias("n_keys")
    )


def heavy_hitter_units(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Units sending at least ``share`` of all readings (exact counts)."""
    r = inputs.readings(spark, data_dir).withColumn("unit", unit_of(F.col("key"))).where(F.col("unit").isNotNull())
    per_unit = r.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    total = per_unit.agg(F.sum("n").alias("_total"))
    out = per_unit.crossJoin(F.broadcast(total)).where(F.col("n") >= F.col("_total") * F.lit(share))
    return out.select("unit", "n")


def sensor_outages(spark: SparkSession, data_dir: str, gap_s: int = 3600, bucket_s: int = 86400) -> DataFrame:
    """Gaps of more than an hour between a unit's consecutive readings of a sensor."""
    r = inputs.readings(spark, data_dir).withColumn("unit", unit_of(F.col("key"))).where(F.col("unit").isNotNull())
    times = r.select("unit", "topic", "ts_s").distinct()
    times = times.withColumn("_bucket", F.floor(F.col("ts_s") / F.lit(bucket_s)).cast("long"))
    times = scans.max_before(times, ["unit", "topic"], "_bucket", ["ts_s"], "ts_s", "_prev")
    gap = F.try_subtract("ts_s", "_prev")  # null when the gap is longer than a long can tell
    out = times.where(F.col("_prev").isNotNull() & F.coalesce(gap > gap_s, F.lit(True)))
    return out.select("unit", "topic", F.col("_prev").alias("gap_start_s"), F.col("ts_s").alias("gap_end_s"), gap.alias("gap_s"))


def decode_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor records read the way the shipped jobs read them: latest schema, id ignored."""
    return records.decode_with_latest(read_messages(spark, data_dir), inputs.registry(spark, data_dir))


def reencode_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sensor record rewritten in the latest schema version of its topic."""
    from plantline.operators import publish

    reg = inputs.registry(spark, data_dir)
    return publish.reencode_readings(inputs.readings(spark, data_dir), reg, SENSOR_TOPICS)

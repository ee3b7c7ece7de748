"""Sensor join, equipment-state model and sample diagnostics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.workspace import fresh_dir, stable_dir
from plantline.operators import equipment as ops
from plantline.plans import inputs
from plantline.sources import models
from plantline.sources.tables import INSPECTIONS, JOINED_SENSORS, read_table

RETRAINING = (
    "week_start date, n_train bigint, n_test bigint, candidate_accuracy double, current_accuracy double, promoted boolean"
)

# The four-way key join stated in SQL over the decoded readings.
SENSOR_JOIN_SQL = """
SELECT p.key, p."offset" AS p_offset, t."offset" AS t_offset, h."offset" AS h_offset, v."offset" AS v_offset,
       p.label AS equipment_type, to_timestamp(p.ts_s) AS event_ts,
       CAST(p.value AS FLOAT) AS pressure, CAST(t.value AS FLOAT) AS temperature,
       CAST(h.value AS FLOAT) AS humidity, CAST(v.value AS FLOAT) AS vibration
FROM decode_readings p
JOIN decode_readings t ON t.key = p.key AND t.topic = 'temperature'
JOIN decode_readings h ON h.key = p.key AND h.topic = 'humidity'
JOIN decode_readings v ON v.key = p.key AND v.topic = 'vibration'
WHERE p.topic = 'pressure'
"""

# The same join keeping readings within 180 s of the pressure reading.
SENSOR_JOIN_TIME_BOUND_SQL = SENSOR_JOIN_SQL.replace(
    "WHERE p.topic = 'pressure'",
    "WHERE p.topic = 'pressure' AND abs(t.ts_s - p.ts_s) <= 180 AND abs(h.ts_s - p.ts_s) <= 180 "
    "AND abs(v.ts_s - p.ts_s) <= 180",
)


def joined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.readings(spark, data_dir, JOINED_SENSORS)


def sensor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four sensor readings of each sample joined on the message key."""
    return ops.sensor_join(joined_readings(spark, data_dir)).drop("ts_s")


def sensor_join_time_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key join keeping only readings within 180 s of the pressure reading."""
    return ops.sensor_join(joined_readings(spark, data_dir), max_skew_s=180).drop("ts_s")


def join_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying more than one reading of a sensor, the cause of multiplied rows."""
    df = joined_readings(spark, data_dir).where(F.col("key").isNotNull())
    out = df.groupBy("key", "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("ts_s").alias("distinct_ts"),
        F.try_subtract(F.max("ts_s"), F.min("ts_s")).alias("span_s"),
    )
    return out.where(F.col("n") > 1)


def incomplete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys present on some but not all four sensor topics."""
    df = joined_readings(spark, data_dir).where(F.col("key").isNotNull())
    present = F.array_sort(F.collect_set("topic"))
    out = df.groupBy("key").agg(present.alias("present"))
    all_topics = F.array(*[F.lit(t) for t in sorted(JOINED_SENSORS)])
    out = out.where(F.size("present") < len(JOINED_SENSORS))
    return out.select("key", "present", F.array_sort(F.array_except(all_topics, F.col("present"))).alias("missing"))


def sample_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of samples per day and equipment type that carry all four readings."""
    df = joined_readings(spark, data_dir).where(F.col("key").isNotNull())
    first = F.struct("ts_s", "topic", "partition", "offset")
    per_key = df.groupBy("key").agg(
        F.floor(F.min("ts_s") / 86400).cast("long").alias("day"),
        F.min_by("label", first).alias("label"),
        (F.countDistinct("topic") == len(JOINED_SENSORS)).alias("_complete"),
    )
    out = per_key.groupBy("label", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("_complete"), 1)).alias("complete"),
    )
    return out.withColumn("share", F.col("complete") / F.col("samples"))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of pressure and temperature per equipment type."""
    j = sensor_join(spark, data_dir).where(~F.isnan("pressure") & ~F.isnan("temperature"))
    p, t = F.col("pressure").cast("double"), F.col("temperature").cast("double")
    # F.corr fails where all values of a type are equal.
    corr = F.try_divide(F.covar_pop(p, t), F.stddev_pop(p) * F.stddev_pop(t))
    out = j.groupBy("equipment_type").agg(F.count(F.lit(1)).alias("n"), corr.alias("corr"))
    return out.withColumn("corr", F.when(~F.isnan("corr"), F.col("corr")))


def state_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose inspections disagree about equipment state."""
    return ops.label_conflicts(read_table(spark, data_dir, INSPECTIONS))


def model_store(spark: SparkSession, data_dir: str) -> str:
    return stable_dir(spark, "state-model", data_dir)


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.training_examples(sensor_join(spark, data_dir), read_table(spark, data_dir, INSPECTIONS))


def written_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training examples from a table, as every fit passes over them many times."""
    path = fresh_dir(spark, "state-examples")
    examples(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def load_state_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The state model in service; fitted on every labelled sample when none is yet."""
    store = model_store(spark, data_dir)
    model = models.in_service(spark, store)
    if model is None:
        model = ops.fit(written_examples(spark, data_dir))
        models.put_into_service(spark, model, store)
    return model


def train_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the state model; the one fitted on all present labels enters service."""
    found = written_examples(spark, data_dir)
    models.put_into_service(spark, ops.fit(found), model_store(spark, data_dir))
    path = fresh_dir(spark, "state-model-holdout")
    ops.held_out_predictions(found).write.parquet(path)
    return spark.read.parquet(path)


def retrain_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retraining over the inspections so far, one row per week with examples.

    A candidate learns from all earlier weeks.  It and the model in service are
    judged on the week's examples; the candidate enters service if it does at
    least as well.  Only the weeks and their counts pass through the driver.
    """
    path = fresh_dir(spark, "dated-examples")
    first = read_table(spark, data_dir, INSPECTIONS).groupBy("key").agg(F.min("inspected_at").alias("inspected_at"))
    week = F.to_date(F.date_trunc("week", "inspected_at")).alias("week_start")
    examples(spark, data_dir).join(first.select("key", week), "key").write.parquet(path)
    dated = spark.read.parquet(path)
    current, before, out = None, 0, []
    for start, count in dated.groupBy("week_start").count().orderBy("week_start").collect():
        if before:
            test = dated.where(F.col("week_start") == start)
            candidate = ops.fit(dated.where(F.col("week_start") < start))
            reached = ops.accuracy(candidate, test)
            standing = ops.accuracy(current, test) if current else None
            promoted = standing is None or reached >= standing
            if promoted:
                current = candidate
                models.put_into_service(spark, current, model_store(spark, data_dir))
            out.append((start, before, count, reached, standing, promoted))
        before += count
    return spark.createDataFrame(out, RETRAINING)


def equipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined sample scored with the saved state model."""
    return _scored(spark, data_dir).drop("ts_s")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.score(load_state_model(spark, data_dir), ops.sensor_join(joined_readings(spark, data_dir)))


def augmented_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored sample fanned out into four per-sensor records."""
    return ops.fan_out(_scored(spark, data_dir))


def model_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each predicted state per equipment type, states never predicted included."""
    scored = equipment_state(spark, data_dir).withColumn("day", F.floor(F.unix_seconds("event_ts") / 86400).cast("long"))
    counts = [F.struct(F.lit(s).alias("state"), F.count(F.when(F.col("predicted_state") == s, 1)).alias("n")) for s in ops.STATES]
    daily = scored.groupBy("equipment_type", "day").agg(F.count(F.lit(1)).alias("samples"), F.array(*counts).alias("states"))
    out = daily.select("equipment_type", "day", "samples", F.explode("states").alias("s"))
    return out.select(
        "equipment_type", "day", F.col("s.state").alias("predicted_state"), "samples", "s.n", (F.col("s.n") / F.col("samples")).alias("share")
    )

"""Published messages decode back to the rows they were built from."""

from pyspark.sql import functions as F

from helpers import rows_of
from plantline.functions import avro
from plantline.operators import records
from plantline.plans import alerts, equipment, jobs, means
from plantline.sources.registry import load_registry


def _decode(spark, msgs, data_dir, fields):
    framed = msgs.select(
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        "key",
        "value",
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    topics = [r[0] for r in msgs.select("topic").distinct().collect()]
    out = records.classify_records(framed, load_registry(spark, data_dir), topics, fields, keep=("key",))
    assert out.where("reason is not null").count() == 0
    return out


def test_mean_job_round_trip(spark, small_dir):
    fields = {
        "label": (avro.slot_of(("data", "label")), "s"),
        "window_end": (avro.slot_of(("data", "timestamp")), "l"),
        "mean_d": (avro.slot_under(("data", "data")), "d"),
        "n": (avro.slot_of(("count",)), "l"),
    }
    got = _decode(spark, jobs.mean_job(spark, small_dir), small_dir, fields)
    assert got.where(F.col("key") != F.col("window_end").cast("string").cast("binary")).count() == 0
    got = got.select(F.regexp_replace("topic", "Mean$", "").alias("topic"), "label", "window_end", F.col("mean_d").cast("float").alias("mean"), F.col("n").cast("int").alias("n"))
    cols = ["topic", "label", "window_end", "mean", "n"]
    assert rows_of(got, cols) == rows_of(means.sliding_mean(spark, small_dir), cols)


def test_label_topics(spark, small_dir):
    got = jobs.mean_label_topics(spark, small_dir)
    plain = jobs.mean_job(spark, small_dir)
    assert rows_of(got.select("key", "value"), ["key", "value"]) == rows_of(plain.select("key", "value"), ["key", "value"])
    assert {r.topic for r in got.select("topic").distinct().collect()} <= {"pump-mean", "turbine-mean", "compressor-mean"}


def test_alert_job_round_trip(spark, small_dir):
    fields = {
        "title": (avro.slot_of(("title",)), "s"),
        "day": (avro.slot_of(("timestamp",)), "l"),
        "flag": (avro.slot_of(("is_alert",)), "l"),
    }
    got = _decode(spark, jobs.alert_job(spark, small_dir), small_dir, fields)
    got = got.select("title", "day", (F.col("flag") == 1).alias("is_alert"), (F.col("key") == F.col("title").cast("binary")).alias("k"))
    assert got.where(~F.col("k")).count() == 0
    cols = ["title", "day", "is_alert"]
    assert rows_of(got, cols) == rows_of(alerts.alert_records(spark, small_dir), cols)


def test_equipment_job_round_trip(spark, small_dir):
    fields = {
        "label": (avro.slot_of(("label",)), "s"),
        "timestamp": (avro.slot_of(("timestamp",)), "l"),
        "m": (avro.slot_under(("data",)), "d"),
        "predicted_state": (avro.slot_of(("predictedState",)), "s"),
    }
    got = _decode(spark, jobs.equipment_state_job(spark, small_dir), small_dir, fields)
    got = got.select(F.regexp_replace("topic", "Augumented$", "").alias("sensor"), "label", "timestamp", F.col("m").cast("float").alias("measurement"), "predicted_state")
    cols = ["sensor", "label", "timestamp", "measurement", "predicted_state"]
    assert rows_of(got, cols) == rows_of(equipment.augmented_records(spark, small_dir), cols)


def test_all_jobs_is_the_union(spark, small_dir):
    got = jobs.all_sensor_jobs(spark, small_dir)
    want = jobs.mean_job(spark, small_dir).unionByName(jobs.alert_job(spark, small_dir)).unionByName(
        jobs.equipment_state_job(spark, small_dir)
    )
    cols = ["topic", "key", "value"]
    assert rows_of(got, cols) == rows_of(want, cols)

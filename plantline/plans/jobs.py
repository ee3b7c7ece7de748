"""End-to-end jobs over everything that has arrived: raw topic records in, messages out.

A data folder's jobs share one root in the work folder.  A checkpointed decoder
takes each new record once, into the decoded readings or the quarantine, so a
job that was stopped does not decode again what it has.  Each run then
publishes the messages that follow from all readings into a new folder with one
part per topic, and returns them; what an interrupted run wrote is never read.
Late readings therefore correct earlier means.  The live form, which publishes
only what is new, is ``plantline.streaming.pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.workspace import fresh_dir, stable_dir
from plantline.operators import alerts as alert_ops
from plantline.operators import equipment as equipment_ops
from plantline.operators import means as mean_ops
from plantline.operators import publish
from plantline.plans import equipment as equipment_plans
from plantline.plans import inputs
from plantline.sources import settings as cfg
from plantline.sources.registry import Registry
from plantline.sources.tables import JOINED_SENSORS, read_message_stream
from plantline.streaming import pipeline


def decoded(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """All valid readings, as a table or a stream, after the decoder has taken what is new."""
    root = stable_dir(spark, "sensor-jobs", data_dir)
    pipeline.start_decoder(read_message_stream(spark, data_dir), inputs.registry(spark, data_dir), root).awaitTermination()
    return pipeline.readings(spark, root, streaming)


def published(spark: SparkSession, messages: DataFrame, job: str) -> DataFrame:
    """Write a run's messages, one folder per topic, and read them back."""
    folder = fresh_dir(spark, f"messages-{job}")
    messages.write.partitionBy("topic").parquet(folder)
    return spark.read.schema(messages.schema).parquet(folder).select(*publish.MESSAGE_COLUMNS)


def mean_messages(readings: DataFrame, settings: DataFrame, registry: Registry) -> DataFrame:
    kept = mean_ops.allowed_readings(readings, cfg.mean_allow_lists(settings))
    return publish.mean_messages(mean_ops.window_means(kept, 120, 60), registry)


def alert_messages(readings: DataFrame, settings: DataFrame, registry: Registry) -> DataFrame:
    levels = alert_ops.classify(readings, cfg.alert_rules(settings))
    return publish.alert_messages(alert_ops.alert_record(alert_ops.cooldown_alerts(levels)), registry)


def equipment_messages(readings: DataFrame, model, registry: Registry) -> DataFrame:
    joined = equipment_ops.sensor_join(readings.where(F.col("topic").isin(list(JOINED_SENSORS))))
    return publish.augmented_messages(equipment_ops.fan_out(equipment_ops.score(model, joined)), registry)


def mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-mean messages, one per sensor, label and two-minute window."""
    out = mean_messages(decoded(spark, data_dir), inputs.settings(spark, data_dir), inputs.registry(spark, data_dir))
    return published(spark, out, "mean")


def mean_label_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean messages on one topic per label: label plus the sensor's postfix."""
    settings = inputs.settings(spark, data_dir)
    kept = mean_ops.allowed_readings(inputs.readings(spark, data_dir), cfg.mean_allow_lists(settings))
    means = mean_ops.window_means(kept, 120, 60)
    postfix = settings.select(F.col("sensor_type").alias("topic"), "output_postfix")
    means = means.join(F.broadcast(postfix), "topic")
    return publish.label_topic_messages(means, inputs.registry(spark, data_dir), F.col("output_postfix"))


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning and critical event messages with per-level cooldowns."""
    out = alert_messages(decoded(spark, data_dir), inputs.settings(spark, data_dir), inputs.registry(spark, data_dir))
    return published(spark, out, "alert")


def equipment_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four augmented messages per scored sample."""
    model = equipment_plans.load_state_model(spark, data_dir)
    out = equipment_messages(decoded(spark, data_dir), model, inputs.registry(spark, data_dir))
    return published(spark, out, "equipment")


def validate_settings(settings: DataFrame) -> None:
    """Fail when an alert-enabled sensor's warning is not below its critical level."""
    bad = cfg.effective_rules(settings).where(~F.col("valid")).select("sensor_type").collect()
    if bad:
        raise ValueError(f"warning threshold not below critical for: {[r[0] for r in bad]}")


def all_sensor_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, alert and equipment-state messages from one decode of the inputs."""
    settings = inputs.settings(spark, data_dir)
    validate_settings(settings)
    registry = inputs.registry(spark, data_dir)
    model = equipment_plans.load_state_model(spark, data_dir)
    readings = decoded(spark, data_dir)
    out = mean_messages(readings, settings, registry)
    out = out.unionByName(alert_messages(readings, settings, registry))
    return published(spark, out.unionByName(equipment_messages(readings, model, registry)), "all")

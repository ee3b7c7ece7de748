"""Streaming versions of the jobs, run over everything available and stopped.

All of them stream from the readings that the checkpointed decoder wrote, and have
their own checkpoint under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.workspace import exists, fresh_dir, stable_dir
from plantline.operators import alerts as alert_ops
from plantline.operators import equipment as equipment_ops
from plantline.plans import equipment as equipment_plans
from plantline.plans import inputs, jobs
from plantline.sources import arrivals
from plantline.sources.settings import alert_rules
from plantline.sources.tables import JOINED_SENSORS
from plantline.streaming import alerts, joins, means, status
from plantline.streaming.runner import drain

ARRIVAL_SLICE_S = 3 * 86400
# 2026-03-16 00:00:00 UTC
HANDOVER_S = 1_773_619_200


def _levels(spark: SparkSession, data_dir: str, readings: DataFrame) -> DataFrame:
    return alert_ops.classify(readings, alert_rules(inputs.settings(spark, data_dir)))


def mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding means as a stream that closes a window a minute after its end."""
    root = fresh_dir(spark, "mean-stream")
    means.start_means(jobs.decoded(spark, data_dir, streaming=True), inputs.settings(spark, data_dir), root).awaitTermination()
    return means.read_means(spark, root)


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooldown alerts as a stream, timers kept per sensor and label between batches."""
    root = fresh_dir(spark, "alert-stream")
    alerts.start_alerts(_levels(spark, data_dir, jobs.decoded(spark, data_dir, streaming=True)), root).awaitTermination()
    return alerts.read_alerts(spark, root)


def alert_handover_job(spark: SparkSession, data_dir: str, at_s: int = HANDOVER_S) -> DataFrame:
    """Alerts of a backfill up to a point in time and of the live job that takes over its timers."""
    root = stable_dir(spark, "alert-handover", data_dir, str(at_s))
    if not exists(spark, f"{root}/alerts"):
        history = _levels(spark, data_dir, jobs.decoded(spark, data_dir)).where(F.col("ts_s") < at_s)
        alerts.backfill(history, root)
    later = _levels(spark, data_dir, jobs.decoded(spark, data_dir, streaming=True)).where(F.col("ts_s") >= at_s)
    alerts.start_alerts(later, root).awaitTermination()
    source = F.when(F.col("ts_s") < at_s, "backfill").otherwise("live")
    return alerts.read_alerts(spark, root).withColumn("source", source)


def sensor_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-way key join as a stream."""
    readings = jobs.decoded(spark, data_dir, streaming=True).where(F.col("topic").isin(*JOINED_SENSORS))
    return drain(spark, equipment_ops.sensor_join(readings).drop("ts_s"), "join-stream")


def equipment_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented records scored continuously by the saved state model."""
    model = equipment_plans.load_state_model(spark, data_dir)
    readings = jobs.decoded(spark, data_dir, streaming=True).where(F.col("topic").isin(*JOINED_SENSORS))
    return drain(spark, joins.scored_stream(readings, model), "equipment-stream")


def alerts_arrival_batches(spark: SparkSession, data_dir: str, idle: str | None = None) -> DataFrame:
    """Alerts as the stream emits them when readings arrive over many batches, late ones included."""
    readings, root = jobs.decoded(spark, data_dir), fresh_dir(spark, "alert-arrivals")
    for folder in arrivals.feed(readings, root, ARRIVAL_SLICE_S):
        arrived = spark.readStream.schema(readings.schema).parquet(folder)
        alerts.start_alerts(_levels(spark, data_dir, arrived), root, idle=idle).awaitTermination()
    return alerts.read_alerts(spark, root)


def idle_state_expiry(spark: SparkSession, data_dir: str, idle: str = "1 day") -> DataFrame:
    """The same, but a label without readings for a day loses its timers, so its next breach alerts again."""
    return alerts_arrival_batches(spark, data_dir, idle)


def mean_stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding means of readings fed in arrival order; those whose windows have closed drop."""
    readings, root = jobs.decoded(spark, data_dir), fresh_dir(spark, "mean-arrivals")
    for folder in arrivals.feed(readings, root, ARRIVAL_SLICE_S):
        arrived = spark.readStream.schema(readings.schema).parquet(folder)
        means.start_means(arrived, inputs.settings(spark, data_dir), root).awaitTermination()
    return means.read_means(spark, root)


def unit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status board of all units, brought up to date with what has arrived since the last call."""
    root = stable_dir(spark, "unit-status", data_dir)
    readings = jobs.decoded(spark, data_dir, streaming=True)
    status.start_board(readings, inputs.settings(spark, data_dir), root).awaitTermination()
    return status.read_board(spark, root)

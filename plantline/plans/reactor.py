"""Reactor feed/product pairing and reaction performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.functions.workspace import stable_dir
from plantline.operators import records
from plantline.operators import reactor as ops
from plantline.plans import inputs
from plantline.sources.tables import read_message_stream, read_messages
from plantline.streaming import reactor as reactor_stream


def reactor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.reactor_readings(read_messages(spark, data_dir), inputs.registry(spark, data_dir))


def reactor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed reading paired with its batch's product reading within a minute."""
    return ops.pair_feed_product(reactor_readings(spark, data_dir)).drop("feed_partition", "product_partition")


def reactor_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ammonia gain and N2/H2 conversion per reactor and day."""
    return ops.efficiency(reactor_pairs(spark, data_dir))


def reactor_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed and product pair with its reaction efficiency, published by a stream that resumes."""
    root = stable_dir(spark, "reactor-job", data_dir)
    reactor_stream.run_available(read_message_stream(spark, data_dir), inputs.registry(spark, data_dir), root)
    return reactor_stream.performance(spark, root)

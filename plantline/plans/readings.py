"""Record validation and decoding queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.operators import records
from plantline.plans import inputs
from plantline.sources.tables import read_messages


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sensor-topic record decoded with the schema its id names."""
    return inputs.readings(spark, data_dir)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor-topic record that cannot be decoded, with its first reason."""
    q = records.quarantined(read_messages(spark, data_dir), inputs.registry(spark, data_dir))
    return q.drop("arrival")

"""Shared inputs of the query plans: decoded readings and rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.operators import records
from plantline.sources.registry import Registry, load_registry
from plantline.sources.settings import read_settings
from plantline.sources.tables import SENSOR_TOPICS, read_messages


_REGISTRIES: dict[tuple[str, str], Registry] = {}


def registry(spark: SparkSession, data_dir: str) -> Registry:
    """The registry snapshot of ``data_dir``, read once per application."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _REGISTRIES:
        _REGISTRIES[key] = load_registry(spark, data_dir)
    return _REGISTRIES[key]


def readings(spark: SparkSession, data_dir: str, topics=SENSOR_TOPICS) -> DataFrame:
    """Decoded, valid sensor readings (verbatim repeats removed)."""
    return records.decoded_readings(read_messages(spark, data_dir), registry(spark, data_dir), topics)


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_settings(spark, data_dir)

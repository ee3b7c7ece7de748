"""Locations and readers of the telemetry tables.

A data folder holds one parquet table per name: the raw broker records
(``sensor_messages``), the schema registry snapshot (``schema_versions``),
the per-sensor job settings (``sensor_settings``) and the inspection labels
(``state_labels``).  In production the broker records come from a topic
reader with the same columns; everything downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "sensor_messages"
SCHEMAS = "schema_versions"
SETTINGS = "sensor_settings"
INSPECTIONS = "state_labels"

# Sensor topics whose records are single-measurement readings.
SENSOR_TOPICS = ("pressure", "temperature", "humidity", "vibration", "flowRate")
# The four sensors the equipment-state model joins and scores.
JOINED_SENSORS = ("pressure", "temperature", "humidity", "vibration")
# Reactor gas topics: a feed reading and its product reading share a key.
REACTOR_TOPICS = ("reactor_feed", "reactor_product")

# Topics whose records hold several measurements, and their tables.
COMPOSITE_TOPICS = ("gasComposition", "noiseAndVibration")
COMPOSITE_MESSAGES = "composite_messages"
COMPOSITE_SCHEMAS = "composite_schemas"

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int, "
    "headers array<struct<key:string,value:binary>>"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broker records as a batch table."""
    return read_table(spark, data_dir, MESSAGES)


def read_message_stream(spark: SparkSession, data_dir: str, table: str = MESSAGES) -> DataFrame:
    """Raw broker records as a stream over the files of the messages table.

    The file source stands in for the topic reader.  It takes a plain path for a
    folder; a pattern fits a table that is one file as well as a folder of files.
    """
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, table).removesuffix("t") + "[t]")

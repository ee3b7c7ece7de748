"""Curated tables kept up to date by merging daily arrival batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.workspace import fresh_dir
from plantline.operators import curated, means, records, recovery
from plantline.plans import inputs
from plantline.sources.settings import mean_allow_lists
from plantline.sources.tables import read_messages

READING = ["topic", "partition", "offset", "key", "label", "ts_s", "value"]


def arrived_records(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Every sensor record, decoded once and laid out by UTC arrival day under ``root``.

    Records that cannot be read are there with their reason, as ``kind=quarantine``.
    """
    found = records.classify_records(
        read_messages(spark, data_dir), inputs.registry(spark, data_dir), keep=("key", "arrival"), keep_raw=True
    )
    kind = F.when(F.col("reason").isNull(), "reading").otherwise("quarantine")
    found = found.withColumn("kind", kind).withColumn("arrival_day", F.floor(F.unix_seconds("arrival") / 86400).cast("int"))
    curated.replace_partitions(found, f"{root}/arrived", ["arrival_day", "kind"])
    return spark.read.parquet(f"{root}/arrived")


def daily_readings(spark: SparkSession, data_dir: str, root: str) -> Iterator[tuple[int, DataFrame]]:
    """The valid readings of each arrival day, oldest first."""
    arrived = arrived_records(spark, data_dir, root).where("kind = 'reading'")
    for (day,) in arrived.select("arrival_day").distinct().orderBy("arrival_day").collect():
        yield day, arrived.where(F.col("arrival_day") == day)


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated readings after merging every daily batch.

    Copies (same topic, key and stored bytes) collapse to the record with the
    smallest (partition, offset); undecodable records go to the quarantine.
    """
    root = fresh_dir(spark, "curated-readings")
    for _, batch in daily_readings(spark, data_dir, root):
        curated.merge_by(spark, batch.select(*READING, "raw_value"), f"{root}/readings", ["topic", "key", "raw_value"])
    return spark.read.parquet(f"{root}/readings").select(*READING)


def upsert_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding means table after merging the daily arrivals in order.

    Late readings correct the windows that earlier batches wrote.
    """
    allow = mean_allow_lists(inputs.settings(spark, data_dir))
    root = fresh_dir(spark, "window-means")
    for day, batch in daily_readings(spark, data_dir, root):
        curated.merge_window_means(spark, means.allowed_readings(batch, allow), day, f"{root}/sums", f"{root}/means")
    return spark.read.parquet(f"{root}/means").select("topic", "label", "window_end", "mean", "n")


def recover_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of quarantined records that can still be read, with how each was recovered.

    They are merged into the table of decoded readings by record identity, so
    doing it again adds nothing; all other records stay in the quarantine.
    """
    root = fresh_dir(spark, "recovery")
    arrived = arrived_records(spark, data_dir, root)
    quarantine = arrived.where("kind = 'quarantine'").select(
        *records.IDENTITY, "key", F.col("raw_value").alias("value"), "schema_id", "reason", "arrival"
    )
    recovery.recovered(quarantine, inputs.registry(spark, data_dir)).write.parquet(f"{root}/recovered")
    found = spark.read.parquet(f"{root}/recovered")
    for rows in (arrived.where("kind = 'reading'"), found):
        curated.merge_by(spark, rows.select(*READING, "arrival"), f"{root}/readings", records.IDENTITY)
    quarantine.join(found, records.IDENTITY, "left_anti").write.parquet(f"{root}/quarantine")
    return found

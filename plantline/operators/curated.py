"""Idempotent merges of arriving batches into curated parquet tables.

Tables are partitioned by topic and event day, those of readings also by the
merge that added them.  A merge reads only the days that the batch touches,
combines what changes with the batch and replaces exactly those partitions
(dynamic partition overwrite).  What is kept does not depend on the order of the
batches, so merging one a second time changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.means import MEAN_SLIDE_S, MEAN_WINDOW_S, window_ends

DAY_S = 86400
# Days from 2000 to 2099; all other days share one partition.
FIRST_DAY, LAST_DAY = 10957, 47481
OTHER_DAYS = -1


def event_day(ts: Column) -> Column:
    """The partition of a time: its day, or one for all days that no clock should show."""
    day = F.floor(ts / F.lit(DAY_S)).cast("int")
    return F.when(ts.between(FIRST_DAY * DAY_S, (LAST_DAY + 1) * DAY_S - 1), day).otherwise(F.lit(OTHER_DAYS))


def existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_partitions(rows: DataFrame, table: str, keys: list[str]) -> None:
    """Write ``rows`` as the new content of their partitions of ``table``.

    Spark moves the new files into place after all rows are written, so the
    rows may come from the partitions that they replace.  Rebalancing gives
    each partition few files, and large ones several tasks.
    """
    writer = rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(table)


def merge_by(spark: SparkSession, batch: DataFrame, table: str, identity: list[str]) -> None:
    """Upsert readings: of those equal in ``identity``, the smallest ``(partition, offset)`` stays.

    ``identity`` holds the topic and, directly or by the record's bytes, the event time.

    New readings become a further part of their day.  Of the parts that are there, only
    those with a copy of one of the batch's readings are written again, so a few late
    readings do not cost a rewrite of their day.
    """
    keys = ["topic", "day", "part"]
    batch = batch.withColumn("day", event_day(F.col("ts_s")))
    rest = [c for c in batch.columns if c not in (*identity, "day")]
    current = existing(spark, table)
    if current is None:
        rows = batch.withColumn("part", F.lit(0))
    else:
        (last,) = current.agg(F.max("part")).first()
        met = current.join(parts_with_copies(current, batch, identity), keys, "left_semi")
        rows = batch.withColumn("part", F.lit(last + 1)).unionByName(met)
    first = F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("first")
    # A reading stays in the part that has it, so no part that is replaced ends up without rows.
    merged = rows.groupBy("day", *identity).agg(first, F.min("part").alias("part"))
    replace_partitions(merged.select("day", "part", *identity, *[f"first.{c}" for c in rest]), table, keys)


def parts_with_copies(current: DataFrame, batch: DataFrame, identity: list[str]) -> DataFrame:
    """The parts of a table that may hold copies of a batch's readings, told by a hash of their identity.

    Days and parts are few, whatever the number of readings, so they are broadcast.
    """
    days = ["topic", "day"]
    copy = F.xxhash64("day", *identity).alias("copy")
    stored = current.join(F.broadcast(batch.select(*days).distinct()), days, "left_semi")
    late = batch.join(F.broadcast(current.select(*days).distinct()), days, "left_semi")
    found = stored.select(*days, "part", copy).join(late.select(copy), "copy", "left_semi")
    return F.broadcast(found.select(*days, "part").distinct())


def merge_window_means(spark: SparkSession, batch: DataFrame, batch_id: int, sums: str, table: str) -> None:
    """Bring the sliding means of all windows that a batch touches up to date.

    Each batch keeps its own sums and counts per window under ``sums``, which a
    repeated merge replaces.  The means follow from the sums of all batches, so
    late readings correct windows without reading earlier readings again.
    """
    ends = F.explode(window_ends(F.col("ts_s"), MEAN_WINDOW_S, MEAN_SLIDE_S)).alias("window_end")
    parts = batch.select("topic", "label", "value", ends).groupBy("topic", "label", "window_end")
    parts = parts.agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"))
    parts = parts.withColumn("day", event_day(F.col("window_end"))).withColumn("batch", F.lit(batch_id))
    replace_partitions(parts, sums, ["batch", "topic", "day"])
    stored = existing(spark, sums)
    if stored is None:
        return
    keys = ["topic", "day"]
    touched = stored.where(F.col("batch") == batch_id).select(*keys).distinct()
    rows = stored.join(touched, keys, "left_semi").groupBy("topic", "label", "window_end", "day")
    mean = (F.sum("total") / F.sum("readings")).cast("float").alias("mean")
    replace_partitions(rows.agg(mean, F.sum("readings").cast("int").alias("n")), table, keys)

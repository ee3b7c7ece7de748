"""Sliding means as a stream over decoded readings.

Every micro-batch adds sums and counts per window to those that the batch before
left open, and publishes the windows that have ended ``DELAY_S`` before the latest
reading.  Each window is published once, with all readings that came before that;
a later reading counts only in windows that are still open.

Windows are kept in whole seconds, so a time that no timestamp can hold has its
windows too.  They lie in two folders that batches use in turn, so a batch that is
repeated after a failure reads the same sums and writes the same results again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.functions.workspace import read_written
from plantline.operators import means
from plantline.sources.settings import mean_allow_lists

DELAY_S = 60
KEYS = ["topic", "label", "window_end"]
WINDOWS = "topic string, label string, window_end bigint, total double, readings bigint, latest bigint"
MEANS = "topic string, label string, window_end bigint, mean float, n int"


def _as_rows(closed: DataFrame) -> DataFrame:
    return closed


def _folder(root: str, batch: int) -> str:
    return f"{root}/windows/{'odd' if batch % 2 else 'even'}"


def _closed_until(windows: DataFrame) -> int | None:
    """End of the last windows to close.  The latest reading lies in an open window, so its time is always there."""
    latest = windows.agg(F.max("latest")).first()[0]
    return None if latest is None else max(latest - DELAY_S, -(1 << 63))


def _sums(readings: DataFrame, size_s: int, slide_s: int, ahead_s: int | None) -> DataFrame:
    """Sums per window of new readings, and the latest time among those whose clock is trusted."""
    trusted = F.lit(True) if ahead_s is None else F.col("ts_s") <= F.unix_seconds("arrival") + ahead_s
    ends = F.explode(means.window_ends(F.col("ts_s"), size_s, slide_s)).alias("window_end")
    return (
        readings.select("topic", "label", "value", ends, F.when(trusted, F.col("ts_s")).alias("time"))
        .groupBy(*KEYS)
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"), F.max("time").alias("latest"))
    )


def start_means(
    readings: DataFrame,
    settings: DataFrame,
    root: str,
    size_s: int = means.MEAN_WINDOW_S,
    slide_s: int = means.MEAN_SLIDE_S,
    ahead_s: int | None = None,
    publish: Callable[[DataFrame], DataFrame] = _as_rows,
    sink: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the means of the allow-listed ones among streamed readings to ``sink``, one folder a batch.

    Only allow-listed readings close windows.  With ``ahead_s``, those stamped more
    than that many seconds after their arrival do not: a clock that runs ahead would
    close the windows of all other sensors.  They wait in their windows until these end.
    """
    sink = sink or f"{root}/means"

    def add(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        sums = _sums(rows, size_s, slide_s, ahead_s)
        if batch:
            before = spark.read.schema(WINDOWS).parquet(_folder(root, batch - 1))
            sums = sums.unionByName(before)
            if (until := _closed_until(before)) is not None:
                sums = sums.where(F.col("window_end") > until)
            sums = sums.groupBy(*KEYS).agg(*[f(c).alias(c) for c, f in (("total", F.sum), ("readings", F.sum), ("latest", F.max))])
        sums.write.mode("overwrite").parquet(_folder(root, batch))
        windows = spark.read.schema(WINDOWS).parquet(_folder(root, batch))
        closed = windows.where(F.col("window_end") <= F.lit(_closed_until(windows)))
        mean = (F.col("total") / F.col("readings")).cast("float").alias("mean")
        publish(closed.select(*KEYS, mean, F.col("readings").cast("int").alias("n"))).write.mode("overwrite").parquet(f"{sink}/batch={batch}")

    allowed = means.allowed_readings(readings, mean_allow_lists(settings))
    writer = allowed.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_means(spark: SparkSession, root: str) -> DataFrame:
    """The means published so far."""
    return read_written(spark, f"{root}/means", MEANS).drop("batch")

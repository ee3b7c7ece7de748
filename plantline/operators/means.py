"""Windowed means of sensor readings per equipment label (or unit).

A reading lies in every window ``[end - size, end)`` whose end is a multiple
of ``slide`` after it; empty windows give no row.  The mean is taken in
double and published as float, NaN when any value is NaN, with the count of
readings.  Windows are in whole seconds, so absurd times need no timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.keys import unit_of

MEAN_WINDOW_S = 120
MEAN_SLIDE_S = 60


def window_ends(ts_s: Column, size_s: int, slide_s: int) -> Column:
    """Ends of all windows that hold a time, in whole seconds.

    Times far outside the range of timestamps keep their windows; only ends
    beyond the range of a long are left out.
    """
    latest = F.try_add(F.try_subtract(ts_s, F.pmod(ts_s, F.lit(slide_s))), F.lit(size_s))
    steps = F.array(*[F.lit(k * slide_s) for k in range(-(-size_s // slide_s))])
    ends = F.transform(steps, lambda step: F.try_subtract(latest, step))
    return F.filter(ends, lambda end: end > ts_s)


def allowed_readings(readings: DataFrame, allow_lists: DataFrame) -> DataFrame:
    """Readings of mean-enabled sensors whose label is on the allow-list.

    Labels compare exactly: case, spaces and Unicode matter.
    """
    joined = readings.join(allow_lists, readings["topic"] == allow_lists["sensor_type"], "inner")
    return joined.where(F.array_contains(F.col("mean_labels"), F.col("label"))).drop("sensor_type", "mean_labels")


def rejected_labels(readings: DataFrame, allow_lists: DataFrame) -> DataFrame:
    """Readings of mean-enabled sensors whose label is not on the allow-list."""
    joined = readings.join(allow_lists, readings["topic"] == allow_lists["sensor_type"], "inner")
    return joined.where(~F.array_contains(F.col("mean_labels"), F.col("label"))).drop("sensor_type", "mean_labels")


def window_means(
    readings: DataFrame,
    size_s: int = MEAN_WINDOW_S,
    slide_s: int | None = MEAN_SLIDE_S,
    by: str = "label",
) -> DataFrame:
    """``topic, <by>, window_end, mean float, n int`` per non-empty window."""
    slide = slide_s or size_s
    means = F.avg("value").cast("float").alias("mean"), F.count(F.lit(1)).cast("int").alias("n")
    ends = readings.withColumn("window_end", F.explode(window_ends(F.col("ts_s"), size_s, slide)))
    return ends.groupBy("topic", by, "window_end").agg(*means).select("topic", by, "window_end", "mean", "n")


def per_unit(readings: DataFrame) -> DataFrame:
    """Readings with a ``unit`` column; readings without a unit are left out."""
    return readings.withColumn("unit", unit_of(F.col("key"))).where(F.col("unit").isNotNull())


def wide_means(means: DataFrame, sensors) -> DataFrame:
    """One row per label and window with each sensor's mean side by side."""
    cols = [F.first(F.when(F.col("topic") == s, F.col("mean")), ignorenulls=True).alias(s) for s in sensors]
    return (
        means.where(F.col("topic").isin(list(sensors)))
        .groupBy("label", "window_end")
        .agg(*cols, F.sum("n").cast("int").alias("n_total"))
    )


def mean_record(means: DataFrame) -> DataFrame:
    """Nest a mean row into the published record, keyed by its window end."""
    return means.select(
        "topic",
        "label",
        "window_end",
        F.col("window_end").cast("string").alias("key"),
        F.struct(
            F.struct(
                F.col("label").alias("label"),
                F.col("window_end").alias("timestamp"),
                F.col("mean").alias("value"),
            ).alias("data"),
            F.col("n").alias("count"),
        ).alias("record"),
    )

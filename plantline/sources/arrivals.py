"""Rows handed to a stream in the order in which they arrived.

Replaying a topic in slices of its arrival time, rather than all at once, shows what
a streaming job does with late and out-of-order data.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed(rows: DataFrame, folder: str, slice_s: int, clock: str = "arrival") -> Iterator[str]:
    """Add the rows of each slice to one folder, oldest first, and give the folder after each.

    A slice is many files where it is large, so it is written and read in parallel.
    Only the numbers of the slices pass through the driver.
    """
    number = F.floor(F.unix_seconds(clock) / slice_s).alias("_slice")
    numbered = rows.select("*", number)
    numbered.write.partitionBy("_slice").parquet(f"{folder}/slices")
    slices = rows.sparkSession.read.schema(numbered.schema).parquet(f"{folder}/slices")
    for (found,) in slices.select("_slice").distinct().orderBy("_slice").collect():
        slices.where(F.col("_slice") == found).select(*rows.columns).write.mode("append").parquet(f"{folder}/arrived")
        yield f"{folder}/arrived"

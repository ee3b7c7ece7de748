"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantline.functions.workspace import fresh_dir

# A task holds a whole row group of the file it writes in memory.
ROW_GROUP_BYTES = 16 << 20


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write a table once and read it back: its lineage ends there and no loss of an executor repeats it."""
    path = fresh_dir(df.sparkSession, kind)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

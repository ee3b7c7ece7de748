"""Run a streaming query into a parquet sink under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantline.functions.workspace import fresh_dir


def start(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    name: str | None = None,
    mode: str = "append",
    partition_by: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``df`` writing parquet to ``sink`` with offsets and state in ``checkpoint``.

    A stable ``checkpoint`` per job is what lets a stopped query resume where
    it left off; ``available_now`` drains what is there and stops.
    """
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def drain(spark: SparkSession, df: DataFrame, kind: str, partition_by: list[str] | None = None) -> DataFrame:
    """Run ``df`` over everything available into a fresh sink and read the sink back."""
    root = fresh_dir(spark, kind)
    q = start(df, f"{root}/out", f"{root}/checkpoint", partition_by=partition_by)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema(df.schema).parquet(f"{root}/out")

"""Reaction performance as a stream that can be stopped and restarted.

One query decodes the reactor records and writes each once, quarantine
included.  A second adds every batch of readings to a table by event day and
pairs it with what the table holds of those days.  Nothing is kept in memory
between batches, so a pair's records may arrive any time apart.

A batch that is repeated after a failure adds the same pairs again, and readers
take each pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.functions.workspace import read_written
from plantline.operators import reactor, records
from plantline.operators.curated import event_day
from plantline.sources.registry import Registry
from plantline.sources.tables import REACTOR_TOPICS
from plantline.streaming import pipeline

RECORD_SCHEMA = pipeline.RECORD_SCHEMA.replace("value double", "n2 double, h2 double, nh3 double")
STORED = "topic string, partition int, offset bigint, key binary, label string, ts_s bigint, n2 double, h2 double, nh3 double"
PERFORMANCE_SCHEMA = (
    "key binary, label string, feed_partition int, feed_offset bigint, product_partition int, product_offset bigint, "
    "feed_ts_s bigint, product_ts_s bigint, feed_n2 double, feed_h2 double, feed_nh3 double, "
    "product_n2 double, product_h2 double, product_nh3 double, efficiency double"
)
PAIR = ["feed_partition", "feed_offset", "product_partition", "product_offset"]


def _pairs_of_batch(table: DataFrame, batch: int) -> DataFrame:
    """Pairs in which the later of both readings came with this batch."""
    new = table.where(F.col("batch") == batch)
    reach = [event_day(F.try_add("ts_s", F.lit(s))) for s in (-reactor.MAX_DELAY_S, 0, reactor.MAX_DELAY_S)]
    # At most one number for each day since 2000, so that only their folders are read.
    days = [day for (day,) in new.select(F.explode(F.array(*reach))).distinct().collect()]
    near = table.where(F.col("day").isin(days))
    fresh = reactor.join_sides(reactor.feeds(new), reactor.products(near.where(F.col("batch") <= batch)))
    return fresh.unionByName(reactor.join_sides(reactor.feeds(near.where(F.col("batch") < batch)), reactor.products(new)))


def start_pairs(readings: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Publish the pairs of streamed reactor readings under ``root``."""
    table = f"{root}/readings"
    columns = [c.split()[0] for c in STORED.split(", ")]

    def pair(rows: DataFrame, batch: int) -> None:
        stored = rows.select(*columns, event_day(F.col("ts_s")).alias("day"), F.lit(batch).alias("batch"))
        stored.hint("rebalance", "day").write.mode("append").partitionBy("day", "batch").parquet(table)
        pairs = _pairs_of_batch(rows.sparkSession.read.schema(f"{STORED}, day int, batch int").parquet(table), batch)
        pairs.withColumn("efficiency", reactor.reaction_efficiency()).write.mode("append").parquet(f"{root}/performance")

    writer = readings.writeStream.option("checkpointLocation", f"{root}/checkpoints/pairs").foreachBatch(pair)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_available(messages: DataFrame, registry: Registry, root: str) -> None:
    """Take what has arrived since the last run through decoding and pairing."""
    pipeline.start_decoder(messages, registry, root, topics=REACTOR_TOPICS, fields=records.REACTOR_FIELDS).awaitTermination()
    readings = messages.sparkSession.readStream.schema(RECORD_SCHEMA).parquet(f"{root}/records").where("valid")
    start_pairs(readings, root).awaitTermination()


def performance(spark: SparkSession, root: str) -> DataFrame:
    """The pairs published so far."""
    return read_written(spark, f"{root}/performance", PERFORMANCE_SCHEMA).dropDuplicates(PAIR)

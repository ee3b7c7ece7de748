"""A live status board: each unit's latest readings and alert level.

The stream keeps one line per unit in its state and writes the whole board after
each micro-batch under the batch's number.  Readers take the newest one.  A
batch repeated after a failure writes the same lines again, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.functions.workspace import read_written
from plantline.operators import means, records
from plantline.operators.alerts import CRITICAL, NORMAL, WARNING
from plantline.sources.settings import alert_rules
from plantline.sources.tables import SENSOR_TOPICS

LATER = ["ts_s", "arrival", "topic", "partition", "offset"]
BOARD = f"unit string, label string, last_ts_s bigint, {', '.join(f'{t} double' for t in SENSOR_TOPICS)}, level string, batch int"


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per unit the latest value of each sensor, and label and time of its latest reading.

    Readings whose clock is wrong are left out, as no later one might replace them.
    """
    fault = records.clock_fault(F.col("ts_s"), F.unix_seconds("arrival"))
    rows = means.per_unit(readings).where(fault.isNull())
    last = F.max(F.struct(*LATER, "label")).alias("last")
    by_sensor = [F.max(F.when(F.col("topic") == t, F.struct(*LATER, "value"))).alias(t) for t in SENSOR_TOPICS]
    found = rows.groupBy("unit").agg(last, *by_sensor)
    return found.select("unit", "last.label", F.col("last.ts_s").alias("last_ts_s"), *[F.col(f"{t}.value").alias(t) for t in SENSOR_TOPICS])


def with_level(board: DataFrame, settings: DataFrame) -> DataFrame:
    """The highest alert level among a unit's latest values; null without an alert-enabled sensor."""
    rules = {r.sensor_type: r for r in alert_rules(settings).where(F.col("sensor_type").isin(*SENSOR_TOPICS)).collect()}
    known, over = F.lit(False), {WARNING: F.lit(False), CRITICAL: F.lit(False)}
    for topic, rule in rules.items():
        value = F.col(topic)
        known = known | value.isNotNull()
        for level, limit in ((WARNING, rule.warning), (CRITICAL, rule.critical)):
            if limit is not None:
                over[level] = over[level] | F.coalesce(~F.isnan(value) & (value > limit), F.lit(False))
    level = F.when(over[CRITICAL], CRITICAL).when(over[WARNING], WARNING).when(known, NORMAL)
    return board.withColumn("level", level)


def start_board(readings: DataFrame, settings: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the board under ``root`` up to date from streamed readings."""
    board = with_level(latest_readings(readings), settings)

    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("append").parquet(f"{root}/board/batch={batch}")

    writer = board.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoints/board").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The newest board, one line per unit."""
    boards = read_written(spark, f"{root}/board", BOARD)
    newest = boards.agg(F.max("batch")).first()[0]
    return boards.where(F.col("batch") == newest).drop("batch").dropDuplicates(["unit"])

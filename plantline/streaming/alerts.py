"""Cooldown alerts as a stream, with the running timers in a small table.

Every micro-batch is walked by the rules of ``plantline.operators.alerts``, which
split a busy label over many tasks, from the timers that the batch before left.
The batch then writes its alerts and the new timers.  Timers lie in two folders
that batches use in turn, so a batch that is repeated after a failure reads the
same timers and writes the same results again.

A first set of timers can be handed over from a table job, so that a live job goes
on where the history ended.  ``idle`` lets go of the timers of a group without
readings for that long, by arrival time, so that its next breach alerts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.functions.workspace import exists, read_written
from plantline.operators import alerts as ops

COLUMNS = ["topic", "partition", "offset", "label", "ts_s", "value", "level"]


ALERTS = "topic string, partition int, offset bigint, label string, ts_s bigint, value double, level string"


def backfill(levels: DataFrame, root: str, group=("topic", "label")) -> None:
    """Write the alerts of a table and leave their timers to the job under ``root``, not yet started."""
    _walk(levels, -1, ops.no_timers(levels, group), list(group), root, f"{root}/alerts", _as_rows)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/alerts", ALERTS).drop("batch")


def _as_rows(alerts: DataFrame) -> DataFrame:
    return alerts.select(*COLUMNS)


def _timer_folder(root: str, batch: int) -> str:
    return f"{root}/timers/{'odd' if batch % 2 else 'even'}"


def _timers_before(levels: DataFrame, group: list[str], root: str, batch: int) -> DataFrame:
    """The timers that the batch before left; the first batch may have none before it."""
    if batch == 0 and not exists(levels.sparkSession, _timer_folder(root, -1)):
        return ops.no_timers(levels, group)
    return levels.sparkSession.read.parquet(_timer_folder(root, batch - 1))


def _still_used(timers: DataFrame, levels: DataFrame, group: list[str], idle: str) -> DataFrame:
    """The timers without those of groups whose new readings arrived too long after the last."""
    again = levels.groupBy(*group).agg(F.min("arrival").alias("_again"))
    late = F.col("_again") > F.col("seen") + F.expr(f"INTERVAL {idle}")
    return timers.join(again, group, "left").where(~F.coalesce(late, F.lit(False))).drop("_again")


def _walk(levels: DataFrame, batch: int, timers: DataFrame, group: list[str], root: str, sink: str, publish: Callable) -> None:
    """Write the alerts of one batch and the timers it leaves; doing it again changes nothing."""
    fired = f"{root}/fired/{'odd' if batch % 2 else 'even'}"
    ops.cooldown_alerts(levels, group, timers=timers).write.mode("overwrite").parquet(fired)
    alerts = levels.sparkSession.read.schema(levels.schema).parquet(fired)
    ops.next_timers(levels, alerts, timers, group).write.mode("overwrite").parquet(_timer_folder(root, batch))
    publish(alerts).write.mode("overwrite").parquet(f"{sink}/batch={batch}")


def start_alerts(
    levels: DataFrame,
    root: str,
    group=("topic", "label"),
    idle: str | None = None,
    publish: Callable[[DataFrame], DataFrame] = _as_rows,
    sink: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the alerts of a stream of classified readings to ``sink``, one folder a batch."""
    group, sink = list(group), sink or f"{root}/alerts"

    def walk(rows: DataFrame, batch: int) -> None:
        timers = _timers_before(rows, group, root, batch)
        if idle:
            timers = _still_used(timers, rows, group, idle)
        _walk(rows, batch, timers, group, root, sink, publish)

    writer = levels.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(walk)
    return (writer.trigger(availableNow=True) if available_now else writer).start()

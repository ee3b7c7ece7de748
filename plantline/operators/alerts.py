"""Threshold levels and warning/critical alerts with per-level cooldowns.

Rules, per group (sensor and label by default) walked in event order
``(ts_s, arrival, partition, offset)``:

* a NORMAL reading clears both timers and emits nothing;
* a breach emits when its level has no timer, no cooldown is configured, or
  ``ts_s - timer >= cooldown``; only an emitted alert moves its own level's
  timer; a suppressed critical never falls back to a warning.

The walk is sequential, but its state resets at known points, which is what
lets it run in parallel without putting a whole group into one task:

1. A breach is a *restart* when its timer is certainly free: it is the first
   breach of its level since the last NORMAL reading, or at least one
   cooldown after the previous breach of its level.  "Previous NORMAL" and
   "previous breach" are prefix lookups, computed per time bucket of a group
   with a window, plus a carry from earlier buckets taken from one small
   summary row per bucket.  No task holds more than one bucket of one group.
2. Each breach belongs to the segment opened by the latest restart of its
   level (the same bucket-and-carry lookup).
3. Within a segment (breaches of one level, each less than a cooldown after
   the previous one, no NORMAL between) the greedy cooldown walk reads the
   breaches in order and holds only the time of the last alert, however long
   the segment is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


NORMAL, WARNING, CRITICAL = "NORMAL", "WARNING", "CRITICAL"
LEVEL_RANK = {NORMAL: 0, WARNING: 1, CRITICAL: 2}

# Width of the time buckets that split one group's walk across tasks.
BUCKET_S = 3600


def classify(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings of alert-enabled sensors with their ``level`` and ``cooldown_s``.

    Comparisons are strict, a null threshold never matches and NaN is NORMAL
    (Spark orders NaN above every number, so it is excluded explicitly).
    """
    r = rules
    df = readings.join(r, readings["topic"] == r["sensor_type"], "inner").drop("sensor_type")
    v = F.col("value")
    real = ~F.isnan(v)
    level = (
        F.when(real & (v > F.col("critical")), F.lit(CRITICAL))
        .when(real & (v > F.col("warning")), F.lit(WARNING))
        .otherwise(F.lit(NORMAL))
    )
    return df.withColumn("level", level).drop("warning", "critical")


def _order_key() -> F.Column:
    return F.struct("ts_s", "arrival", "partition", "offset")


def _carry(rows: DataFrame, group: list[str], summaries: dict[str, F.Column]) -> DataFrame:
    """Per (group, bucket): the max of each summary over all earlier buckets."""
    per_bucket = rows.groupBy(*group, "_bucket").agg(*[expr.alias(name) for name, expr in summaries.items()])
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *group, "_bucket", *[F.max(name).over(w).alias(f"{name}_carry") for name in summaries]
    )


def cooldown_alerts(
    levels: DataFrame,
    group=("topic", "label"),
    bucket_s: int = BUCKET_S,
    checkpoint: bool = True,
    timers: DataFrame | None = None,
) -> DataFrame:
    """Emitted alerts among ``levels`` rows (one row per alert, same columns).

    ``levels`` needs ``topic, partition, offset, ts_s, arrival, level,
    cooldown_s`` and the ``group`` columns; ``cooldown_s`` must be constant
    within a group (null: every breach alerts).  ``timers`` holds what earlier
    readings left running, as ``next_timers`` gives it.
    """
    group = list(group)
    cols = levels.columns
    if timers is None:
        running = F.lit(None).cast("long")
        lv = levels.select("*", running.alias("_w_run"), running.alias("_c_run"))
    else:
        carried = timers.select(*group, F.col(WARNING).alias("_w_run"), F.col(CRITICAL).alias("_c_run"))
        lv = levels.join(carried, group, "left")
    lv = lv.withColumn("_ok", _order_key())
    untimed = lv.where(F.col("cooldown_s").isNull() & (F.col("level") != NORMAL)).select(*cols)

    timed = lv.where(F.col("cooldown_s").isNotNull()).withColumn(
        "_bucket", F.floor(F.col("ts_s") / F.lit(bucket_s)).cast("long")
    )
    lvl = F.col("level")
    stamp = F.struct(F.col("_ok").alias("ok"), F.col("ts_s").alias("ts"))

    # 1. Previous NORMAL and previous breach of each level, strictly before.
    before = Window.partitionBy(*group, "_bucket").orderBy("_ok").rowsBetween(Window.unboundedPreceding, -1)
    timed = timed.select(
        "*",
        F.max(F.when(lvl == NORMAL, F.col("_ok"))).over(before).alias("_n_loc"),
        F.max(F.when(lvl == WARNING, stamp)).over(before).alias("_w_loc"),
        F.max(F.when(lvl == CRITICAL, stamp)).over(before).alias("_c_loc"),
    )
    carry = _carry(
        timed,
        group,
        {
            "_n": F.max(F.when(lvl == NORMAL, F.col("_ok"))),
            "_w": F.max(F.when(lvl == WARNING, stamp)),
            "_c": F.max(F.when(lvl == CRITICAL, stamp)),
        },
    )
    timed = timed.join(carry, [*group, "_bucket"], "left")
    last_n = F.coalesce("_n_loc", "_n_carry")
    last_same = F.when(lvl == WARNING, F.coalesce("_w_loc", "_w_carry")).when(
        lvl == CRITICAL, F.coalesce("_c_loc", "_c_carry")
    )
    running = F.when(last_n.isNull(), F.when(lvl == WARNING, F.col("_w_run")).otherwise(F.col("_c_run")))
    free = last_same.isNull() | (last_n.isNotNull() & (last_n > last_same["ok"])) | _cooled_down(last_same["ts"])
    breaches = timed.where(lvl != NORMAL).select(
        *cols, "_ok", "_bucket", (free & (running.isNull() | _cooled_down(running))).alias("_restart")
    )
    if checkpoint and not breaches.isStreaming and breaches.sparkSession.sparkContext.getCheckpointDir():
        # Steps 2 and 3 read the breaches twice; materialise them once in the
        # checkpoint folder rather than re-running step 1 for each read.
        breaches = breaches.checkpoint()

    # 2. Segment: the latest restart of the same level at or before the breach.
    upto = Window.partitionBy(*group, "_bucket").orderBy("_ok").rowsBetween(Window.unboundedPreceding, 0)
    restart_w = F.when(F.col("_restart") & (lvl == WARNING), F.col("_ok"))
    restart_c = F.when(F.col("_restart") & (lvl == CRITICAL), F.col("_ok"))
    breaches = breaches.select(
        "*",
        F.max(restart_w).over(upto).alias("_sw_loc"),
        F.max(restart_c).over(upto).alias("_sc_loc"),
    )
    carry2 = _carry(breaches, group, {"_sw": F.max(restart_w), "_sc": F.max(restart_c)})
    breaches = breaches.join(carry2, [*group, "_bucket"], "left").select(
        *cols,
        "_ok",
        "_restart",
        F.when(lvl == WARNING, F.coalesce("_sw_loc", "_sw_carry"))
        .otherwise(F.coalesce("_sc_loc", "_sc_carry"))
        .alias("_seg"),
    )

    # 3. Greedy cooldown walk within each segment.
    breaches = breaches.withColumn("_carried", F.lit(False))
    if timers is not None:
        # Breaches before the first restart wait for the timer that was running: it leads their segment.
        each = F.inline(F.array(*[F.struct(F.lit(x).alias("level"), F.col(x).alias("ts_s")) for x in (WARNING, CRITICAL)]))
        leads = timers.select(*group, each).where("ts_s IS NOT NULL").select("*", F.lit(True).alias("_restart"), F.lit(True).alias("_carried"))
        breaches = breaches.unionByName(leads, allowMissingColumns=True)
    segment = [*group, "level", "_seg"]
    ordered = breaches.repartition(*segment).sortWithinPartitions(*segment, "_ok").select(*cols, "_restart", "_carried")
    timed_alerts = ordered.mapInArrow(_cooldown_walk(), ordered.schema).where("NOT _carried").select(*cols)
    return untimed.unionByName(timed_alerts)


def _cooled_down(since: Column) -> Column:
    """Whether a full cooldown has passed; times too far apart for a long certainly have one."""
    return F.coalesce(F.try_subtract("ts_s", since) >= F.col("cooldown_s"), F.col("ts_s") > since)


def no_timers(levels: DataFrame, group=("topic", "label")) -> DataFrame:
    """The empty table of timers that ``next_timers`` starts from."""
    none = F.lit(None).cast("long")
    return levels.limit(0).select(*group, none.alias(WARNING), none.alias(CRITICAL), F.lit(None).cast("timestamp").alias("seen"))


def next_timers(levels: DataFrame, alerts: DataFrame, timers: DataFrame, group=("topic", "label")) -> DataFrame:
    """What ``levels`` and the ``alerts`` among them leave running, one row per group.

    ``WARNING`` and ``CRITICAL`` hold the time of the last alert that no NORMAL reading
    followed; ``seen`` is when the group's latest reading arrived.
    """
    stamp = F.struct(_order_key().alias("ok"), F.col("ts_s").alias("ts"))
    lvl = F.col("level")
    read = levels.groupBy(*group).agg(F.max(F.when(lvl == NORMAL, _order_key())).alias("n"), F.max("arrival").alias("seen"))
    fired = alerts.groupBy(*group).agg(*[F.max(F.when(lvl == x, stamp)).alias(f"_{x}") for x in (WARNING, CRITICAL)])
    parts = read.unionByName(fired, allowMissingColumns=True).unionByName(timers, allowMissingColumns=True)
    names = ["n", "seen", f"_{WARNING}", f"_{CRITICAL}", WARNING, CRITICAL]
    rows = parts.groupBy(*group).agg(*[F.max(name).alias(name) for name in names])

    def running(level: str) -> Column:
        last = F.col(f"_{level}")
        since = F.when(F.col("n").isNull() | (last["ok"] > F.col("n")), last["ts"])
        return F.coalesce(since, F.when(F.col("n").isNull(), F.col(level))).alias(level)

    return rows.select(*group, running(WARNING), running(CRITICAL), "seen")


def _cooldown_walk():
    """A function that keeps the alerts among sorted breaches; every segment begins with a restart."""

    def walk(batches):
        import pyarrow as pa

        last = None
        for batch in batches:
            fired = []
            for restart, ts, cooldown in zip(*[batch.column(c).to_pylist() for c in ("_restart", "ts_s", "cooldown_s")]):
                fire = restart or ts - last >= cooldown
                last = ts if fire else last
                fired.append(fire)
            yield batch.filter(pa.array(fired, pa.bool_()))

    return walk


def alert_title(level: F.Column, topic: F.Column, value: F.Column, label: F.Column) -> F.Column:
    """``<LEVEL>: <topic> value <v> exceeds <lvl> threshold for sensor <label>``.

    ``v`` is the double printed the JVM way (shortest round-trip digits,
    ``1.0E7`` style beyond the plain range).
    """
    return F.concat(
        level,
        F.lit(": "),
        topic,
        F.lit(" value "),
        value.cast("string"),
        F.lit(" exceeds "),
        F.lower(level),
        F.lit(" threshold for sensor "),
        label,
    )


def alert_record(alerts: DataFrame, day_seconds: int = 86400) -> DataFrame:
    """Published event fields: title, day number and the alert flag."""
    return alerts.select(
        "topic",
        "partition",
        "offset",
        alert_title(F.col("level"), F.col("topic"), F.col("value"), F.col("label")).alias("title"),
        F.floor(F.col("ts_s") / F.lit(day_seconds)).cast("long").alias("day"),
        (F.col("level") == CRITICAL).alias("is_alert"),
    )


def episodes(levels: DataFrame, alerts: DataFrame, group=("topic", "label"), bucket_s: int = BUCKET_S) -> DataFrame:
    """Maximal runs of consecutive breaching readings between NORMAL readings.

    A breach's episode is named by the last NORMAL reading before it (found
    per time bucket with a carry, as in ``cooldown_alerts``), so one group's
    history is never a single task.
    """
    group = list(group)
    lv = levels.withColumn("_ok", _order_key()).withColumn(
        "_bucket", F.floor(F.col("ts_s") / F.lit(bucket_s)).cast("long")
    )
    lvl = F.col("level")
    before = Window.partitionBy(*group, "_bucket").orderBy("_ok").rowsBetween(Window.unboundedPreceding, -1)
    lv = lv.select("*", F.max(F.when(lvl == NORMAL, F.col("_ok"))).over(before).alias("_n_loc"))
    carry = _carry(lv, group, {"_n": F.max(F.when(lvl == NORMAL, F.col("_ok")))})
    lv = lv.join(carry, [*group, "_bucket"], "left").where(lvl != NORMAL)
    lv = lv.withColumn("_episode", F.coalesce("_n_loc", "_n_carry"))
    flagged = lv.join(
        alerts.select("topic", "partition", "offset", F.lit(1).alias("_alert")),
        ["topic", "partition", "offset"],
        "left",
    )
    return flagged.groupBy(*group, "_episode").agg(
        F.min("ts_s").alias("start_s"),
        F.max("ts_s").alias("end_s"),
        F.count(F.lit(1)).alias("n"),
        F.when(F.max((lvl == CRITICAL).cast("int")) == 1, F.lit(CRITICAL)).otherwise(F.lit(WARNING)).alias("peak"),
        F.max("value").alias("max_value"),
        F.count("_alert").alias("n_alerts"),
    ).drop("_episode")

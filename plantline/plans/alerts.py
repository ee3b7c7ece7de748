"""Threshold levels, cooldown alerts and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.functions.keys import unit_of
from plantline.functions.workspace import fresh_dir
from plantline.operators import alerts as ops
from plantline.operators import equipment, scans, thresholds
from plantline.plans import inputs, means
from plantline.sources import settings as cfg
from plantline.sources.tables import INSPECTIONS, read_table

ALERT_COLUMNS = ["topic", "partition", "offset", "label", "ts_s", "value", "level"]


def levels_with_rules(spark: SparkSession, data_dir: str, rules: DataFrame) -> DataFrame:
    return ops.classify(inputs.readings(spark, data_dir), rules)


def levels(spark: SparkSession, data_dir: str, literal_units: bool = False) -> DataFrame:
    return levels_with_rules(spark, data_dir, cfg.alert_rules(inputs.settings(spark, data_dir), literal_units))


def threshold_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of an alert-enabled sensor as NORMAL, WARNING or CRITICAL."""
    return levels(spark, data_dir).select(*ALERT_COLUMNS)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning and critical alerts per sensor and label with per-level cooldowns."""
    return ops.cooldown_alerts(levels(spark, data_dir)).select(*ALERT_COLUMNS)


def alerts_no_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breach as an alert."""
    return levels(spark, data_dir).where(F.col("level") != ops.NORMAL).select(*ALERT_COLUMNS)


def alerts_literal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts as the shipped job computes them: cooldown ms read as seconds, day in ms."""
    out = ops.cooldown_alerts(levels(spark, data_dir, literal_units=True))
    return out.select(*ALERT_COLUMNS, F.floor(F.col("ts_s") / F.lit(86_400_000)).cast("long").alias("day"))


def alerts_default_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in the documented single-threshold mode (base, 1.5 x base, 300 s)."""
    rules = cfg.default_level_rules(inputs.settings(spark, data_dir))
    return ops.cooldown_alerts(levels_with_rules(spark, data_dir, rules)).select(*ALERT_COLUMNS)


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert as the published event record: title, day number, alert flag."""
    return ops.alert_record(ops.cooldown_alerts(levels(spark, data_dir)))


def unit_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    lv = levels(spark, data_dir).withColumn("unit", unit_of(F.col("key")))
    return lv.where(F.col("unit").isNotNull())


def alerts_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with cooldown timers per equipment unit instead of per label."""
    out = ops.cooldown_alerts(unit_levels(spark, data_dir), group=("topic", "unit"))
    return out.select("topic", "partition", "offset", "unit", "label", "ts_s", "value", "level")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive breaches between normal readings, with their peak."""
    lv = levels(spark, data_dir)
    return ops.episodes(lv, ops.cooldown_alerts(lv)).select(
        "topic", "label", "start_s", "end_s", "n", "peak", "max_value", "n_alerts"
    )


def breach_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reading, warning, critical and alert counts per sensor and label."""
    lv = levels(spark, data_dir)
    fired = ops.cooldown_alerts(lv).select("topic", "partition", "offset", F.lit(1).alias("_alert"))
    df = lv.join(fired, ["topic", "partition", "offset"], "left")
    lvl = F.col("level")
    return df.groupBy("topic", "label", F.floor(F.col("ts_s") / 86400).cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lvl == ops.WARNING, 1)).alias("n_warning"),
        F.count(F.when(lvl == ops.CRITICAL, 1)).alias("n_critical"),
        F.count("_alert").alias("alerts"),
    )


def top_units_by_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten equipment units with the most alerts (ties by unit, byte order)."""
    lv = levels(spark, data_dir)
    fired = ops.cooldown_alerts(lv).withColumn("unit", unit_of(F.col("key"))).where(F.col("unit").isNotNull())
    per_unit = fired.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count(F.when(F.col("level") == ops.CRITICAL, 1)).alias("n_critical"),
    )
    # Byte order of UTF-8 text equals Spark's binary string order.
    top = per_unit.orderBy(F.col("n_alerts").desc(), F.col("unit").cast("binary").asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("n_alerts").desc(), F.col("unit").cast("binary").asc()))
    return top.select(rank.cast("int").alias("rank"), "unit", "n_alerts", "n_critical")


def unit_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings, breaches, alerts and worst level per equipment unit."""
    lv = unit_levels(spark, data_dir)
    fired = ops.cooldown_alerts(lv, group=("topic", "unit"))
    fired = fired.select("topic", "partition", "offset", F.lit(1).alias("_alert"))
    df = lv.join(fired, ["topic", "partition", "offset"], "left")
    rank = F.when(F.col("level") == ops.CRITICAL, 2).when(F.col("level") == ops.WARNING, 1).otherwise(0)
    out = df.groupBy("unit", F.floor(F.col("ts_s") / 86400).cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(rank > 0, 1)).alias("n_breaches"),
        F.count("_alert").alias("n_alerts"),
        F.max(rank).alias("_worst"),
    )
    worst = F.when(F.col("_worst") == 2, ops.CRITICAL).when(F.col("_worst") == 1, ops.WARNING).otherwise(ops.NORMAL)
    return out.select("unit", "day", "n", "n_breaches", "n_alerts", worst.alias("worst"))


def effective_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert rule table the jobs apply, checked: warning below critical."""
    return cfg.effective_rules(inputs.settings(spark, data_dir))


def mean_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose mean is above the sensor's warning or critical threshold."""
    windows = means.sliding_mean(spark, data_dir).withColumn("value", F.col("mean").cast("double"))
    lv = ops.classify(windows, cfg.alert_rules(inputs.settings(spark, data_dir)))
    return lv.where(F.col("level") != ops.NORMAL).select("topic", "label", "window_end", "mean", "n", "level")


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between a unit's first warning and its first critical reading, per equipment type.

    Episodes are runs of breaches between NORMAL readings; only those that turn
    critical count, under the label of their first critical reading.
    """
    at = F.struct("ts_s", "arrival", "partition", "offset")
    lv = unit_levels(spark, data_dir).withColumn("_normal", F.when(F.col("level") == ops.NORMAL, at))
    lv = lv.withColumn("_bucket", F.floor(F.col("ts_s") / ops.BUCKET_S).cast("long"))
    lv = scans.max_before(lv, ["topic", "unit"], "_bucket", ["ts_s", "arrival", "partition", "offset"], "_normal", "_episode")
    turned = lv.where(F.col("level") != ops.NORMAL).groupBy("topic", "unit", "_episode").agg(
        F.min(F.when(F.col("level") == ops.WARNING, at)).alias("w"),
        F.min(F.when(F.col("level") == ops.CRITICAL, F.struct(at.alias("at"), "label"))).alias("c"),
    )
    lead = F.when(F.col("w") < F.col("c.at"), F.col("c.at.ts_s") - F.col("w.ts_s"))
    turned = turned.where(F.col("c").isNotNull()).select(F.col("c.label").alias("equipment_type"), lead.alias("lead_s"))

    def minutes(share: float):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lead_s)") / F.lit(60.0)

    return turned.groupBy("equipment_type").agg(
        F.count(F.lit(1)).alias("n_critical"),
        F.count("lead_s").alias("n_warned"),
        minutes(0.5).alias("p50_min"),
        minutes(0.9).alias("p90_min"),
    )


def alert_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit alert with the unit's next inspection: what it found and how long it took.

    Alerts and inspections are read backwards in time, so the next inspection is
    the latest one passed; of inspections at the same time the smaller id counts.
    """
    micros = "decimal(26,0)"
    fired = alerts_per_unit(spark, data_dir).select("topic", "partition", "offset", "unit", "ts_s", "level")
    fired = fired.withColumn("_back", (-F.col("ts_s").cast("decimal(19,0)") * F.lit(1_000_000)).cast(micros))
    seen = read_table(spark, data_dir, INSPECTIONS).withColumn("unit", unit_of(F.col("key"))).where(F.col("unit").isNotNull())
    seen = seen.withColumn("_back", (-F.unix_micros("inspected_at")).cast(micros))
    found = F.struct("_back", (-F.col("inspection_id")).alias("id"), F.lower(F.trim("state")).alias("state"))
    rows = seen.select("unit", "_back", found.alias("_found")).unionByName(fired, allowMissingColumns=True)
    rows = rows.withColumn("_is_alert", F.col("_found").isNull())
    rows = rows.withColumn("_day", F.floor(F.col("_back") / F.lit(86_400_000_000)))
    rows = scans.max_before(rows, ["unit"], "_day", ["_back", "_is_alert"], "_found", "_next").where("_is_alert")
    return rows.select(
        "topic",
        "partition",
        "offset",
        "unit",
        "ts_s",
        "level",
        (-F.col("_next.id")).alias("inspection_id"),
        F.col("_next.state").alias("state"),
        ((F.col("_back") - F.col("_next._back")).cast("double") / F.lit(1_000_000.0)).alias("delay_s"),
    )


def fit_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and level the threshold that best separates inspected states, beside the configured one."""
    rules = cfg.alert_rules(inputs.settings(spark, data_dir))
    pairs = F.array(
        F.struct(F.lit(ops.WARNING).alias("level"), F.col("warning").alias("configured")),
        F.struct(F.lit(ops.CRITICAL).alias("level"), F.col("critical").alias("configured")),
    )
    states = equipment.agreed_states(read_table(spark, data_dir, INSPECTIONS)).where(F.col("state").isin(*equipment.STATES))
    readings = levels(spark, data_dir).where(~F.isnan("value")).join(states, "key")
    path = fresh_dir(spark, "state-counts")
    thresholds.state_counts(readings).write.parquet(path)
    return thresholds.best_thresholds(spark.read.parquet(path), rules.select(F.col("sensor_type").alias("topic"), F.inline(pairs)))

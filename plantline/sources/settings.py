"""Per-sensor job settings: which jobs run, label allow-lists, thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.sources.tables import SETTINGS, read_table

# Documented single-threshold mode: critical is this multiple of the base.
DEFAULT_CRITICAL_FACTOR = 1.5
# Documented global cooldown of the single-threshold mode, in seconds.
DEFAULT_COOLDOWN_S = 300.0


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SETTINGS)


def alert_rules(settings: DataFrame, literal_units: bool = False) -> DataFrame:
    """Alert rule per alert-enabled sensor: ``sensor_type, warning, critical, cooldown_s``.

    ``cooldown_ms`` is milliseconds; ``literal_units`` reads it as seconds,
    as the shipped job effectively does.  Null thresholds switch a level off;
    a null cooldown means every breach alerts.
    """
    factor = 1.0 if literal_units else 1000.0
    return settings.where(F.col("events_enabled")).select(
        "sensor_type",
        F.col("warning_threshold").cast("double").alias("warning"),
        F.col("critical_threshold").cast("double").alias("critical"),
        (F.col("cooldown_ms").cast("double") / F.lit(factor)).alias("cooldown_s"),
    )


def default_level_rules(settings: DataFrame) -> DataFrame:
    """Rules of the documented single-threshold mode (base, 1.5 x base, 300 s)."""
    base = F.col("base_threshold").cast("double")
    return settings.where(F.col("events_enabled") & base.isNotNull()).select(
        "sensor_type",
        base.alias("warning"),
        (base * F.lit(DEFAULT_CRITICAL_FACTOR)).alias("critical"),
        F.lit(DEFAULT_COOLDOWN_S).alias("cooldown_s"),
    )


def effective_rules(settings: DataFrame) -> DataFrame:
    """The rule table the alert job applies, with a validity check."""
    w = F.col("warning_threshold").cast("double")
    c = F.col("critical_threshold").cast("double")
    return settings.where(F.col("events_enabled")).select(
        "sensor_type",
        F.col("input_topic").alias("topic"),
        w.alias("warning"),
        c.alias("critical"),
        (F.col("cooldown_ms").cast("double") / F.lit(1000.0)).alias("cooldown_s"),
        F.when(w.isNotNull() & c.isNotNull(), w < c).otherwise(F.lit(True)).alias("valid"),
    )


def mean_allow_lists(settings: DataFrame) -> DataFrame:
    """``sensor_type, mean_labels`` of the sensors whose mean job runs."""
    return settings.where(F.col("mean_enabled")).select("sensor_type", "mean_labels")

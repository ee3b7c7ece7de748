"""Sliding, tumbling and per-unit means of sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import means
from plantline.plans import inputs
from plantline.sources.settings import mean_allow_lists
from plantline.sources.tables import JOINED_SENSORS

# Sliding means stated in SQL over the decoded readings and the settings:
# each reading counts in the two windows ending at the next two minute marks.
SLIDING_MEAN_SQL = """
SELECT r.topic, r.label, (r.ts_s // 60 + o.k) * 60 AS window_end,
       CASE WHEN bool_or(isnan(r.value)) THEN CAST('NaN' AS FLOAT) ELSE CAST(avg(r.value) AS FLOAT) END AS mean,
       CAST(count(*) AS INTEGER) AS n
FROM decode_readings r
JOIN sensor_settings s ON s.sensor_type = r.topic AND s.mean_enabled
CROSS JOIN (VALUES (1), (2)) o(k)
WHERE list_contains(s.mean_labels, r.label)
GROUP BY r.topic, r.label, (r.ts_s // 60 + o.k) * 60
"""

# Two-hour windows every hour, same input.
SLIDING_MEAN_HOURLY_SQL = SLIDING_MEAN_SQL.replace("60", "3600")

# Non-overlapping two-minute windows, same input.
TUMBLING_MEAN_SQL = """
SELECT r.topic, r.label, (r.ts_s // 120 + 1) * 120 AS window_end,
       CASE WHEN bool_or(isnan(r.value)) THEN CAST('NaN' AS FLOAT) ELSE CAST(avg(r.value) AS FLOAT) END AS mean,
       CAST(count(*) AS INTEGER) AS n
FROM decode_readings r
JOIN sensor_settings s ON s.sensor_type = r.topic AND s.mean_enabled
WHERE list_contains(s.mean_labels, r.label)
GROUP BY ALL
"""


def mean_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the mean job keeps: mean-enabled sensors, allow-listed labels."""
    return means.allowed_readings(inputs.readings(spark, data_dir), mean_allow_lists(inputs.settings(spark, data_dir)))


def sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per sensor and label over 2-minute windows every minute."""
    return means.window_means(mean_input(spark, data_dir), 120, 60)


def sliding_mean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per sensor and label over 2-hour windows every hour."""
    return means.window_means(mean_input(spark, data_dir), 7200, 3600)


def tumbling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per sensor and label over non-overlapping 2-minute windows."""
    return means.window_means(mean_input(spark, data_dir), 120, None)


def mean_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 2-minute mean per sensor and equipment unit."""
    return means.window_means(means.per_unit(mean_input(spark, data_dir)), 120, 60, by="unit")


def sliding_mean_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main sensors' sliding means side by side per label and window."""
    return means.wide_means(sliding_mean(spark, data_dir), JOINED_SENSORS)


def mean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding means nested into the published record, keyed by window end."""
    return means.mean_record(sliding_mean(spark, data_dir))


def label_allowlist_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the mean job drops per sensor and label as written."""
    rejected = means.rejected_labels(inputs.readings(spark, data_dir), mean_allow_lists(inputs.settings(spark, data_dir)))
    return rejected.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile per sensor and allowed label."""
    df = mean_input(spark, data_dir).where(~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], 10000)
    out = df.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("topic", "label", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])

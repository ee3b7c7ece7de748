"""Thresholds that best tell inspected equipment states apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators import scans
from plantline.operators.alerts import CRITICAL, WARNING

GROUP = ["topic", "level"]


def state_counts(readings: DataFrame) -> DataFrame:
    """Per topic, level and value: readings of states the level should flag (``pos``) and others (``neg``).

    A warning should flag worn and faulty equipment, a critical alert only faulty.
    """
    seen = {s: F.count(F.when(F.col("state") == s, 1)).alias(s) for s in ("normal", "worn", "fault")}
    counts = readings.groupBy("topic", "value").agg(*seen.values())
    normal, worn, fault = map(F.col, seen)
    levels = F.array(
        F.struct(F.lit(WARNING).alias("level"), (worn + fault).alias("pos"), normal.alias("neg")),
        F.struct(F.lit(CRITICAL).alias("level"), fault.alias("pos"), (normal + worn).alias("neg")),
    )
    return counts.select("topic", "value", F.inline(levels))


def best_thresholds(counts: DataFrame, configured: DataFrame) -> DataFrame:
    """The threshold with the largest lead of hit rate over false alarm rate, beside the configured one.

    ``configured`` has a threshold, or null, for each topic and level.  Readings
    above a threshold are flagged; of equally good thresholds the smallest counts.
    """
    above = F.col("value") > F.col("configured")
    totals = counts.join(configured, GROUP).groupBy(*GROUP, "configured").agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("_hits"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("_false"),
    )
    totals = totals.where("n_pos > 0 AND n_neg > 0")
    rows = scans.running_totals(counts, GROUP, "value", ["pos", "neg"]).join(totals, GROUP)
    hits, false = F.col("n_pos") - F.col("pos"), F.col("n_neg") - F.col("neg")
    # Products of two counts can exceed a long.
    lead = hits.cast("decimal(19,0)") * F.col("n_neg").cast("decimal(18,0)") - false.cast("decimal(19,0)") * F.col("n_pos").cast("decimal(18,0)")
    best = F.max_by(F.struct("value", hits.alias("hits"), false.alias("false")), F.struct(lead, -F.col("value"))).alias("b")
    rows = rows.groupBy(*GROUP, "n_pos", "n_neg", "configured", "_hits", "_false").agg(best)
    is_set = F.col("configured").isNotNull()
    return rows.select(
        *GROUP,
        "n_pos",
        "n_neg",
        F.col("b.value").alias("best"),
        (F.col("b.hits") / F.col("n_pos")).alias("best_hit"),
        (F.col("b.false") / F.col("n_neg")).alias("best_false"),
        "configured",
        F.when(is_set, F.col("_hits") / F.col("n_pos")).alias("configured_hit"),
        F.when(is_set, F.col("_false") / F.col("n_neg")).alias("configured_false"),
    )

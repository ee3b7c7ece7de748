"""Reactor gas pairs: a feed reading and the product reading of its batch.

A batch's feed and product readings share a message key; the product is
sampled 15 to 45 s after the feed.  Pairing is an equi-join on key, label and
a slot of time.  A key usually holds one batch, or a few when a reactor's batch
counter restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GASES = ("n2", "h2", "nh3")


MAX_DELAY_S = 60


def feeds(readings: DataFrame) -> DataFrame:
    """Feed readings with a key, their columns named for a pair."""
    return _side(readings, "feed")


def products(readings: DataFrame) -> DataFrame:
    """Product readings with a key, their columns named for a pair."""
    return _side(readings, "product")


def _side(readings: DataFrame, side: str) -> DataFrame:
    rows = readings.where((F.col("topic") == f"reactor_{side}") & F.col("key").isNotNull())
    return rows.select("key", "label", *[F.col(c).alias(f"{side}_{c}") for c in ("partition", "offset", "ts_s", *GASES)])


def join_sides(feed: DataFrame, product: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Pairs with equal key and label, the product 0..max_delay_s after the feed.

    Readings meet in slots of that length, a feed in its own and the next one,
    so the readings of one busy key spread over many tasks.
    """
    slots = F.expr(f"explode(array(feed_ts_s div {max_delay_s}, feed_ts_s div {max_delay_s} + 1))")
    met = feed.withColumn("slot", slots).join(
        product.withColumn("slot", F.expr(f"product_ts_s div {max_delay_s}")), ["key", "label", "slot"]
    )
    in_time = F.try_subtract("product_ts_s", "feed_ts_s").between(0, max_delay_s)
    both = [f"{side}_{c}" for c in ("partition", "offset") for side in ("feed", "product")]
    gases = [f"{side}_{gas}" for side in ("feed", "product") for gas in GASES]
    return met.where(in_time).select("key", "label", *both, "feed_ts_s", "product_ts_s", *gases)


def pair_feed_product(readings: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """All pairs among ``readings``."""
    return join_sides(feeds(readings), products(readings), max_delay_s)


def reaction_efficiency() -> Column:
    """Share of the ammonia that a pair's feed could still give which its product holds.

    The reaction N2 + 3 H2 -> 2 NH3 lowers the total amount of gas, so fractions
    are compared per nitrogen atom, whose number stays.  The scarcer of nitrogen
    and hydrogen limits what the feed can give; null when that is nothing.
    """
    feed_atoms = 2 * F.col("feed_n2") + F.col("feed_nh3")
    product_atoms = 2 * F.col("product_n2") + F.col("product_nh3")
    gained = F.try_divide("product_nh3", product_atoms) - F.try_divide("feed_nh3", feed_atoms)
    possible = F.try_divide(F.least(2 * F.col("feed_n2"), 2 * F.col("feed_h2") / 3), feed_atoms)
    return F.try_divide(gained, possible)


def efficiency(pairs: DataFrame) -> DataFrame:
    """Reaction performance per reactor and day from paired gas readings.

    Ammonia gain is product minus feed NH3 mole fraction; N2 and H2
    conversion are the fractions of the feed's N2 and H2 consumed.
    """
    gain = F.col("product_nh3") - F.col("feed_nh3")
    n2 = F.when(F.col("feed_n2") > 0, (F.col("feed_n2") - F.col("product_n2")) / F.col("feed_n2"))
    h2 = F.when(F.col("feed_h2") > 0, (F.col("feed_h2") - F.col("product_h2")) / F.col("feed_h2"))
    return pairs.groupBy(
        F.col("label").alias("reactor"), F.floor(F.col("feed_ts_s") / 86400).cast("long").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(gain).alias("nh3_gain"),
        F.avg(n2).alias("n2_conversion"),
        F.avg(h2).alias("h2_conversion"),
        F.avg(F.col("product_ts_s") - F.col("feed_ts_s")).alias("mean_delay_s"),
    )

"""Groups too large for one task, as pairs of blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: list[str], id_col: str, most: int) -> DataFrame:
    """Deal the members of each group out so that every two of them meet.

    Groups of up to ``most`` members stay whole.  Larger ones are cut into blocks,
    and each pair of blocks becomes a part of its own.  Adds ``block`` and the
    part's ``low`` and ``high`` block; members of equal blocks meet where the two
    are the same.
    """
    crowds = members.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / most).alias("blocks"))
    dealt = members.join(crowds.where("blocks > 1"), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(id_col), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other)
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")

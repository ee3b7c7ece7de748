"""Connected components of undirected links, by alternating star operations.

The large star links every larger neighbour of a node to the smallest node it
knows; the small star does so for the smaller neighbours.  The number of links
never grows, and after a number of rounds that is logarithmic in the length of
chains every node hangs on the smallest of its component.  Each round is a
minimum per node, combined before it is shuffled, and a join that Spark can
split where a node has many links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of the links ``a``, ``b``.

    Links may repeat or run either way; nodes without links are not returned.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = saved(links.where(F.col("a") != F.col("b")).select(high, low).distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        stars = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = stars.groupBy("a").agg(F.min("b").alias("m"))
        moved = stars.join(nearest, "a")
        stars = moved.select("a", F.col("m").alias("b")).union(moved.where("b != m").select("b", "m"))
        stars = saved(stars.distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """A digest of a set of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("a"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(mixed)).first())


class Forest:
    """Sets of positions that grow together, for the links found inside one task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def roots(self) -> np.ndarray:
        """The root of every position."""
        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]
        return self.root

    def join(self, a: int, b: int) -> bool:
        """Unite two positions; false if they were together already."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.root[max(a, b)] = min(a, b)
        return True

    def find(self, a: int) -> int:
        while self.root[a] != a:
            self.root[a] = a = self.root[self.root[a]]
        return int(a)

"""Near duplicates among embeddings with an inverted multi-index.

Vectors are scaled to length one and cut into halves, each with its own codebook.
A vector's cell is its pair of nearest codewords, so two small codebooks make a
grid of many cells.  From each vector a multi-sequence traversal visits cells in
order of how much farther their codewords are than the nearest ones, until the
target recall is reached, and exact cosines in double precision decide.

How far to go is measured when the codebooks are fitted: sample vectors are moved
by the distance that the least cosine allows, and the traversal must still reach
the cells of all but ``1 - RECALL`` of them.  Codebooks are fitted on at most
``SAMPLE`` vectors; every vector is indexed.

Only vectors with equal labels and lengths are compared.  Equal vectors are
compared once, with the number of their copies.  Cells with more vectors than
``BLOCK`` are compared block by block, and a task hands on link counts and a
spanning forest, never pairs.

Vectors that are null, empty or zero, hold null or non-finite components, or have
no label are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.blocks import in_blocks
from plantline.llm.components import Forest, connected_components
from plantline.llm.saved import saved

LEAST_COSINE = 0.98
RECALL = 0.9999
SAMPLE = 20_000
# Vectors that a cell should hold on average, and that a task compares at once.
CELL_VECTORS = 64
BLOCK = 4096
_MOST_CODEWORDS = 256

MEMBERS = "id long, copies long, vector array<float>, cell int, home boolean"
FOUND = "id long, other long, links long"


@dataclass
class Index:
    """Codebooks of both halves and the squared excess distance at which a traversal ends."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def excess(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each half, how much farther each codeword is than the nearest."""
        found = []
        for half, book in zip(_halves(unit), self.books):
            squares = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            distance = np.sqrt(np.maximum(squares, 0))
            found.append(distance - distance.min(1, keepdims=True))
        return found[0], found[1]

    def home(self, unit: np.ndarray) -> np.ndarray:
        first, second = self.excess(unit)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visited(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells of one vector's traversal, nearest first.

        Codewords of both halves are taken in order of their distance; as soon as a
        row of the grid passes the reach, so do all that follow in it.
        """
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        cells = []
        for i in a:
            if first[i] ** 2 > self.reach:
                break
            fits = np.searchsorted(second[b] ** 2, self.reach - first[i] ** 2, "right")
            cells += [(first[i] ** 2 + second[j] ** 2, int(i) * len(second) + int(j)) for j in b[:fits]]
        return [cell for _, cell in sorted(cells)]


def _halves(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (unit.shape[1] + 1) // 2
    return unit[:, :middle], unit[:, middle:]


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares in range.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    book = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(8):
        nearest = ((book**2).sum(1) - 2 * points @ book.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(book))
        sums = np.stack([np.bincount(nearest, column, len(book)) for column in points.T], 1) if points.shape[1] else book
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def fit(vectors: np.ndarray, n_vectors: int, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> Index:
    """Fit codebooks for ``n_vectors`` on a sample and measure how far to traverse."""
    rng = np.random.default_rng(11)
    unit = _unit(vectors)
    size = int(np.clip(np.ceil(np.sqrt(n_vectors / CELL_VECTORS)), 1, _MOST_CODEWORDS))
    index = Index(tuple(_codebook(half, size, rng) for half in _halves(unit)), 0.0)

    across = rng.normal(size=unit.shape)
    across -= (across * unit).sum(1, keepdims=True) * unit
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    moved = index.home(least_cosine * unit + np.sqrt(1 - least_cosine**2) * across)
    first, second = index.excess(unit)
    rows = np.arange(len(unit))
    needed = first[rows, moved // second.shape[1]] ** 2 + second[rows, moved % second.shape[1]] ** 2
    index.reach = float(np.quantile(needed, recall, method="higher")) * 1.01
    return index


def _usable(vector: Column, label: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = rows.where(_usable(F.col("vector"), F.col("label")))
    classes = saved(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    found = saved(_compare(classes), "vector-links")

    links = found.where("other IS NULL").groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = classes.join(links, "id", "left").join(parts, "id", "left")
    groups = linked.select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    joined = rows.join(groups, ["label", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _compare(classes: DataFrame) -> DataFrame:
    """Link counts and forests of all cells.  Each pair meets in one cell only."""
    spark = classes.sparkSession
    indexes = {}
    for size, n in classes.groupBy(F.size("vector")).count().collect():  # one row per vector length
        of_size = classes.where(F.size("vector") == size)
        sample = of_size.orderBy(F.xxhash64("vector", "label")).limit(SAMPLE).select("vector").toPandas()["vector"]
        indexes[size] = fit(np.stack(sample.to_numpy()).astype(float), n)
    shipped = spark.sparkContext.broadcast(indexes)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                index = shipped.value[size]
                first, second = index.excess(_unit(np.stack(rows["vector"].to_numpy()).astype(float)))
                homes = first.argmin(1) * second.shape[1] + second.argmin(1)
                # Of two cells, the vectors of the lower one visit the higher one.
                cells = [[int(h), *(c for c in index.visited(a, b) if c > h)] for a, b, h in zip(first, second, homes)]
                yield rows.assign(cell=cells, home=homes).explode("cell").assign(home=lambda r: r["home"] == r["cell"]).astype({"cell": "int32"})

    members = classes.select("id", "copies", "vector", "label").mapInPandas(visit, f"{MEMBERS}, label {dict(classes.dtypes)['label']}")
    cell = ["label", "size", "cell"]
    members = members.withColumn("size", F.size("vector"))
    dealt = in_blocks(members, cell, "id", BLOCK)
    return dealt.groupBy(*cell, "low", "high").applyInPandas(_links_within, FOUND)


def _links_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the vectors of one block, or those of one block with another's."""
    rows = rows.sort_values("id", ignore_index=True)
    unit = _unit(np.stack(rows["vector"].to_numpy()).astype(float))
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    home, block = rows["home"].to_numpy(), rows["block"].to_numpy()
    across = rows["low"].iat[0] != rows["high"].iat[0]
    links, forest, edges = np.zeros(len(rows), np.int64), Forest(len(rows)), []
    for start in range(0, len(rows), 512):
        part = slice(start, start + 512)
        near = (unit[part] @ unit.T >= LEAST_COSINE) & (home[part, None] | home)
        near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
        if across:
            near &= block[part, None] != block
        links[part] = near @ copies
        for i in np.flatnonzero(near.any(1)):
            others = np.flatnonzero(near[i])
            roots = forest.roots()
            for j in others[np.unique(roots[others], return_index=True)[1]]:
                if forest.join(start + int(i), int(j)):
                    edges.append((ids[start + i], ids[j], 0))
    counts = [(i, None, n) for i, n in zip(ids, links) if n]
    return pd.DataFrame(counts + edges, columns=["id", "other", "links"]).astype({"id": "int64", "other": "Int64", "links": "int64"})


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

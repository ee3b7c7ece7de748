"""Exact integer centroid clustering with bounds from pivot distances.

Components become integers, so distances, sums and ties are exact and the result
does not depend on how rows are dealt out.  Centroids start as the vectors with the
smallest digests of seed and id; each round assigns every vector to the nearest
centroid (the first of equally near ones) and moves the centroids to the floor of
their vectors' mean.

Few distances are computed in full.  The distances of a vector to some fixed
pivots are measured once and kept as the coordinates of an apex over the simplex
that the pivots span.  The distance of two vectors lies between that of their
apexes and that of one apex and the other's mirror image below the base.  Only
centroids whose lower bound does not pass the smallest upper bound are compared.

Vectors that are null, have another number of components, or hold null, NaN or
infinite ones are left out, as are those with a component beyond ``LARGEST``,
whose squared distances would not fit a long.  Rows that share an id each count,
in the order of their components where the order matters; a missing id counts as an
empty one.  With fewer vectors than centroids, every vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.saved import saved

COMPONENTS = 64
CENTROIDS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
PIVOTS = 16
# Integers up to this give squared distances below 2 ** 63.
LARGEST = 1 << 27
# A pivot must rise this share of its distance above those before it.
_LEAST_RISE = 0.05
# Share of the largest squares that rounding may add to a bound.
_ROUNDING = 1e-9

CLUSTERS = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass
class Simplex:
    """Pivots and their coordinates: pivot i has i coordinates that are not zero."""

    pivots: np.ndarray
    base: np.ndarray

    @staticmethod
    def over(candidates: np.ndarray) -> Simplex:
        """The simplex of those candidates that rise enough above the ones before."""
        simplex = Simplex(candidates[:1], np.zeros((0, 0)))
        for i in range(1, len(candidates)):
            apex = simplex.apexes(candidates[i : i + 1])[0]
            if apex[-1] > _LEAST_RISE * np.linalg.norm(apex):
                size = len(simplex.base)
                base = np.zeros((size + 1, size + 1))
                base[:size, :size], base[size] = simplex.base, apex
                simplex = Simplex(np.concatenate([simplex.pivots, candidates[i : i + 1]]), base)
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates in the span of the pivots, then the height above it, from distances alone."""
        squares = np.stack([_squares(points, pivot) for pivot in self.pivots], 1).astype(float)
        apex = np.zeros((len(points), len(self.pivots)))
        for i, corner in enumerate(self.base):
            lead = squares[:, 0] - squares[:, i + 1] + corner @ corner
            apex[:, i] = (lead / 2 - apex[:, :i] @ corner[:i]) / corner[i]
        apex[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (apex[:, :-1] ** 2).sum(1), 0))
        return apex


def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((points - centre) ** 2).sum(1)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and exact squared distance of each point's nearest centroid, and the distances computed."""
    corners = simplex.apexes(centroids)
    flat = ((apexes[:, None, :-1] - corners[:, :-1]) ** 2).sum(2)
    lower = flat + (apexes[:, None, -1] - corners[:, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + corners[:, -1]) ** 2
    slack = _ROUNDING * ((apexes**2).sum(1) + (corners**2).sum(1).max())
    possible = lower <= (upper.min(1) + slack)[:, None]
    best, distance = np.zeros(len(points), np.int32), np.full(len(points), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, number])
        found = _squares(points[at], centroid)
        closer = found < distance[at]
        best[at[closer]], distance[at[closer]] = number, found[closer]
    return best, distance, int(possible.sum())


def _integers(vector: Column, components: int) -> Column:
    """The scaled components, or null for a vector that is left out."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    return F.when((F.size(vector) == components) & inside, scaled)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _list_column(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column("point"), np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, _list_column(apexes)], [*batch.schema.names, "apex"])

    id_kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(add, f"id {id_kind}, point array<long>, apex array<double>")


def _sums(table: DataFrame, centroids: np.ndarray, simplex: Simplex) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and componentwise sums of each cluster that has any."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), centroids.shape[1]), np.int64)
        for batch in batches:
            points = _matrix(batch.column("point"), np.int64)
            if len(points):
                best, _, _ = nearest(points, _matrix(batch.column("apex"), float), centroids, simplex)
                counts += np.bincount(best, minlength=len(centroids))
                for number in np.unique(best):
                    sums[number] += points[best == number].sum(0)
        used = np.flatnonzero(counts)
        columns = [pa.array(used.astype(np.int32)), pa.array(counts[used]), _list_column(sums[used])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = table.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
    totals = totals.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in totals.orderBy("cluster", "place").collect():  # one row per centroid and component
        found.setdefault(row.cluster, (row.n, []))[1].append(int(row.total))
    return found


def _assigned(table: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance, _ = nearest(_matrix(batch.column("point"), np.int64), _matrix(batch.column("apex"), float), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best), pa.array(distance)], ["id", "cluster", "distance"])

    return table.mapInArrow(assign, f"id {table.schema['id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    n_centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> tuple[DataFrame, list[list[int]]]:
    """``id``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids."""
    usable = vectors.select(F.col(id_col).alias("id"), _integers(F.col(vector_col), components).alias("point"))
    usable = usable.where("point IS NOT NULL")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = usable.orderBy(digest, "point").limit(max(n_centroids, PIVOTS)).select("point").collect()
    if not chosen:
        return usable.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    seeds = np.array([row.point for row in chosen], np.int64)
    simplex, centroids = Simplex.over(seeds), seeds[:n_centroids]
    table = saved(_with_apexes(usable, simplex), "cluster-points")
    for _ in range(rounds):
        moved = centroids.copy()
        for number, (n, sums) in _sums(table, centroids, simplex).items():
            moved[number] = [total // n for total in sums]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    return saved(_assigned(table, centroids, simplex), "clusters"), centroids.tolist()


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the clusters' inertia and centroids."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(number, inertia, sum(sums.values()), digests[number]) for number, inertia in sums.items()]
    clusters = spark.createDataFrame(rows, CLUSTERS)
    joined = found.join(F.broadcast(clusters), "cluster")
    return joined.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Centroid clustering against a plain version in whole numbers."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq

from plantline.llm import centroids


def _plain_version(rows, components=64, n_centroids=8, rounds=10):
    usable = [(i, v) for i, v in rows if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    points = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in usable]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"3:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centres = [p for _, p in order[:n_centroids]]
    table = np.array([p for _, p in points], dtype=object)

    def assign():
        squares = np.stack([((table - np.array(c, dtype=object)) ** 2).sum(1) for c in centres], 1).astype(np.int64)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        best, _ = assign()
        for k in range(len(centres)):
            if (best == k).any():
                centres[k] = [total // int((best == k).sum()) for total in table[best == k].sum(0)]
    best, squares = assign()
    return sorted(((i, int(b), int(s)) for (i, _), b, s in zip(points, best, squares)), key=repr), centres


def test_embeddings_match_plain_version(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    want, centres = _plain_version([(r["vec_id"], r["embedding"]) for r in rows])
    got = centroids.clustered_vectors(spark, odd_dir).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=repr) == want
    inertia = {k: sum(d for _, c, d in want if c == k) for k in range(8)}
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_odd_vectors_match_plain_version(spark):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(5, 4)) * 3
    rows = [(i, (middles[i % 5] + rng.normal(size=4)).tolist()) for i in range(300)]
    nan = float("nan")
    rows += [(300, None), (301, []), (302, [1.0]), (303, [nan] * 4), (304, [1.0, None, 1.0, 1.0]), (305, [float("inf")] * 4)]
    rows += [(7, [9.0] * 4), (7, [9.0] * 4), (None, [0.5] * 4), *[(400 + i, [2.0, -1.0, 0.0, 5.0]) for i in range(50)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS cluster")
    for part, n in ((rows, 8), (rows[:5], 8), (rows[-50:], 3)):
        some = spark.createDataFrame(part, "vec_id long, embedding array<double>") if part is not rows else vectors
        found, centres = centroids.cluster_vectors(some, components=4, n_centroids=n)
        want, plain = _plain_version(part, 4, n)
        assert sorted(map(tuple, found.collect()), key=repr) == want
        assert centres == plain
    found, centres = centroids.cluster_vectors(vectors.limit(0), components=4)
    assert found.count() == 0 and centres == []


def test_bounds_spare_distances_and_lose_no_centroid():
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(8, 64)) * 900
    points = (middles[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 64)) * 200).astype(np.int64)
    simplex = centroids.Simplex.over(points[:16])
    best, distance, computed = centroids.nearest(points, simplex.apexes(points), middles.astype(np.int64), simplex)
    squares = ((points[:, None] - middles.astype(np.int64)) ** 2).sum(2)
    assert (best == squares.argmin(1)).all() and (distance == squares.min(1)).all()
    assert computed < squares.size / 2

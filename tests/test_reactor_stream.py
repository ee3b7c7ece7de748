"""Reactor pairs over many batches, against plain Python."""

import random

from helpers import rows_of
from plantline.functions.workspace import fresh_dir
from plantline.streaming import reactor


def test_pairs_form_however_far_apart_they_arrive(spark):
    rng = random.Random(4)
    times = [*range(86300, 86500, 7), *range(-90, 90, 9), 2**62, 2**62 + 30, -(2**62)]
    rows = [
        (rng.choice(["reactor_feed", "reactor_product"]), 0, i, rng.choice([b"k", b"k", b"m", None]), rng.choice("ab"), rng.choice(times), 0.2, 0.6, 0.1)
        for i in range(400)
    ]
    source, root = fresh_dir(spark, "reactor"), fresh_dir(spark, "pairs")
    for start_row in range(0, 400, 100):
        spark.createDataFrame(rows[start_row : start_row + 100], reactor.STORED).write.mode("append").parquet(source)
        query = reactor.start_pairs(spark.readStream.schema(reactor.STORED).parquet(source), root)
        query.awaitTermination()
        assert not any(p["stateOperators"] for p in query.recentProgress)
    feeds, products = ([r for r in rows if r[0] == topic and r[3]] for topic in ("reactor_feed", "reactor_product"))
    want = [(f[2], q[2]) for f in feeds for q in products if f[3:5] == q[3:5] and 0 <= q[5] - f[5] <= 60]
    assert want and rows_of(spark.read.parquet(f"{root}/performance"), ["feed_offset", "product_offset"]) == sorted(want, key=repr)

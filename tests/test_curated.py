"""Merged tables equal the batch results, in any order and when a batch comes twice."""

import math

from helpers import rows_of
from plantline.operators import curated
from plantline.operators.means import window_means
from plantline.plans import curated as plans
from plantline.plans import means, reports

READING = "topic string, partition int, offset long, key binary, label string, ts_s long, value double, raw_value binary"
# Made-up readings: a copy in a later batch, a time in microseconds and one not a number.
MONDAY = [
    ("pressure", 1, 7, b"P:1", "pump", 1_772_400_000, 2.0, b"a"),
    ("pressure", 0, 3, None, "pump", 1_772_400_030, 4.0, b"b"),
    ("humidity", 0, 1, b"P:1", "pump", 1_772_400_000_000_000, 5.0, b"c"),
]
TUESDAY = [
    ("pressure", 0, 9, b"P:1", "pump", 1_772_400_000, 2.0, b"a"),
    ("pressure", 0, 10, b"P:2", "valve", 1_772_486_400, math.nan, b"d"),
]


def test_copies_collapse_in_any_order(spark, tmp_path):
    batches = [spark.createDataFrame(rows, READING) for rows in (MONDAY, TUESDAY)]
    for name, order in (("forward", (0, 1)), ("back", (1, 0)), ("twice", (0, 1, 0, 0))):
        for i in order:
            curated.merge_by(spark, batches[i], str(tmp_path / name), ["topic", "key", "raw_value"])
        got = spark.read.parquet(str(tmp_path / name))
        assert rows_of(got, ["topic", "partition", "offset"]) == [("humidity", 0, 1), ("pressure", 0, 10), ("pressure", 0, 3), ("pressure", 0, 9)]


def test_late_readings_leave_their_day_alone(spark, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("*.parquet")}

    # Made-up readings of one day: the second batch is late, the third brings an earlier copy of its reading.
    first = [("pressure", 0, i, b"P:%d" % i, "pump", 1_772_400_000 + i, 1.0, b"%d" % i) for i in range(50)]
    late = [("pressure", 1, 9, b"P:x", "pump", 1_772_400_099, 2.0, b"x")]
    copy = [("pressure", 1, 4, b"P:x", "pump", 1_772_400_099, 2.0, b"x")]
    seen = {}
    for rows in (first, late, copy):
        curated.merge_by(spark, spark.createDataFrame(rows, READING), str(tmp_path / "table"), ["topic", "key", "raw_value"])
        kept, seen = seen, files()
        assert not kept or set(kept.items()) & set(seen.items())
    got = rows_of(spark.read.parquet(str(tmp_path / "table")), ["partition", "offset"])
    assert got == sorted([*((0, i) for i in range(50)), (1, 4)], key=repr)


def test_means_follow_late_readings(spark, tmp_path):
    batches = [spark.createDataFrame(rows, READING) for rows in (MONDAY, TUESDAY)]
    want = window_means(batches[0].union(batches[1]))
    for i in (0, 1, 1, 0):
        curated.merge_window_means(spark, batches[i], i, str(tmp_path / "sums"), str(tmp_path / "means"))
    cols = ["topic", "label", "window_end", "mean", "n"]
    assert rows_of(spark.read.parquet(str(tmp_path / "means")), cols) == rows_of(want, cols)


def test_merges_equal_batch_results(spark, small_dir):
    cols = ["topic", "partition", "offset", "key", "label", "ts_s", "value"]
    assert rows_of(plans.merge_readings(spark, small_dir), cols) == rows_of(reports.dedup_readings(spark, small_dir), cols)
    cols = ["topic", "label", "window_end", "mean", "n"]
    assert rows_of(plans.upsert_window_means(spark, small_dir), cols) == rows_of(means.sliding_mean(spark, small_dir), cols)

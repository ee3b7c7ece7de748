"""Alert timers carried from batch to batch, handed over and expired, against a plain fold."""

import random

import pytest
from pyspark.sql import functions as F

from plantline.functions.workspace import fresh_dir
from plantline.operators import alerts as ops
from plantline.streaming import alerts

LEVELS = "topic string, partition int, offset long, label string, ts_s long, value double, level string, cooldown_s double"


def _batches(seed, n=4, size=1500):
    """Made-up readings of three labels, one with most rows; many are late, some have absurd times."""
    rng = random.Random(seed)
    out = []
    for batch in range(n):
        times = lambda: rng.choices([batch * 3000 + rng.randrange(4000), rng.randrange(12000), rng.choice([2**62, -(2**62)])], [80, 19, 1])[0]
        level = lambda: rng.choices(["NORMAL", "WARNING", "CRITICAL"], [2, 60, 38])[0]
        out.append([("p", 0, batch * 10**6 + i, rng.choice("aaaabc"), times(), 1.0, level(), 600.0) for i in range(size)])
    return out


def _fold(batches, timers=None):
    """Offsets of the alerts when every batch is walked in event order from the timers left before."""
    timers, fired = timers or {}, []
    for rows in batches:
        for r in sorted(rows, key=lambda r: (r[4], r[2])):
            if r[6] == "NORMAL":
                timers = {k: v for k, v in timers.items() if k[0] != r[3]}
            elif (r[3], r[6]) not in timers or r[4] - timers[r[3], r[6]] >= 600:
                timers[r[3], r[6]] = r[4]
                fired.append(r[2])
    return sorted(fired)


@pytest.fixture
def feed(spark):
    """Run the live job on one batch after another, as a job that is stopped and started again."""
    source, root = fresh_dir(spark, "levels"), fresh_dir(spark, "alerts")

    def run(batches, arrivals=None, idle=None):
        for number, rows in enumerate(batches):
            arrival = F.timestamp_seconds(F.lit(arrivals[number] if arrivals else number))
            table = spark.createDataFrame(rows, LEVELS).withColumn("arrival", arrival)
            table.write.mode("append").parquet(source)
            alerts.start_alerts(spark.readStream.schema(table.schema).parquet(source), root, idle=idle).awaitTermination()
        return sorted(r.offset for r in alerts.read_alerts(spark, root).collect())

    run.root = root
    return run


def test_batches_match_fold(feed):
    batches = _batches(1)
    assert feed(batches) == _fold(batches)


def test_history_hands_its_timers_over(spark, feed):
    batches = _batches(2)
    history = spark.createDataFrame(batches[0], LEVELS).withColumn("arrival", F.timestamp_seconds(F.lit(0)))
    alerts.backfill(history, feed.root)
    assert feed(batches[1:3]) == _fold(batches[:3])


def test_idle_label_alerts_again(feed):
    breach = lambda offset, label, ts: ("p", 0, offset, label, ts, 9.0, "WARNING", 600.0)
    batches = [[breach(1, "a", 0), breach(2, "b", 0)], [breach(3, "a", 100)], [breach(4, "a", 200), breach(5, "b", 200)]]
    assert feed(batches, arrivals=[0, 3000, 6000], idle="1 hour") == [1, 2, 5]


def test_any_bucket_width_gives_the_same_alerts(spark):
    rows = _batches(3, n=1)[0]
    levels = spark.createDataFrame(rows, LEVELS).withColumn("arrival", F.timestamp_seconds(F.lit(0)))
    for width in (60, 10**6):
        assert sorted(r.offset for r in ops.cooldown_alerts(levels, bucket_s=width).collect()) == _fold([rows])

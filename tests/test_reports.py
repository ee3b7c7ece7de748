import math

import duckdb
import numpy as np
import pytest

from brute import decoded, read
from helpers import rows_of
from plantline.plans import readings, reports


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW sensor_messages AS SELECT * FROM '{data_dir}/sensor_messages.parquet'")
    return con.sql(sql).df()


@pytest.mark.parametrize(
    "query,sql,cols",
    [
        (reports.topic_partition_report, reports.TOPIC_PARTITION_REPORT_SQL, ["topic", "partition", "n", "rows", "min_offset", "max_offset", "gaps"]),
        (reports.replay_from_time, reports.REPLAY_FROM_TIME_SQL, ["topic", "partition", "offset", "key", "value"]),
        (reports.trace_redeliveries, reports.TRACE_REDELIVERIES_SQL, ["topic", "trace", "n", "first_offset", "last_offset"]),
    ],
)
def test_raw_reports_match_sql(spark, odd_dir, query, sql, cols):
    want = _duck(odd_dir, sql)
    got = query(spark, odd_dir)
    assert rows_of(got, cols) == rows_of(want, cols)


def test_dedup_law_and_groups(spark, odd_dir):
    want, _ = decoded(odd_dir)
    msgs = read(odd_dir, "sensor_messages").drop_duplicates(["topic", "partition", "offset"])
    raw = {(r.topic, r.partition, r.offset): r.value for r in msgs.itertuples()}
    want["payload"] = [raw[(r.topic, r.partition, r.offset)] for r in want.itertuples()]
    want["k"] = want["key"].map(lambda k: b"\x00null" if k is None else b"k" + k)
    groups = want.sort_values(["partition", "offset"]).groupby(["topic", "k", "payload"], sort=False)
    expect = sorted((g.topic.iloc[0], int(g.partition.iloc[0]), int(g.offset.iloc[0]), len(g)) for _, g in groups)
    got = reports.dedup_readings(spark, odd_dir).collect()
    assert sorted((r.topic, r.partition, r.offset, r.copies) for r in got) == expect
    assert sum(r.copies for r in got) == len(want)


def test_late_readings_match_running_max(spark, odd_dir):
    r, _ = decoded(odd_dir)
    expect = set()
    for topic, g in r.sort_values(["arrival", "partition", "offset"]).groupby("topic"):
        seen = None
        for row in g.itertuples():
            if seen is not None and row.ts_s < seen - 60:
                expect.add((topic, row.partition, row.offset, seen - 60))
            seen = row.ts_s if seen is None else max(seen, row.ts_s)
    got = {(x.topic, x.partition, x.offset, x.watermark_s) for x in reports.late_readings(spark, odd_dir).collect()}
    assert got == expect
    small = reports.late_readings(spark, odd_dir, bucket_s=600).collect()
    assert {(x.topic, x.partition, x.offset, x.watermark_s) for x in small} == expect


def _unit(key):
    if key is None or b":" not in key:
        return None
    return key.decode("utf-8", "replace").rpartition(":")[0]


def test_sensor_outages_match_gaps(spark, odd_dir):
    r, _ = decoded(odd_dir)
    r["unit"] = r["key"].map(_unit)
    expect = set()
    for (unit, topic), g in r[r.unit.notna()].groupby(["unit", "topic"]):
        ts = sorted(set(g.ts_s))
        for a, b in zip(ts, ts[1:]):
            if b - a > 3600:
                expect.add((unit, topic, a, b, b - a))
    got = {tuple(x) for x in reports.sensor_outages(spark, odd_dir).collect()}
    assert got == expect


def test_arrival_lag_exact_percentiles(spark, small_dir):
    r, _ = decoded(small_dir)
    us = r["arrival"].map(lambda t: int(t.value // 1000)) - r["ts_s"] * 1_000_000
    r = r.assign(lag=us / 1e6, day=r.ts_s // 86400)
    got = {(x.topic, x.day): x for x in reports.arrival_lag_report(spark, small_dir).collect()}
    assert len(got) == r.groupby(["topic", "day"]).ngroups
    for (topic, day), g in r.groupby(["topic", "day"]):
        lags = np.sort(g.lag.to_numpy())
        n = len(lags)
        row = got[(topic, day)]
        assert row.n == n
        assert row.p50 == lags[max(1, math.ceil(0.5 * n)) - 1]
        assert row.p99 == lags[max(1, math.ceil(0.99 * n)) - 1]
        assert row.max == lags[-1]
        assert row.late_60 == int((lags > 60).sum())


def test_approx_quantiles_within_rank_bounds(spark, small_dir):
    r, _ = decoded(small_dir)
    us = r["arrival"].map(lambda t: int(t.value // 1000)) - r["ts_s"] * 1_000_000
    r = r.assign(lag=us / 1e6)
    for row in reports.approx_lag_quantiles(spark, small_dir).collect():
        lags = np.sort(r[r.topic == row.topic].lag.to_numpy())
        n = len(lags)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = np.searchsorted(lags, v, side="right")
            assert (q - 0.001) * n - 1 <= rank <= (q + 0.001) * n + 1


def test_clock_faults(spark, odd_dir):
    r, _ = decoded(odd_dir)
    expect = set()
    for x in r.itertuples():
        arrival_s = int(x.arrival.value // 1_000_000_000)
        fault = "future" if x.ts_s > arrival_s + 60 else "stale" if x.ts_s < arrival_s - 604800 else None
        if fault:
            expect.add((x.topic, x.partition, x.offset, x.ts_s, arrival_s, fault))
    assert {tuple(x) for x in reports.clock_faults(spark, odd_dir).collect()} == expect


def test_daily_stats(spark, odd_dir):
    r, _ = decoded(odd_dir)
    r["day"] = r.ts_s // 86400
    got = {(x.topic, x.label, x.day): x for x in reports.daily_sensor_stats(spark, odd_dir).collect()}
    for (topic, label, day), g in r.groupby(["topic", "label", "day"]):
        x = got[(topic, label, day)]
        vals = g.value.to_numpy()
        real = vals[~np.isnan(vals)]
        assert x.n == len(vals) and x.n_nan == len(vals) - len(real)
        if len(real):
            assert x.min == real.min() and x.max == real.max()
            assert math.isclose(x.mean, real.mean(), rel_tol=1e-12)
        if len(real) >= 2:
            assert math.isclose(x.stddev, real.std(ddof=1), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert x.stddev is None


def test_heavy_hitters(spark, small_dir):
    r, _ = decoded(small_dir)
    units = r["key"].map(_unit).dropna()
    share = units.value_counts() / len(units)
    got = {x.unit: x.n for x in reports.heavy_hitter_units(spark, small_dir).collect()}
    assert set(share[share >= 0.05].index) <= set(got)
    assert not set(share[share < 0.04].index) & set(got)


def test_quarantine_summary_counts(spark, odd_dir):
    _, q = decoded(odd_dir)
    q["day"] = q.arrival.dt.date
    want = q.groupby(["topic", "reason", "day"]).size()
    got = {(x.topic, x.reason, x.day): x.n for x in reports.quarantine_summary(spark, odd_dir).collect()}
    assert got == {k: v for k, v in want.items()}


def test_schema_usage_and_firmware(spark, odd_dir):
    r, q = decoded(odd_dir)
    usage = reports.schema_version_usage(spark, odd_dir).collect()
    valid = r.groupby(["topic", "schema_id"]).size()
    for x in usage:
        assert x.n_valid == valid.get((x.topic, x.schema_id), 0)
    mix = reports.firmware_mix(spark, odd_dir).collect()
    assert sum(x.n for x in mix) == len(r) + len(q)
    assert sum(x.n_quarantined for x in mix) == len(q)


def test_decode_latest_schema(spark, odd_dir):
    got = {(x.topic, x.partition, x.offset): x for x in reports.decode_latest_schema(spark, odd_dir).collect()}
    good, _ = decoded(odd_dir)
    latest_double = good[good.schema_id > 17]
    for x in latest_double.itertuples():
        row = got[(x.topic, x.partition, x.offset)]
        assert row.ok and row.ts_s == x.ts_s and row.label == x.label
        assert row.value == x.value or (math.isnan(row.value) and math.isnan(x.value))


def test_reencode_round_trip(spark, odd_dir):
    from plantline.operators import records
    from plantline.sources.registry import load_registry

    reg = load_registry(spark, odd_dir)
    enc = reports.reencode_latest(spark, odd_dir)
    msgs = enc.withColumn("timestamp", enc["offset"].cast("timestamp")).withColumn("headers", enc["key"].cast("string")).drop("headers")
    from pyspark.sql import functions as F

    msgs = msgs.withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    back = records.classify_records(msgs, reg, keep=("key",))
    assert back.where("reason is not null").count() == 0
    cols = ["topic", "partition", "offset", "label", "ts_s", "value"]
    assert rows_of(back, cols) == rows_of(readings.decode_readings(spark, odd_dir), cols)

import pytest
from pyspark.sql import functions as F

from brute import alerts as brute_alerts
from brute import decoded, level_of, read
from plantline.operators import alerts as ops
from plantline.plans import alerts

# Golden sequence, made up for the test: pressure on one label, warning 39, critical 42.
GOLDEN = [
    (0, 38.0), (10, 39.0), (20, 40.0), (30, 42.0), (40, 43.0), (50, 41.0), (619, 40.0),
    (620, 40.0), (639, 44.0), (640, 44.0), (650, 30.0), (660, 43.0), (670, 40.0),
]
EXPECTED = {
    600.0: {20: "W", 40: "C", 620: "W", 640: "C", 660: "C", 670: "W"},
    600000.0: {20: "W", 40: "C", 660: "C", 670: "W"},
    None: {20: "W", 30: "W", 40: "C", 50: "W", 619: "W", 620: "W", 639: "C", 640: "C", 660: "C", 670: "W"},
}


def _golden_levels(spark, cooldown):
    base = 1704067200
    rows = [
        ("pressure", 0, i, "pump", base + t, v, level_of(v, 39.0, 42.0), cooldown)
        for i, (t, v) in enumerate(GOLDEN)
    ]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, label string, ts_s bigint, value double, level string, cooldown_s double"
    )
    return df.withColumn("arrival", F.timestamp_seconds("ts_s"))


@pytest.mark.parametrize("cooldown", [600.0, 600000.0, None])
@pytest.mark.parametrize("bucket_s", [3600, 25, 7])
def test_golden_sequence(spark, cooldown, bucket_s):
    got = ops.cooldown_alerts(_golden_levels(spark, cooldown), bucket_s=bucket_s).collect()
    base = 1704067200
    assert {r.ts_s - base: r.level[0] for r in got} == EXPECTED[cooldown]


def test_title_and_day(spark):
    got = ops.alert_record(ops.cooldown_alerts(_golden_levels(spark, 600.0))).collect()
    first = [r for r in got if r.offset == 4][0]
    assert first.title == "CRITICAL: pressure value 43.0 exceeds critical threshold for sensor pump"
    assert first.is_alert and first.day == 19723


def _levels(data_dir, literal=False):
    readings, _ = decoded(data_dir)
    settings = read(data_dir, "sensor_settings")
    settings = settings[settings.events_enabled]
    rules = {r.sensor_type: r for r in settings.itertuples()}
    readings = readings[readings.topic.isin(list(rules))].copy()
    readings["level"] = [
        level_of(r.value, rules[r.topic].warning_threshold, rules[r.topic].critical_threshold) for r in readings.itertuples()
    ]
    factor = 1.0 if literal else 1000.0
    cooldown = {t: (None if r.cooldown_ms != r.cooldown_ms or r.cooldown_ms is None else r.cooldown_ms / factor) for t, r in rules.items()}
    return readings, cooldown


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_alerts_match_fold(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lv, cooldown = _levels(data_dir)
    want = brute_alerts(lv, cooldown)
    got = {(r.topic, r.partition, r.offset) for r in alerts.alerts(spark, data_dir).collect()}
    assert got == want


def test_alerts_small_buckets_match_fold(spark, odd_dir):
    lv, cooldown = _levels(odd_dir)
    want = brute_alerts(lv, cooldown)
    df = ops.cooldown_alerts(alerts.levels(spark, odd_dir), bucket_s=97)
    assert {(r.topic, r.partition, r.offset) for r in df.collect()} == want


def test_literal_units_match_fold(spark, odd_dir):
    lv, cooldown = _levels(odd_dir, literal=True)
    want = brute_alerts(lv, cooldown)
    got = alerts.alerts_literal_units(spark, odd_dir).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == want
    assert all(r.day == r.ts_s // 86_400_000 for r in got)


def test_per_unit_match_fold(spark, odd_dir):
    lv, cooldown = _levels(odd_dir)
    lv = lv[lv.key.notna()].copy()
    lv["unit"] = [k.decode("utf-8", "replace").rpartition(":")[0] if b":" in k else None for k in lv.key]
    lv = lv[lv.unit.notna()]
    want = brute_alerts(lv, cooldown, group=("topic", "unit"))
    got = {(r.topic, r.partition, r.offset) for r in alerts.alerts_per_unit(spark, odd_dir).collect()}
    assert got == want


def test_no_cooldown_is_every_breach(spark, odd_dir):
    lv, _ = _levels(odd_dir)
    want = {(r.topic, r.partition, r.offset) for r in lv.itertuples() if r.level != "NORMAL"}
    got = {(r.topic, r.partition, r.offset) for r in alerts.alerts_no_cooldown(spark, odd_dir).collect()}
    assert got == want

"""Reports on alerts, lags and predictions against plain-Python versions."""

import math

import pandas as pd

from brute import decoded, read
from helpers import rows_of
from plantline.plans import alerts, equipment, means, reports


def _unit(key):
    return key.decode("utf-8", "replace").rpartition(":")[0] if key is not None and b":" in key else None


def _rank(values, share):
    return sorted(values)[max(math.ceil(round(share * len(values), 6)), 1) - 1]


def test_alert_followup(spark, odd_dir):
    seen = read(odd_dir, "state_labels")
    seen["unit"] = [_unit(k) for k in seen.key]
    want = []
    fired = alerts.alerts_per_unit(spark, odd_dir).collect()
    for a in fired:
        later = [
            ((i.inspected_at.timestamp() - a.ts_s), i.inspection_id, i.state.strip().lower())
            for i in seen[seen.unit == a.unit].itertuples()
            if i.inspected_at.timestamp() >= a.ts_s
        ]
        delay, found, state = min(later) if later else (None, None, None)
        want.append((a.topic, a.partition, a.offset, found, state, delay))
    got = alerts.alert_followup(spark, odd_dir).collect()
    cols = ("topic", "partition", "offset", "inspection_id", "state", "delay_s")
    assert sorted((tuple(r[c] for c in cols) for r in got), key=repr) == sorted(want, key=repr)


def test_alert_lead_time(spark, odd_dir):
    order = ["ts_s", "arrival", "partition", "offset"]
    rows = alerts.unit_levels(spark, odd_dir).select("topic", "unit", "label", "level", *order).toPandas().sort_values(order)
    leads = {}
    for _, group in rows.groupby(["topic", "unit"]):
        warned = critical = None
        for r in group.itertuples():
            if r.level == "NORMAL":
                warned = critical = None
            elif r.level == "WARNING" and warned is None:
                warned = r.ts_s
            elif r.level == "CRITICAL" and critical is None:
                critical = r.ts_s
                leads.setdefault(r.label, []).append(None if warned is None else (critical - warned) / 60)
    want = []
    for label, found in leads.items():
        known = [x for x in found if x is not None]
        want.append((label, len(found), len(known), *[_rank(known, q) if known else None for q in (0.5, 0.9)]))
    assert sorted(map(tuple, alerts.alert_lead_time(spark, odd_dir).collect())) == sorted(want)


def test_mean_over_threshold(spark, small_dir):
    rules = read(small_dir, "sensor_settings").set_index("sensor_type")
    want = []
    for r in means.sliding_mean(spark, small_dir).collect():
        rule = rules.loc[r.topic]
        if rule.events_enabled and r["mean"] > rule.warning_threshold:
            want.append((r.topic, r.label, r.window_end, "CRITICAL" if r["mean"] > rule.critical_threshold else "WARNING"))
    assert rows_of(alerts.mean_over_threshold(spark, small_dir), ["topic", "label", "window_end", "level"]) == sorted(want, key=repr)


def test_partition_lags(spark, odd_dir):
    got = {(r.topic, r.partition): r for r in reports.partition_lag_report(spark, odd_dir).collect()}
    readings, _ = decoded(odd_dir)
    assert {"reactor_feed", "reactor_product"} <= {topic for topic, _ in got}
    for key, group in readings.groupby(["topic", "partition"]):
        micros = sorted(a.value // 1000 - t * 1_000_000 for a, t in zip(map(pd.Timestamp, group.arrival), group.ts_s))
        want = [_rank(micros, q) / 1e6 for q in (0.5, 0.9, 0.99, 1)]
        assert [got[key].n, got[key].p50, got[key].p90, got[key].p99, got[key]["max"]] == [len(micros), *want]


def test_model_drift_counts_every_sample(spark, small_dir):
    rows = equipment.model_drift_daily(spark, small_dir).toPandas()
    days = rows.groupby(["equipment_type", "day"])
    assert (days.size() == 3).all() and (days.n.sum() == days.samples.first()).all()
    assert days.samples.first().sum() == equipment.sensor_join(spark, small_dir).count()

"""Summaries of levels, alerts, labels and samples against counts in plain Python."""

import math
import struct
from collections import Counter, defaultdict

import pytest

import brute
from helpers import rows_of
from plantline.plans import alerts, equipment, means, reactor, reports

RANK = ("NORMAL", "WARNING", "CRITICAL")


def _unit(key):
    return key.rpartition(b":")[0].decode("utf-8", "replace") if key is not None and b":" in key else None


def _identity(r):
    return r.topic, r.partition, r.offset


@pytest.fixture(scope="module")
def plain(odd_dir):
    """Readings, settings, and the classified readings in the order of the alert rules."""
    readings, _ = brute.decoded(odd_dir)
    readings["unit"] = [_unit(k) for k in readings.key]
    rules = brute.read(odd_dir, "sensor_settings").set_index("sensor_type")
    levels = readings[[bool(rules.loc[t].events_enabled) for t in readings.topic]].copy()
    levels["level"] = [brute.level_of(r.value, rules.loc[r.topic].warning_threshold, rules.loc[r.topic].critical_threshold) for r in levels.itertuples()]
    return readings, rules, levels.sort_values(["ts_s", "arrival", "partition", "offset"])


def _cooldowns(rules):
    return {t: None if math.isnan(r.cooldown_ms) else r.cooldown_ms / 1000 for t, r in rules.iterrows()}


def test_daily_breaches_and_top_units(spark, odd_dir, plain):
    _, rules, levels = plain
    fired = brute.alerts(levels, _cooldowns(rules))
    days, units = defaultdict(Counter), defaultdict(Counter)
    for r in levels.itertuples():
        alert = _identity(r) in fired
        days[r.topic, r.label, r.ts_s // 86400].update({"n": 1, r.level: 1, "alerts": alert})
        if alert and r.unit is not None:
            units[r.unit].update({"n": 1, r.level: 1})
    want = [(*k, c["n"], c["WARNING"], c["CRITICAL"], c["alerts"]) for k, c in days.items()]
    got = alerts.breach_rate_daily(spark, odd_dir)
    assert rows_of(got, ["topic", "label", "day", "n", "n_warning", "n_critical", "alerts"]) == sorted(want, key=repr)
    top = sorted(units.items(), key=lambda u: (-u[1]["n"], u[0].encode()))[:10]
    want = [(i + 1, u, c["n"], c["CRITICAL"]) for i, (u, c) in enumerate(top)]
    assert sorted(map(tuple, alerts.top_units_by_alerts(spark, odd_dir).collect())) == want


def test_episodes(spark, odd_dir, plain):
    _, rules, levels = plain
    fired = brute.alerts(levels, _cooldowns(rules))
    want = []
    for (topic, label), group in levels.groupby(["topic", "label"]):
        run = []
        for r in [*group.itertuples(), None]:
            if r is not None and r.level != "NORMAL":
                run.append(r)
            elif run:
                peak = max((x.level for x in run), key=RANK.index)
                want.append((topic, label, run[0].ts_s, run[-1].ts_s, len(run), peak, max(x.value for x in run), sum(_identity(x) in fired for x in run)))
                run = []
    got = alerts.alert_episodes(spark, odd_dir)
    assert want and rows_of(got, ["topic", "label", "start_s", "end_s", "n", "peak", "max_value", "n_alerts"]) == sorted(want, key=repr)


def test_unit_health(spark, odd_dir, plain):
    _, rules, levels = plain
    levels = levels[levels.unit.notna()]
    fired = brute.alerts(levels, _cooldowns(rules), group=("topic", "unit"))
    days = defaultdict(list)
    for r in levels.itertuples():
        days[r.unit, r.ts_s // 86400].append((RANK.index(r.level), _identity(r) in fired))
    want = [(*k, len(v), sum(x > 0 for x, _ in v), sum(a for _, a in v), RANK[max(v)[0]]) for k, v in days.items()]
    got = alerts.unit_health_daily(spark, odd_dir)
    assert rows_of(got, ["unit", "day", "n", "n_breaches", "n_alerts", "worst"]) == sorted(want, key=repr)


def test_single_threshold_alerts(spark, odd_dir, plain):
    _, rules, levels = plain
    base = rules.base_threshold
    levels = levels[[not math.isnan(base[t]) for t in levels.topic]].copy()
    levels["level"] = [brute.level_of(r.value, base[r.topic], 1.5 * base[r.topic]) for r in levels.itertuples()]
    want = brute.alerts(levels, {t: 300 for t in rules.index})
    assert want and {_identity(r) for r in alerts.alerts_default_levels(spark, odd_dir).collect()} == want


def test_effective_rules(spark, odd_dir, plain):
    _, rules, _ = plain
    want = {t: (r.warning_threshold, r.critical_threshold, r.cooldown_ms / 1000) for t, r in rules.iterrows() if r.events_enabled}
    got = {r.sensor_type: (r.warning, r.critical, r.cooldown_s) for r in alerts.effective_alert_rules(spark, odd_dir).collect()}
    assert repr(sorted(got.items())).replace("None", "nan") == repr(sorted((t, tuple(map(float, v))) for t, v in want.items()))


def test_rejected_labels_and_unit_means(spark, odd_dir, plain):
    readings, rules, _ = plain
    rejected, windows = Counter(), defaultdict(list)
    for r in readings.itertuples():
        rule = rules.loc[r.topic]
        if rule.mean_enabled and r.label not in rule.mean_labels:
            rejected[r.topic, r.label] += 1
        elif rule.mean_enabled and r.unit is not None:
            for k in (1, 2):
                windows[r.topic, r.unit, (r.ts_s // 60 + k) * 60].append(r.value)
    got = means.label_allowlist_rejects(spark, odd_dir)
    assert rows_of(got, ["topic", "label", "n"]) == sorted(((*k, n) for k, n in rejected.items()), key=repr)
    got = {(r.topic, r.unit, r.window_end): (r["mean"], r.n) for r in means.mean_per_unit(spark, odd_dir).collect()}
    assert got.keys() == windows.keys()
    for key, values in windows.items():
        assert got[key] == pytest.approx((struct.unpack("f", struct.pack("f", sum(values) / len(values)))[0], len(values)), rel=1e-6, nan_ok=True)


def test_samples_per_day(spark, odd_dir, plain):
    readings, _, _ = plain
    samples, keys = defaultdict(list), defaultdict(set)
    for r in readings[readings.key.notna()].itertuples():
        keys[r.topic, r.ts_s // 86400].add(r.key)
        if r.topic != "flowRate":
            samples[r.key].append((r.ts_s, *_identity(r), r.label))
    days = defaultdict(list)
    for rows in samples.values():
        first = min(rows)
        days[first[-1], first[0] // 86400].append(len({r[1] for r in rows}) == 4)
    want = [(*k, len(v), sum(v), sum(v) / len(v)) for k, v in days.items()]
    got = equipment.sample_completeness_daily(spark, odd_dir)
    assert rows_of(got, ["label", "day", "samples", "complete", "share"]) == sorted(want, key=repr)
    for r in reports.approx_distinct_keys(spark, odd_dir).collect():
        assert r.n_keys == pytest.approx(len(keys.pop((r.topic, r.day))), rel=0.05, abs=1)
    assert not keys


def test_reactor_pairs(spark, odd_dir):
    reg, seen = brute.schemas(odd_dir), defaultdict(lambda: ([], []))
    msgs = brute.read(odd_dir, "sensor_messages").drop_duplicates(["topic", "partition", "offset"])
    for r in msgs[msgs.topic.isin(["reactor_feed", "reactor_product"])].itertuples():
        reason, _, rec = brute.classify(r.topic, r.value, reg)
        if reason is None and r.key is not None:
            gases = [rec[f"data.{g}"] for g in ("n2", "h2", "nh3")]
            seen[r.key, rec["label"]][r.topic == "reactor_product"].append((r.offset, rec["timestamp"], *gases))
    want = [
        (*k, f[0], q[0], f[1], q[1], *f[2:], *q[2:]) for k, (feed, product) in seen.items() for f in feed for q in product if 0 <= q[1] - f[1] <= 60
    ]
    got = reactor.reactor_pairs(spark, odd_dir)
    assert want and rows_of(got, got.columns) == sorted(want, key=repr)
    assert reactor.reactor_efficiency(spark, odd_dir).agg({"pairs": "sum"}).first()[0] == len(want)

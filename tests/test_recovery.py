"""Recovered readings, fitted thresholds, reactor pairs and the status board against plain versions."""

import math

import pytest

from brute import decode_body, decoded, level_of, read, schemas
from helpers import rows_of
from plantline.operators.recovery import reading_of_json
from plantline.plans import alerts, curated, reactor, streams

LEVELS = ("NORMAL", "WARNING", "CRITICAL")


# Made-up records, most of them broken in one way.
@pytest.mark.parametrize(
    "raw,want",
    [
        (b' {"timestamp": 5, "label": "pump", "value": 1}\n', (5, "pump", 1.0)),
        (b'{"value": -1.5e2, "label": "", "timestamp": -9223372036854775808}', (-(2**63), "", -150.0)),
        (b'{"timestamp": 9223372036854775808, "label": "a", "value": 1}', None),
        (b'{"timestamp": 5.0, "label": "a", "value": 1}', None),
        (b'{"timestamp": 5, "label": "a", "value": NaN}', None),
        (b'{"timestamp": 5, "label": "a", "value": 1e999}', None),
        (b'{"timestamp": 5, "label": "a", "value": true}', None),
        (b'{"timestamp": 5, "label": null, "value": 1}', None),
        (b'{"timestamp": 5, "label": "a", "value": 1, "value": 1}', None),
        (b'{"timestamp": 5, "label": "a", "value": 1, "unit": "bar"}', None),
        (b'[["timestamp", 5], ["label", "a"], ["value", 1]]', None),
        (b'{"timestamp": 5, "label": "\\ud800", "value": 1}', None),
        (b'{"timestamp": 5, "label": "\xff", "value": 1}', None),
        (b"[" * 100_000, None),
        (b"", None),
    ],
)
def test_json_readings(raw, want):
    assert reading_of_json(raw) == want


def test_recovered_readings(spark, odd_dir):
    reg = schemas(odd_dir)
    _, quarantine = decoded(odd_dir)
    want = []
    for r in quarantine.itertuples():
        found = None
        if r.reason == "bad_magic" and (reading := reading_of_json(r.value)):
            found = (*reading, "json")
        elif r.reason == "unknown_schema":
            for subject, _, fields in sorted(reg.values(), key=lambda s: s[1]):
                if subject == f"{r.topic}-value":
                    try:
                        body = decode_body(r.value, fields)
                    except ValueError:
                        continue
                    found = (body["timestamp"], body["label"], next(v for k, v in body.items() if k.startswith("data.")), "schema")
        if found:
            want.append((r.topic, r.partition, r.offset, r.key, *found))
    got = curated.recover_quarantined(spark, odd_dir)
    assert want and rows_of(got, ["topic", "partition", "offset", "key", "ts_s", "label", "value", "how"]) == sorted(want, key=repr)


def test_fitted_thresholds(spark, small_dir):
    states = {}
    for r in read(small_dir, "state_labels").itertuples():
        states.setdefault(r.key, set()).add(r.state.strip().lower())
    readings, _ = decoded(small_dir)
    rules = read(small_dir, "sensor_settings").set_index("sensor_type")
    want = {}
    for topic, group in readings.groupby("topic"):
        rule = rules.loc[topic]
        seen = [(r.value, *states[r.key]) for r in group.itertuples() if len(states.get(r.key, ())) == 1 and not math.isnan(r.value)]
        for level, good, limit in (("WARNING", {"normal"}, rule.warning_threshold), ("CRITICAL", {"normal", "worn"}, rule.critical_threshold)):
            pos, neg = [v for v, s in seen if s not in good], [v for v, s in seen if s in good]
            if rule.events_enabled and pos and neg:
                lead = {v: sum(p > v for p in pos) * len(neg) - sum(n > v for n in neg) * len(pos) for v, _ in seen}
                best = min(lead, key=lambda v: (-lead[v], v))
                rates = [sum(x > v for x in part) / len(part) for v in (best, limit) for part in (pos, neg)]
                want[topic, level] = (len(pos), len(neg), best, *rates[:2], limit, *rates[2:])
    got = {(r.topic, r.level): tuple(r)[2:] for r in alerts.fit_alert_thresholds(spark, small_dir).collect()}
    assert want and got == want


def test_reactor_job_pairs_once(spark, small_dir):
    cols = reactor.reactor_pairs(spark, small_dir).columns
    for _ in range(2):
        got = reactor.reactor_performance_job(spark, small_dir)
        assert rows_of(got, cols) == rows_of(reactor.reactor_pairs(spark, small_dir), cols)
    assert got.where("efficiency BETWEEN 0 AND 1").count() > 0.9 * got.count() > 0


def test_status_board(spark, odd_dir):
    rules = read(odd_dir, "sensor_settings").set_index("sensor_type")
    readings, _ = decoded(odd_dir)
    units = {}
    for r in readings.itertuples():
        arrived = math.floor(r.arrival.timestamp())
        if r.key and b":" in r.key and arrived - 604800 <= r.ts_s <= arrived + 60:
            unit = units.setdefault(r.key.rpartition(b":")[0].decode("utf-8", "replace"), {})
            seen = ((r.ts_s, r.arrival, r.topic, r.partition, r.offset), r.value, r.label)
            for slot in (r.topic, "last"):
                unit[slot] = max(unit.get(slot, seen), seen, key=lambda x: x[0])
    want = []
    for unit, found in units.items():
        seen = [level_of(found[t][1], rules.loc[t].warning_threshold, rules.loc[t].critical_threshold) for t in found if t != "last" and rules.loc[t].events_enabled]
        want.append((unit, found["last"][2], found["last"][0][0], max(seen, key=LEVELS.index) if seen else None))
    for _ in range(2):
        got = rows_of(streams.unit_status(spark, odd_dir), ["unit", "label", "last_ts_s", "level"])
        assert got == sorted(want, key=repr)

import duckdb
import pytest

from brute import arrow, decoded, read
from helpers import rows_of
from plantline.plans import equipment

JOIN_COLS = ["key", "p_offset", "t_offset", "h_offset", "v_offset", "equipment_type", "pressure", "temperature", "humidity", "vibration"]


def _duck(data_dir, sql):
    readings, _ = decoded(data_dir)
    con = duckdb.connect()
    con.register("decode_readings", arrow(readings))
    return con.sql(sql).df()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (equipment.sensor_join, equipment.SENSOR_JOIN_SQL),
        (equipment.sensor_join_time_bound, equipment.SENSOR_JOIN_TIME_BOUND_SQL),
    ],
)
def test_join_matches_sql(spark, request, which, query, sql):
    from pyspark.sql import functions as F

    data_dir = request.getfixturevalue(which)
    got = query(spark, data_dir).withColumn("t", F.unix_seconds("event_ts"))
    want = _duck(data_dir, sql.replace("AS event_ts,", "AS event_ts, p.ts_s AS t,"))
    cols = JOIN_COLS + ["t"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_incomplete_and_multiplicity(spark, odd_dir):
    r, _ = decoded(odd_dir)
    r = r[r.key.notna() & r.topic.isin(["pressure", "temperature", "humidity", "vibration"])]
    present = r.groupby("key").topic.agg(lambda t: sorted(set(t)))
    want = {k: v for k, v in present.items() if len(v) < 4}
    got = {x.key: (x.present, x.missing) for x in equipment.incomplete_samples(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, (pres, miss) in got.items():
        assert pres == want[k] and miss == sorted({"pressure", "temperature", "humidity", "vibration"} - set(pres))
    multi = r.groupby(["key", "topic"]).ts_s.agg(["count", "nunique", "min", "max"])
    multi = multi[multi["count"] > 1]
    got = {(x.key, x.topic): (x.n, x.distinct_ts, x.span_s) for x in equipment.join_key_multiplicity(spark, odd_dir).collect()}
    assert got == {k: (v["count"], v["nunique"], v["max"] - v["min"]) for k, v in multi.iterrows()}


def test_label_conflicts(spark, odd_dir):
    lab = read(odd_dir, "state_labels")
    lab["s"] = lab.state.str.strip().str.lower()
    want = {}
    for key, g in lab.groupby("key"):
        states = sorted(set(g.s))
        if len(states) > 1:
            last = g.sort_values(["inspected_at", "inspection_id"]).s.iloc[-1]
            want[key] = (states, len(g), last)
    got = {x.key: (x.states, x.n, x.last_state) for x in equipment.state_label_conflicts(spark, odd_dir).collect()}
    assert got == want


def test_model_and_scoring(spark, mid_dir):
    held = equipment.train_state_model(spark, mid_dir).collect()
    assert held and {r.predicted_state for r in held} <= {"normal", "worn", "fault"}
    assert len({r.key for r in held}) == len(held)
    assert len(held) < 200 or sum(r.predicted_state == r.state for r in held) >= 0.8 * len(held)
    scored = equipment.equipment_state(spark, mid_dir)
    rows = scored.collect()
    assert len(rows) == equipment.sensor_join(spark, mid_dir).count()
    assert {r.predicted_state for r in rows} <= {"normal", "worn", "fault"}
    seen = {}
    for r in rows:
        k = (r.equipment_type, r.pressure, r.temperature, r.humidity, r.vibration)
        assert seen.setdefault(k, r.predicted_state) == r.predicted_state
    aug = equipment.augmented_records(spark, mid_dir)
    assert aug.count() == 4 * len(rows)
    assert aug.groupBy("key", "p_offset", "t_offset", "h_offset", "v_offset").count().where("count != 4").count() == 0


def test_correlation_of_equal_values_is_null(spark, monkeypatch):
    rows = [("steady", 1.5, 20.0), ("steady", 1.5, 20.0), ("half", 1.0, 3.0), ("half", 1.0, 4.0), ("rising", 1.0, 3.0), ("rising", 2.0, 5.0), ("one", 1.0, 1.0)]
    joined = spark.createDataFrame(rows, "equipment_type string, pressure float, temperature float")
    monkeypatch.setattr(equipment, "sensor_join", lambda *_: joined)
    found = {r.equipment_type: (r.n, r.corr) for r in equipment.sensor_correlation(spark, "").collect()}
    assert found == {"steady": (2, None), "half": (2, None), "rising": (2, pytest.approx(1)), "one": (1, None)}


def test_correlation_nulls(spark, odd_dir):
    for r in equipment.sensor_correlation(spark, odd_dir).collect():
        assert r.n >= 1
        if r.n < 2:
            assert r.corr is None


def test_weekly_retraining(spark, mid_dir):
    rows = equipment.retrain_state_model(spark, mid_dir).collect()
    assert rows and rows[0].current_accuracy is None
    for before, row in zip([None, *rows], rows):
        assert row.week_start.weekday() == 0
        assert row.promoted == (row.current_accuracy is None or row.current_accuracy <= row.candidate_accuracy)
        assert min(row.n_train, row.n_test) < 200 or row.candidate_accuracy >= 0.8
        assert before is None or row.n_train == before.n_train + before.n_test

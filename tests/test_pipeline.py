"""The live jobs publish every message once across a stop and restart."""

import re

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import cooldown_fold, decoded, level_of, read
from helpers import rows_of
from plantline.operators import publish
from plantline.plans import equipment
from plantline.sources.registry import load_registry
from plantline.sources.settings import read_settings
from plantline.sources.tables import MESSAGE_SCHEMA
from plantline.streaming import pipeline

IDENTITY = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def restarted(spark, small_dir, tmp_path_factory):
    """Run on the first half of the records to arrive, stop, and run again on the rest.

    The second half begins with a repeat of the last hundred records of the first.
    """
    src, root = tmp_path_factory.mktemp("source"), str(tmp_path_factory.mktemp("root"))
    table = pq.read_table(f"{small_dir}/sensor_messages.parquet")
    order = pa.compute.sort_indices(table, [("timestamp", "ascending")])
    half = len(order) // 2
    registry, settings = load_registry(spark, small_dir), read_settings(spark, small_dir)
    model = equipment.load_state_model(spark, small_dir)
    for name, part in (("first", order[:half]), ("second", order[half - 100 :])):
        pq.write_table(table.take(part), f"{src}/{name}.parquet")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(src))
        pipeline.run_available(spark, stream, registry, settings, model, root)
    return root


def test_every_record_lands_once(spark, small_dir, restarted):
    good, bad = decoded(small_dir)
    assert rows_of(pipeline.readings(spark, restarted), IDENTITY) == rows_of(good, IDENTITY)
    cols = [*IDENTITY, "value", "reason"]
    assert rows_of(pipeline.quarantine(spark, restarted), cols) == rows_of(bad, cols)


def _halves(data_dir):
    """Decoded readings with the run that took them: 0 before the restart, 1 after."""
    messages = read(data_dir, "sensor_messages")
    order = pa.compute.sort_indices(pq.read_table(f"{data_dir}/sensor_messages.parquet"), [("timestamp", "ascending")])
    first = messages.iloc[order[: len(order) // 2].to_numpy()]
    seen = set(first[IDENTITY].itertuples(index=False, name=None))
    readings, _ = decoded(data_dir)
    readings["run"] = [0 if r in seen else 1 for r in readings[IDENTITY].itertuples(index=False, name=None)]
    return readings


def test_windows_are_published_once(spark, small_dir, restarted):
    """A window holds what came before it closed, in either run, and is published once."""
    settings = read(small_dir, "sensor_settings").set_index("sensor_type")
    windows, latest = {}, [0, 0]
    rows = _halves(small_dir)
    for r in rows.itertuples():
        rule = settings.loc[r.topic]
        if rule.mean_enabled and r.label in rule.mean_labels:
            if r.ts_s <= int(r.arrival.timestamp()) + pipeline.CLOCK_AHEAD_S:
                latest[r.run] = max(latest[r.run], r.ts_s)
            for end in (r.ts_s // 60 * 60 + 60, r.ts_s // 60 * 60 + 120):
                windows.setdefault((r.topic, r.label, end), ([], []))[r.run].append(r.value)
    means = []
    for (topic, label, end), (before, after) in windows.items():
        values = before if end <= latest[0] - 60 else before + after
        if values and end <= max(latest) - 60:
            means.append((topic, label, end, sum(values) / len(values), len(values)))
    want = spark.createDataFrame(means, "topic string, label string, window_end long, mean double, n int")
    want = publish.mean_messages(want.withColumn("mean", F.col("mean").cast("float")), load_registry(spark, small_dir))
    cols = ["topic", "key", "value"]
    assert rows_of(spark.read.parquet(f"{restarted}/messages/mean"), cols) == rows_of(want, cols)


def test_alert_timers_survive_the_restart(spark, small_dir, restarted):
    settings = read(small_dir, "sensor_settings").set_index("sensor_type")
    rows = _halves(small_dir).sort_values(["run", "ts_s", "arrival", "partition", "offset"])
    want = []
    for (topic, label), group in rows.groupby(["topic", "label"]):
        rule = settings.loc[topic]
        if rule.events_enabled:
            levels = [level_of(v, rule.warning_threshold, rule.critical_threshold) for v in group.value]
            cooldown = None if pd.isna(rule.cooldown_ms) else rule.cooldown_ms / 1000
            want += cooldown_fold([(None, ts, level, (level, topic, label)) for ts, level in zip(group.ts_s, levels)], cooldown)
    titles = [bytes(r.key).decode() for r in spark.read.parquet(f"{restarted}/messages/alert").collect()]
    pattern = re.compile(r"(\w+): (\w+) value \S+ exceeds \w+ threshold for sensor (.*)", re.DOTALL)
    assert sorted(pattern.fullmatch(t).groups() for t in titles) == sorted(want)

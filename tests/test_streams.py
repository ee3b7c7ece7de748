"""Streams equal tables, however late their records come."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brute import decoded
from helpers import rows_of
from plantline.plans import alerts, equipment, means, streams
from plantline.sources.registry import load_registry
from plantline.sources.tables import MESSAGE_SCHEMA
from plantline.streaming import pipeline

MEAN_COLS = ["topic", "label", "window_end", "mean", "n"]
ALERT_COLS = ["topic", "partition", "offset", "label", "ts_s", "value", "level"]


def test_mean_stream_closes_windows(spark, small_dir):
    got = streams.mean_stream(spark, small_dir)
    kept = means.mean_input(spark, small_dir)
    top = kept.agg(F.max("ts_s")).first()[0]
    want = means.sliding_mean(spark, small_dir).where(F.col("window_end") <= top - 60)
    assert rows_of(got, MEAN_COLS) == rows_of(want, MEAN_COLS)


def test_alert_and_join_streams_equal_tables(spark, small_dir):
    assert rows_of(streams.alert_stream(spark, small_dir), ALERT_COLS) == rows_of(alerts.alerts(spark, small_dir), ALERT_COLS)
    cols = ["key", "p_offset", "t_offset", "h_offset", "v_offset", "equipment_type", "event_ts", "pressure"]
    assert rows_of(streams.sensor_join_stream(spark, small_dir), cols) == rows_of(equipment.sensor_join(spark, small_dir), cols)


def test_lagging_partition_loses_and_repeats_nothing(spark, small_dir, tmp_path):
    """One partition is read weeks after the others, in halves that overlap, and all others come again."""
    src, root = tmp_path / "src", str(tmp_path / "root")
    src.mkdir()
    table = pq.read_table(f"{small_dir}/sensor_messages.parquet")
    lagging = pa.compute.equal(table["partition"], 0)
    rest, late = table.filter(pa.compute.invert(lagging)), table.filter(lagging)
    half = len(late) // 2
    registry = load_registry(spark, small_dir)
    for number, part in enumerate((rest, late[: half + 50], late[half - 50 :], rest)):
        pq.write_table(part, f"{src}/part-{number}.parquet")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(src))
        pipeline.start_decoder(stream, registry, root).awaitTermination()
    good, bad = decoded(small_dir)
    identity = ["topic", "partition", "offset"]
    assert rows_of(pipeline.readings(spark, root), identity) == rows_of(good, identity)
    assert rows_of(pipeline.quarantine(spark, root), identity) == rows_of(bad, identity)


def test_equipment_stream_equals_table(spark, small_dir):
    cols = ["key", "p_offset", "sensor", "label", "timestamp", "measurement", "predicted_state"]
    got = streams.equipment_state_stream(spark, small_dir)
    assert rows_of(got, cols) == rows_of(equipment.augmented_records(spark, small_dir), cols)


def test_late_means_hold_what_came_in_time(spark, small_dir):
    """Fed in arrival order, a window has at most the readings of the table, and most have all."""
    full = {(r.topic, r.label, r.window_end): r.n for r in means.sliding_mean(spark, small_dir).collect()}
    got = [(r.n, full[r.topic, r.label, r.window_end]) for r in streams.mean_stream_late_data(spark, small_dir).collect()]
    assert all(0 < n <= whole for n, whole in got)
    assert len(full) > len(got) > 0.5 * len(full)

"""Valid records stamped in microseconds or near the ends of a long stop no query."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import _varint, decode_body, schemas
from plantline.plans import alerts, equipment, means, reactor, reports

TIMES = [2**62, -(2**62), 2**63 - 1, -(2**63), 1_700_000_000_000_000]


def _zigzag(n):
    z, out = ((n << 1) ^ (n >> 63)) & (1 << 64) - 1, b""
    while z > 127:
        out, z = out + bytes([z & 127 | 128]), z >> 7
    return out + bytes([z])


def _restamped(value, fields, time):
    """The record with another timestamp; its other fields keep their bytes."""
    at = 5
    for i, (path, kind) in enumerate(fields):
        if path[-1] == "timestamp":
            return value[:at] + _zigzag(time) + value[_varint(value, at, 10)[1] :]
        size, start = (_varint(value, at, 10)) if kind in ("string", "long", "int") else ({"float": 4, "double": 8, "boolean": 1}[kind], at)
        at = start if kind in ("long", "int") else start + size
    raise ValueError("no timestamp")


@pytest.fixture(scope="module")
def far_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("far")
    for name in ("schema_versions", "sensor_settings", "state_labels"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    table, known, added = pq.read_table(f"{small_dir}/sensor_messages.parquet"), schemas(small_dir), {}
    for row in table.to_pylist():
        value = row["value"] or b""
        subject, _, fields = known.get(int.from_bytes(value[1:5], "big"), ("", 0, []))
        rows = added.setdefault(row["topic"], [])
        if value[:1] != b"\0" or subject != f"{row['topic']}-value" or len(rows) == 2 * len(TIMES):
            continue
        try:
            decode_body(value, fields)
        except (ValueError, IndexError):
            continue
        rows.append({**row, "value": _restamped(value, fields, TIMES[len(rows) // 2]), "offset": 10**7 + len(rows)})
    rows = [row for found in added.values() for row in found]
    assert len(rows) > 50
    pq.write_table(pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]), folder / "sensor_messages.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        means.sliding_mean, alerts.alerts, alerts.alert_followup, equipment.sensor_join, equipment.join_key_multiplicity,
        reports.sensor_outages, reports.late_readings, reports.clock_faults, reactor.reactor_pairs,
    ],
    ids=lambda query: query.__name__,
)
def test_far_times_stop_no_query(spark, small_dir, far_dir, query):
    assert query(spark, far_dir).toArrow().num_rows >= max(1, query(spark, small_dir).count())

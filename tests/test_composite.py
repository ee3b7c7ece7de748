"""Records with optional fields and several measurements, against a plain decoder."""

import json
import math
import struct
from collections import defaultdict

import pytest

from brute import _varint, read
from helpers import rows_of
from plantline.functions.workspace import stable_dir
from plantline.plans import composite
from plantline.sources.tables import COMPOSITE_TOPICS
from plantline.streaming import pipeline


def _value(node, b, i):
    """The value at byte ``i`` and the position after it."""
    kind = node["type"] if isinstance(node, dict) else node
    if isinstance(kind, list):
        branch, i = _varint(b, i, 10)
        if not 0 <= branch < len(kind):
            raise ValueError("no such branch")
        return _value(kind[branch], b, i)
    if isinstance(kind, dict):
        return _value(kind, b, i)
    if kind == "null":
        return None, i
    if kind == "record":
        out = {}
        for f in node["fields"]:
            out[f["name"]], i = _value(f["type"], b, i)
        return out, i
    if kind in ("long", "int"):
        return _varint(b, i, 10 if kind == "long" else 5)
    size = {"float": 4, "double": 8}.get(kind)
    if kind == "string":
        size, i = _varint(b, i, 10)
    if size < 0 or i + size > len(b):
        raise ValueError("ends early")
    raw = b[i : i + size]
    return (raw.decode("utf-8", "replace") if kind == "string" else struct.unpack("<f" if size == 4 else "<d", raw)[0]), i + size


def _plain(folder):
    """Valid records with their schema, and the others with the reason."""
    schemas = {r.schema_id: (r.subject, json.loads(r.schema)) for r in read(folder, "composite_schemas").itertuples()}
    good, bad = [], []
    for r in read(folder, "composite_messages").drop_duplicates(["topic", "partition", "offset"]).itertuples():
        v = r.value
        known = schemas.get(int.from_bytes(v[1:5], "big")) if v and len(v) >= 5 else None
        if v is None:
            reason = "null_value"
        elif len(v) < 5:
            reason = "short_value"
        elif v[0]:
            reason = "bad_magic"
        elif known is None:
            reason = "unknown_schema"
        elif known[0] != f"{r.topic}-value":
            reason = "wrong_subject"
        else:
            try:
                record, end = _value(known[1], v, 5)
                reason = None if end == len(v) else "malformed"
            except ValueError:
                reason = "malformed"
        if reason:
            bad.append((r.topic, r.partition, r.offset, reason))
        else:
            data = next(f["type"] for f in known[1]["fields"] if f["name"] == "data")
            data = next(x for x in data if x != "null") if isinstance(data, list) else data
            good.append((r, record, [f["name"] for f in data["fields"]]))
    return good, bad


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_readings_and_quarantine_match_plain_decoder(spark, request, folder):
    folder = request.getfixturevalue(folder)
    good, bad = _plain(folder)
    want = [(r.topic, r.partition, r.offset, m, rec["label"], rec["timestamp"], (rec["data"] or {}).get(m)) for r, rec, names in good for m in names]
    norm = lambda rows: sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows), key=repr)
    got = composite.composite_readings(spark, folder).select("topic", "partition", "offset", "measurement", "label", "ts_s", "value")
    assert norm(map(tuple, got.collect())) == norm(want)
    rejected = pipeline.quarantine(spark, stable_dir(spark, "composite-jobs", folder))
    assert rows_of(rejected, ["topic", "partition", "offset", "reason"]) == sorted(bad, key=repr)


def test_mean_messages_match_plain_means(spark, small_dir):
    schemas = {r.subject: (r.schema_id, json.loads(r.schema)) for r in read(small_dir, "composite_schemas").sort_values("version").itertuples()}
    windows = defaultdict(list)
    for r, record, _ in _plain(small_dir)[0]:
        if record["label"] is not None:
            start = record["timestamp"] // 60 * 60
            for end in (start + 60, start + 120):
                windows[f"{r.topic}Mean", record["label"], end].append(record["data"] or {})
    got = composite.composite_mean_job(spark, small_dir).collect()
    assert len(got) == len(windows)
    for m in got:
        schema_id, schema = schemas[f"{m.topic}-value"]
        assert bytes(m.value[:5]) == struct.pack(">bI", 0, schema_id)
        record, end = _value(schema, bytes(m.value), 5)
        data = record["data"]
        assert end == len(m.value) and m.key.decode() == str(data["timestamp"])
        rows = windows.pop((m.topic, data["label"], data["timestamp"]))
        assert record["count"] == len(rows)
        for name, mean in data["data"].items():
            values = [v for v in (x.get(name) for x in rows) if v is not None]
            want = sum(values) / len(values) if values else None
            assert (mean is None) == (want is None)
            assert mean is None or mean == pytest.approx(want, rel=1e-6, nan_ok=True)
    assert {t[: -len("Mean")] for t in {m.topic for m in got}} == set(COMPOSITE_TOPICS)

"""Plain-Python versions of the decoding and alert rules, used as test oracles."""

from __future__ import annotations

import json
import math
import struct

import pandas as pd
import pyarrow.parquet as pq

SENSOR_TOPICS = ("pressure", "temperature", "humidity", "vibration", "flowRate")


def arrow(df: pd.DataFrame):
    """Arrow table of a pandas frame keeping NaN as NaN (not null), for DuckDB."""
    import pyarrow as pa

    cols = {}
    for c in df.columns:
        if df[c].dtype.kind == "f":
            cols[c] = pa.array(df[c].to_numpy(), from_pandas=False)
        else:
            cols[c] = pa.array(df[c].tolist()) if df[c].dtype == object else pa.array(df[c])
    return pa.table(cols)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def _leaves(node, prefix=()):
    kind = node["type"] if isinstance(node, dict) else node
    if isinstance(kind, dict):
        yield from _leaves(kind, prefix)
    elif kind == "record":
        for f in node["fields"]:
            yield from _leaves(f["type"], prefix + (f["name"],))
    else:
        yield prefix, kind


def schemas(data_dir: str) -> dict[int, tuple[str, int, list]]:
    sv = read(data_dir, "schema_versions")
    return {int(r.schema_id): (r.subject, int(r.version), list(_leaves(json.loads(r.schema)))) for r in sv.itertuples()}


def _varint(b: bytes, i: int, maxb: int):
    z = 0
    k = 0
    while True:
        if i >= len(b):
            raise ValueError("ends early")
        x = b[i]
        z |= (x & 127) << (7 * k)
        i += 1
        k += 1
        if x < 128:
            break
        if k >= maxb:
            raise ValueError("varint too long")
    z &= (1 << 64) - 1
    return (z >> 1) ^ -(z & 1), i


def decode_body(b: bytes, fields, start: int = 5, exact: bool = True):
    i = start
    out = {}
    for path, kind in fields:
        if kind in ("long", "int"):
            v, i = _varint(b, i, 10 if kind == "long" else 5)
        elif kind == "string":
            n, i = _varint(b, i, 10)
            if n < 0 or i + n > len(b):
                raise ValueError("bad length")
            v = b[i : i + n].decode("utf-8", "replace")
            i += n
        elif kind == "float":
            if i + 4 > len(b):
                raise ValueError("ends early")
            v = struct.unpack("<f", b[i : i + 4])[0]
            i += 4
        elif kind == "double":
            if i + 8 > len(b):
                raise ValueError("ends early")
            v = struct.unpack("<d", b[i : i + 8])[0]
            i += 8
        elif kind == "boolean":
            v = b[i] == 1
            i += 1
        else:
            raise ValueError(kind)
        out[".".join(path)] = v
    if exact and i != len(b):
        raise ValueError("left over")
    return out


def classify(topic: str, value, reg) -> tuple[str | None, int | None, dict | None]:
    if value is None:
        return "null_value", None, None
    if len(value) < 5:
        return "short_value", None, None
    sid = int.from_bytes(value[1:5], "big")
    if value[0] != 0:
        return "bad_magic", sid, None
    if sid not in reg:
        return "unknown_schema", sid, None
    subject, _, fields = reg[sid]
    if subject != f"{topic}-value":
        return "wrong_subject", sid, None
    try:
        return None, sid, decode_body(value, fields)
    except ValueError:
        return "malformed", sid, None


def decoded(data_dir: str, topics=SENSOR_TOPICS) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(readings, quarantine) as plain pandas frames, repeats removed."""
    reg = schemas(data_dir)
    msgs = read(data_dir, "sensor_messages")
    msgs = msgs[msgs.topic.isin(topics)].drop_duplicates(["topic", "partition", "offset"])
    good, bad = [], []
    for r in msgs.itertuples():
        reason, sid, rec = classify(r.topic, r.value, reg)
        if reason:
            bad.append((r.topic, r.partition, r.offset, r.key, r.value, sid, reason, r.timestamp))
            continue
        value = next(v for k, v in rec.items() if k.startswith("data."))
        good.append((r.topic, r.partition, r.offset, r.key, sid, rec["label"], rec["timestamp"], float(value), r.timestamp))
    readings = pd.DataFrame(
        good, columns=["topic", "partition", "offset", "key", "schema_id", "label", "ts_s", "value", "arrival"]
    )
    quarantine = pd.DataFrame(
        bad, columns=["topic", "partition", "offset", "key", "value", "schema_id", "reason", "arrival"]
    )
    return readings, quarantine


def level_of(value: float, warn, crit) -> str:
    if math.isnan(value):
        return "NORMAL"
    if crit is not None and not math.isnan(crit) and value > crit:
        return "CRITICAL"
    if warn is not None and not math.isnan(warn) and value > warn:
        return "WARNING"
    return "NORMAL"


def cooldown_fold(rows, cooldown) -> list:
    """Alerts of one group; ``rows`` are (order key, ts_s, level, payload) in order."""
    timers = {"WARNING": None, "CRITICAL": None}
    out = []
    for _, ts, level, payload in rows:
        if level == "NORMAL":
            timers = {"WARNING": None, "CRITICAL": None}
            continue
        last = timers[level]
        if last is None or cooldown is None or ts - last >= cooldown:
            out.append(payload)
            timers[level] = ts
    return out


def alerts(levels: pd.DataFrame, cooldown_of: dict, group=("topic", "label")) -> set:
    """Identities (topic, partition, offset) of the alerts the rules emit."""
    out = set()
    df = levels.sort_values(["ts_s", "arrival", "partition", "offset"])
    for key, g in df.groupby(list(group), sort=False, dropna=False):
        topic = g["topic"].iloc[0]
        rows = [
            (None, r.ts_s, r.level, (r.topic, r.partition, r.offset))
            for r in g.itertuples()
        ]
        out.update(cooldown_fold(rows, cooldown_of.get(topic)))
    return out

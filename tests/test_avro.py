"""Wire format: header, Avro binary bodies, and malformed input."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import decode_body
from plantline.functions import avro
from plantline.operators.records import classify_records
from plantline.sources.registry import registry_from_rows

READING_DOUBLE = (
    '{"type":"record","name":"Pressure","fields":[{"name":"timestamp","type":"long"},'
    '{"name":"label","type":"string"},{"name":"data","type":{"type":"record","name":"PressureData",'
    '"fields":[{"name":"pressure","type":"double"}]}}]}'
)
READING_FLOAT = READING_DOUBLE.replace('"double"', '"float"')


def test_golden_bytes(spark):
    df = spark.createDataFrame([(1704067200, "pump", 40.5)], "ts long, label string, v double")
    out = df.select(
        F.hex(avro.frame(258, avro.encode_record(READING_DOUBLE, {"timestamp": F.col("ts"), "label": F.col("label"), "data.pressure": F.col("v")}))).alias("d"),
        F.hex(avro.encode_record(READING_FLOAT, {"timestamp": F.col("ts"), "label": F.col("label"), "data.pressure": F.col("v")})).alias("f"),
    ).first()
    assert out.d == "0000000102" + "808290D90C0870756D700000000000404440"
    assert out.f == "808290D90C0870756D7000002242"


def _registry():
    rows = [
        {"schema_id": 1, "subject": "pressure-value", "version": 1, "schema": READING_FLOAT},
        {"schema_id": 18, "subject": "pressure-value", "version": 2, "schema": READING_DOUBLE},
        {"schema_id": 2, "subject": "temperature-value", "version": 1, "schema": READING_FLOAT.replace("pressure", "temperature")},
    ]
    return registry_from_rows(rows)


def _frame(sid, body):
    return b"\x00" + sid.to_bytes(4, "big") + body


def _varint(n):
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 127
        z >>= 7
        if z:
            out.append(b | 128)
        else:
            out.append(b)
            return bytes(out)


def _body(ts, label, value, fmt="<d"):
    raw = label.encode("utf-8") if isinstance(label, str) else label
    return _varint(ts) + _varint(len(raw)) + raw + struct.pack(fmt, value)


CASES = [
    # (value bytes, expected reason)
    (None, "null_value"),
    (b"\x00\x00\x00", "short_value"),
    (b'{"ts": 1}', "bad_magic"),
    (_frame(9999, _body(1, "pump", 1.0)), "unknown_schema"),
    (_frame(2, _body(1, "pump", 1.0, "<f")), "wrong_subject"),
    (_frame(18, _body(1704067200, "pump", 40.5)[:-2]), "malformed"),
    (_frame(18, _body(1704067200, "pump", 40.5) + b"\x00"), "malformed"),
    (_frame(18, b"\xff" * 11), "malformed"),
    (_frame(18, _varint(5) + _varint(-3) + b"abc"), "malformed"),
    (_frame(18, _varint(5) + _varint(2**63 - 1) + b"abc"), "malformed"),
    (_frame(18, _body(1704067200, "pump", 40.5)), None),
    (_frame(1, _body(1704067200, "pump", 1.95, "<f")), None),
    (_frame(18, _body(-7, "Pümp ", float("nan"))), None),
    (_frame(18, _body(2**62, "ｐｕｍｐ", -0.0)), None),
    (_frame(18, _body(-(2**63), "", float("inf"))), None),
    (_frame(18, _body(5, b"\xff\xfeok", 5e-324)), None),
    (_frame(18, _body(5, "x" * 5000, 1.7976931348623157e308)), None),
]


def test_decoding_cases(spark):
    # Made-up records covering every failure reason and odd but valid values.
    rows = [(f"k{i}".encode(), v, "pressure", 0, i) for i, (v, _) in enumerate(CASES)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    msgs = msgs.withColumn("timestamp", F.current_timestamp()).withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    got = {r.offset: r for r in classify_records(msgs, _registry(), ["pressure"]).collect()}
    for i, (value, reason) in enumerate(CASES):
        assert got[i].reason == reason, (i, value)
        if reason is None:
            fields = [(("timestamp",), "long"), (("label",), "string"), (("data", "pressure"), "float" if value[4] == 1 else "double")]
            want = decode_body(value, fields)
            assert got[i].ts_s == want["timestamp"]
            assert got[i].label == want["label"]
            wv, gv = want["data.pressure"], got[i].value
            assert (wv != wv and gv != gv) or (wv == gv and struct.pack("<d", wv) == struct.pack("<d", gv))


def test_float_widening_is_exact(spark):
    rows = [(b"k", _frame(1, _body(1, "pump", 1.95, "<f")), "pressure", 0, 0)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    msgs = msgs.withColumn("timestamp", F.current_timestamp()).withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    assert classify_records(msgs, _registry(), ["pressure"]).first().value == 1.9500000476837158


@pytest.mark.parametrize("n", [0, 1, -1, 63, 64, -64, -65, 2**31, 2**62, 2**63 - 1, -(2**63)])
def test_varint_encoding(spark, n):
    got = spark.range(1).select(F.hex(F.unhex(avro.varint(F.lit(n).cast("long")))).alias("h")).first().h
    assert got == _varint(n).hex().upper()


def test_round_trip(spark):
    data = [(1704067200, "pump", 40.5), (-1, "ｐｕｍｐ", -0.5), (2**40, "", 1e300)]
    df = spark.createDataFrame(data, "ts long, label string, v double")
    enc = df.select(
        F.lit(b"k").alias("key"),
        avro.frame(18, avro.encode_record(READING_DOUBLE, {"timestamp": F.col("ts"), "label": F.col("label"), "data.pressure": F.col("v")})).alias("value"),
        F.lit("pressure").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    got = sorted((r.ts_s, r.label, r.value) for r in classify_records(enc, _registry(), ["pressure"]).collect())
    assert got == sorted(data)


def test_float_bytes_are_exact(spark):
    rng = np.random.default_rng(6)
    powers = np.ldexp(np.float32(1), np.arange(-149, 128)).astype(np.float32)
    near = np.concatenate([powers, np.nextafter(powers, np.float32(0)), np.nextafter(powers, np.float32(np.inf))])
    values = np.concatenate([near, -near, rng.integers(0, 2**32, 5000, np.uint32).view(np.float32), np.float32([0.0, -0.0, np.inf, -np.inf])])
    values = values[~np.isnan(values)]
    schema = '{"type": "record", "name": "One", "fields": [{"name": "x", "type": "float"}]}'
    table = spark.createDataFrame(list(enumerate(values.tolist())), "i int, x float")
    got = table.select("i", avro.encode_record(schema, {"x": F.col("x")}).alias("b")).orderBy("i").collect()
    assert b"".join(r.b for r in got) == values.astype("<f4").tobytes()


"""Readings recovered from quarantined records that can still be read.

Two producer faults leave the reading intact: plain JSON text instead of a
framed record, and a body written under a schema id that the registry lacks.
"""

from __future__ import annotations

import json
import math
import sys
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from plantline.operators.records import IDENTITY, classify_records
from plantline.sources.registry import Registry
from plantline.sources.tables import SENSOR_TOPICS

# Ship the parser by value: workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READING = ["ts_s", "label", "value"]


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def reading_of_json(raw: bytes) -> tuple[int, str, float] | None:
    """Time, label and value of a JSON object with exactly these three members, else None."""
    try:
        # Objects become tuples of members, so that repeated names show.
        found = json.loads(raw.decode(), object_pairs_hook=tuple, parse_int=Decimal, parse_constant=_refuse)
        if type(found) is not tuple or sorted(name for name, _ in found) != ["label", "timestamp", "value"]:
            return None
        members = dict(found)
        time, label, value = members["timestamp"], members["label"], members["value"]
        if type(time) is not Decimal or type(label) is not str or type(value) not in (Decimal, float):
            return None
        label.encode()
    except (ValueError, RecursionError):
        return None
    fits = -(2**63) <= time < 2**63 and math.isfinite(float(value))
    return (int(time), label, float(value)) if fits else None


@F.pandas_udf(StructType().add("ts_s", LongType()).add("label", StringType()).add("value", DoubleType()))
def json_reading(values: pd.Series) -> pd.DataFrame:
    found = [reading_of_json(v) or (None, None, None) for v in values]
    return pd.DataFrame(found, columns=READING, dtype=object)


def _from_json(quarantine: DataFrame) -> DataFrame:
    rows = quarantine.where("reason = 'bad_magic'").withColumn("r", json_reading("value")).where("r.ts_s IS NOT NULL")
    return rows.select(*IDENTITY, "key", "r.label", "r.ts_s", "r.value", "arrival", F.lit("json").alias("how"))


def _under_version(quarantine: DataFrame, registry: Registry, version: int) -> DataFrame:
    """Records of unknown schemas that one version of their topic's schema fits exactly."""
    ids = {
        t: e.schema_id.to_bytes(4, "big") for t in SENSOR_TOPICS for e in registry.subject(f"{t}-value") if e.version == version
    }
    framed = [F.when(F.col("topic") == t, F.concat(F.lit(b"\0" + i), F.expr("substring(value, 6)"))) for t, i in ids.items()]
    rows = quarantine.where("reason = 'unknown_schema'").withColumn("value", F.coalesce(*framed))
    fitting = classify_records(rows.withColumnRenamed("arrival", "timestamp"), registry, keep=("key", "arrival"))
    return fitting.where("reason IS NULL").withColumn("version", F.lit(version))


def recovered(quarantine: DataFrame, registry: Registry) -> DataFrame:
    """The readings of all recoverable records; of several fitting schema versions the highest counts."""
    versions = sorted({e.version for t in SENSOR_TOPICS for e in registry.subject(f"{t}-value")})
    tried = reduce(DataFrame.unionByName, [_under_version(quarantine, registry, v) for v in versions])
    best = F.max_by(F.struct("key", "label", "ts_s", "value", "arrival"), "version").alias("r")
    fitting = tried.groupBy(*IDENTITY).agg(best).select(*IDENTITY, "r.*", F.lit("schema").alias("how"))
    return _from_json(quarantine).unionByName(fitting)

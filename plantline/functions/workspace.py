"""Shared working folder of a run: stream checkpoints, sinks and models.

Everything a job writes for itself goes under the cluster's checkpoint
folder (``spark.checkpoint.dir``), which every executor can reach; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def stable_dir(spark: SparkSession, kind: str, *parts: str) -> str:
    """A folder named by its inputs, so repeated calls in a session share it."""
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}/{digest}"


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new folder for one run of a job."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, table: str) -> bool:
    """Whether a Parquet table has been written to this folder."""
    try:
        spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def read_written(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """What a job has written to a Parquet table so far: no rows before its first batch."""
    return spark.read.schema(schema).parquet(table) if exists(spark, table) else spark.createDataFrame([], schema)

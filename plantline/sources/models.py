"""Saved models: every version stays, and a log tells which one is in service."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def put_into_service(spark: SparkSession, model: PipelineModel, store: str) -> None:
    """Save a model and make it the one that ``in_service`` returns.

    The log line follows the complete model, so an interrupted save changes nothing.
    """
    version = uuid.uuid4().hex
    model.write().save(f"{store}/versions/{version}")
    line = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("since"))
    line.write.mode("append").parquet(f"{store}/log")


def in_service(spark: SparkSession, store: str) -> PipelineModel | None:
    """The model put into service last; None when there is none yet."""
    try:
        log = spark.read.parquet(f"{store}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return PipelineModel.load(f"{store}/versions/{log.agg(F.max_by('version', 'since')).first()[0]}")

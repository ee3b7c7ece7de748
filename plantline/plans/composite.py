"""Jobs over sensors that send several measurements in one record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.functions.workspace import stable_dir
from plantline.operators import composite as ops
from plantline.plans import jobs
from plantline.sources.registry import Registry, load_registry
from plantline.sources.tables import COMPOSITE_MESSAGES, COMPOSITE_SCHEMAS, COMPOSITE_TOPICS, read_message_stream
from plantline.streaming import pipeline


def decoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Registry]:
    """All valid records, after the decoder has taken what is new, and their schemas.

    Records that cannot be read lie beside them, as ``pipeline.quarantine`` shows.
    """
    root, registry = stable_dir(spark, "composite-jobs", data_dir), load_registry(spark, data_dir, COMPOSITE_SCHEMAS)
    messages, fields = read_message_stream(spark, data_dir, COMPOSITE_MESSAGES), ops.fields(registry, COMPOSITE_TOPICS)
    pipeline.start_decoder(messages, registry, root, topics=COMPOSITE_TOPICS, fields=fields).awaitTermination()
    columns = ", ".join(f"{name} double" for name in fields if name not in ("ts_s", "label"))
    schema = pipeline.RECORD_SCHEMA.replace("value double", columns)
    return spark.read.schema(schema).parquet(f"{root}/records").where("valid"), registry


def composite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement of every valid record, null where the record has none."""
    records, registry = decoded(spark, data_dir)
    return ops.flat_readings(records, registry, COMPOSITE_TOPICS)


def composite_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-mean messages with the means of all measurements of a sensor."""
    records, registry = decoded(spark, data_dir)
    windows = ops.window_means(records, registry, COMPOSITE_TOPICS)
    return jobs.published(spark, ops.mean_messages(windows, registry, COMPOSITE_TOPICS), "composite-mean")

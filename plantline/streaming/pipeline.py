"""The sensor jobs as streaming queries that can be stopped and restarted.

One query decodes the raw topic records and writes each record once, readings
and quarantine side by side; the mean, alert and equipment-state queries stream
from what it wrote.  All files lie under one root folder:

* ``records``: decoded readings (``valid=true``) and the quarantine (``valid=false``);
* ``messages/<job>``: the messages of a job, one folder per batch, or per topic for equipment states;
* ``alert-job``, ``mean-job``: the running alert timers and the windows still open;
* ``checkpoints/<query>``: offsets and state.

The file sink records the files of every finished micro-batch, and its readers
see only those, so a batch that is repeated after a failure adds no rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.operators import alerts as alert_ops
from plantline.operators import equipment as equipment_ops
from plantline.operators import publish, records
from plantline.sources import settings as cfg
from plantline.sources.registry import Registry
from plantline.sources.tables import JOINED_SENSORS, SENSOR_TOPICS
from plantline.streaming.alerts import start_alerts
from plantline.streaming.joins import live_join
from plantline.streaming.ledger import first_deliveries
from plantline.streaming.means import start_means
from plantline.streaming.runner import start

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, arrival timestamp, value_bytes binary, "
    "schema_id bigint, reason string, ts_s bigint, label string, value double, valid boolean"
)
# Readings stamped further ahead of their arrival close no windows.
CLOCK_AHEAD_S = 3600


def start_decoder(
    messages: DataFrame,
    registry: Registry,
    root: str,
    available_now: bool = True,
    topics=SENSOR_TOPICS,
    fields=records.READING_FIELDS,
) -> StreamingQuery:
    """Write every record of ``topics`` once: its fields if valid, else its bytes and the reason."""
    once = first_deliveries(messages.where(F.col("topic").isin(list(topics))))
    cls = records.classify_records(once, registry, topics, fields, keep=("key", "arrival"), keep_raw=True, distinct=False)
    valid = F.col("reason").isNull()
    rows = cls.withColumn("valid", valid).withColumn("value_bytes", F.when(~valid, F.col("raw_value"))).drop("raw_value")
    return start(
        rows, f"{root}/records", f"{root}/checkpoints/decode", "decode", partition_by=["valid"], available_now=available_now
    )


def readings(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The valid readings that the decoder has written."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(RECORD_SCHEMA).parquet(f"{root}/records").where("valid").drop("valid", "reason", "value_bytes")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The records that the decoder could not read, with their bytes and the reason."""
    rows = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records").where("not valid")
    return rows.select("topic", "partition", "offset", "key", F.col("value_bytes").alias("value"), "schema_id", "reason", "arrival")


def start_jobs(
    spark: SparkSession, registry: Registry, settings: DataFrame, model: PipelineModel, root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start every job over the decoded records, which must exist."""

    def alert_messages(alerts: DataFrame) -> DataFrame:
        return publish.alert_messages(alert_ops.alert_record(alerts), registry)

    def mean_messages(closed: DataFrame) -> DataFrame:
        return publish.mean_messages(closed, registry)

    rows = readings(spark, root, streaming=True)
    levels = alert_ops.classify(rows, cfg.alert_rules(settings))
    joined = live_join(rows.where(F.col("topic").isin(list(JOINED_SENSORS))))
    states = publish.augmented_messages(equipment_ops.fan_out(equipment_ops.score(model, joined)), registry)
    out = f"{root}/messages"
    return [
        start_alerts(levels, f"{root}/alert-job", publish=alert_messages, sink=f"{out}/alert", available_now=available_now),
        start_means(
            rows, settings, f"{root}/mean-job", ahead_s=CLOCK_AHEAD_S, publish=mean_messages, sink=f"{out}/mean", available_now=available_now
        ),
        start(states, f"{out}/equipment", f"{root}/checkpoints/equipment", "equipment", partition_by=["topic"], available_now=available_now),
    ]


def run_available(
    spark: SparkSession, messages: DataFrame, registry: Registry, settings: DataFrame, model: PipelineModel, root: str
) -> None:
    """Take what has arrived since the last run through the decoder and then every job."""
    start_decoder(messages, registry, root).awaitTermination()
    for query in start_jobs(spark, registry, settings, model, root):
        query.awaitTermination()

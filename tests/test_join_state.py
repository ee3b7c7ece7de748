"""The live join publishes every sample once and lets go of old readings."""

import pytest
from pyspark.sql import functions as F

from plantline.sources.tables import JOINED_SENSORS
from plantline.streaming import joins
from plantline.streaming.runner import start

READINGS = "topic string, partition int, offset long, key binary, label string, ts_s long, value double, arrival timestamp"


@pytest.fixture
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_state_stays_level(spark, few_partitions, tmp_path):
    """One batch a day; half of each day's vibration readings arrive a day later.  Keys come again after three days."""
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    samples = 40
    for day in range(10, 18):
        rows = []
        for i in range(samples):
            for place, topic in enumerate(JOINED_SENSORS):
                made = day - 1 if topic == "vibration" and i % 2 else day
                rows.append((topic, 0, day * 1000 + i, f"U:{made % 3}-{i}".encode(), "pump", made * 86400 + i + place, 1.0))
        schema = READINGS.removesuffix(", arrival timestamp")
        table = spark.createDataFrame(rows, schema).withColumn("arrival", F.timestamp_seconds(F.lit(day * 86400)))
        table.coalesce(1).write.mode("append").parquet(source)
    readings = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(source)
    query = start(joins.live_join(readings, arrive_within="1 day", lag="1 day"), sink, checkpoint)
    query.awaitTermination()
    sizes = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress if p["numInputRows"]]
    assert len(sizes) == 8
    assert spark.read.parquet(sink).count() == 8 * samples - samples // 2
    assert sizes[0] < sizes[2] < sizes[-2] == sizes[-1]

"""Live means publish each window once, whatever the clocks of its readings."""

from pyspark.sql import functions as F

from plantline.streaming import means

READINGS = "topic string, label string, ts_s long, value double, arrival long"
SETTINGS = "sensor_type string, mean_enabled boolean, mean_labels array<string>"


def _run(spark, root, batches, **options):
    settings = spark.createDataFrame([("pressure", True, ["pump"])], SETTINGS)
    for rows in batches:
        made = spark.createDataFrame([("pressure", "pump", *r) for r in rows], READINGS)
        made.withColumn("arrival", F.timestamp_seconds("arrival")).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(READINGS.replace("arrival long", "arrival timestamp")).parquet(f"{root}/in")
        means.start_means(stream, settings, f"{root}/job", **options).awaitTermination()
    return sorted((r.window_end, r.mean, r.n) for r in means.read_means(spark, f"{root}/job").collect())


def test_windows_join_readings_of_right_and_fast_clocks(spark, tmp_path):
    """A reading stamped two hours ahead waits for the others of its window, closing none before."""
    batches = [[(0, 1.0, 0), (7205, 9.0, 5)], [(30, 3.0, 40)], [(7210, 1.0, 7210), (7400, 5.0, 7400)], [(10, 7.0, 7401), (7395, 7.0, 7401)], [(7600, 0.0, 7600)]]
    got = _run(spark, str(tmp_path), batches, ahead_s=3600)
    assert got == [(60, 2.0, 2), (120, 2.0, 2), (7260, 5.0, 2), (7320, 5.0, 2), (7440, 6.0, 2), (7500, 6.0, 2)]


def test_far_times_have_windows(spark, tmp_path):
    """Times that no timestamp can hold are windowed as written; the latest closes all before it."""
    far = 1 << 61
    got = _run(spark, str(tmp_path), [[(-far, 1.0, 0), (0, 2.0, 0), (far, 3.0, 0)]])
    early = -far // 60 * 60
    assert got == [(early + 60, 1.0, 1), (early + 120, 1.0, 1), (60, 2.0, 1), (120, 2.0, 1)]


def test_nothing_closes_without_a_trusted_clock(spark, tmp_path):
    assert _run(spark, str(tmp_path), [[(90000, 1.0, 0)], [(99000, 1.0, 0)]], ahead_s=3600) == []

import pytest

from brute import decoded
from helpers import rows_of
from plantline.plans import readings


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_decoded_readings_match_plain_decoder(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want, _ = decoded(data_dir)
    got = readings.decode_readings(spark, data_dir)
    cols = ["topic", "partition", "offset", "key", "schema_id", "label", "ts_s", "value"]
    assert rows_of(got, cols) == rows_of(want, cols)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quarantine_matches_plain_decoder(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, want = decoded(data_dir)
    got = readings.quarantine_messages(spark, data_dir)
    cols = ["topic", "partition", "offset", "key", "value", "schema_id", "reason"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_every_record_lands_once(spark, odd_dir):
    good = readings.decode_readings(spark, odd_dir).select("topic", "partition", "offset")
    bad = readings.quarantine_messages(spark, odd_dir).select("topic", "partition", "offset")
    assert good.intersect(bad).count() == 0
    from plantline.sources.tables import SENSOR_TOPICS, read_messages

    total = read_messages(spark, odd_dir).where("topic in ('" + "','".join(SENSOR_TOPICS) + "')")
    assert good.count() + bad.count() == total.select("topic", "partition", "offset").distinct().count()

"""Live queries over a messages table that is a folder of files, as large tables are, and over one without rows."""

import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from plantline.plans import reactor, streams

QUERIES = [
    streams.alert_stream,
    streams.alerts_arrival_batches,
    streams.mean_stream,
    streams.idle_state_expiry,
    streams.mean_stream_late_data,
    reactor.reactor_performance_job,
    streams.unit_status,
]


@pytest.fixture(scope="module")
def tables(small_dir, tmp_path_factory):
    """The first readings of the smallest tables as one file, in three files, and none of them."""
    found = pq.read_table(f"{small_dir}/sensor_messages.parquet")
    found = found.take(pc.sort_indices(found, [("timestamp", "ascending")]))
    gas = pc.starts_with(found["topic"], "reactor")
    found = pa.concat_tables([found.filter(gas)[:40], found.filter(pc.invert(gas))[:160]])
    folders = {kind: tmp_path_factory.mktemp(kind) for kind in ("file", "parts", "empty")}
    for folder in folders.values():
        for name in ("schema_versions", "sensor_settings"):
            shutil.copy(f"{small_dir}/{name}.parquet", folder)
    pq.write_table(found, folders["file"] / "sensor_messages.parquet")
    for kind, parts in (("parts", [found[:50], found[50:120], found[120:]]), ("empty", [found[:0]])):
        (folders[kind] / "sensor_messages.parquet").mkdir()
        for i, part in enumerate(parts):
            pq.write_table(part, folders[kind] / "sensor_messages.parquet" / f"part-{i}.parquet")
    return {kind: str(folder) for kind, folder in folders.items()}


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_parts_give_the_rows_of_one_file(spark, tables, query):
    whole = query(spark, tables["file"])
    want = rows_of(whole, whole.columns)
    assert want and rows_of(query(spark, tables["parts"]), whole.columns) == want
    none = query(spark, tables["empty"])
    assert none.columns == whole.columns and none.count() == 0

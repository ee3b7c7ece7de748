"""Token ids of a corpus in compressed shards, in ascending document order.

``write_store`` deals the documents out by ranges of their id, so that shard k
holds the documents before those of shard k + 1.  Each shard encodes its texts
in order, closes every document with an end id and writes blocks of whole
documents.  A block is a grammar (see ``grammar``) from which any slice of ids
can be decoded.  The files are Parquet, written and committed by Spark, so a
lost executor costs only its unfinished shards and any store that Spark writes
to will do.

Null texts count as empty and hold only the end id; documents without an id
come first; rows that repeat an id are kept, each with its own ids.  Other
columns of the documents are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.functions.workspace import fresh_dir
from plantline.llm import encoding, grammar

END_ID = 2
# Ids that a block holds, unless a single document has more.
BLOCK_IDS = 1 << 20
# Characters encoded at once.
LOT_CHARS = 2 << 20

BLOCKS = "shard int, block int, first_id long, doc_ids array<long>, lengths array<long>, ids binary"
DOCUMENTS = "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long"


def write_store(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the coded shards to a new folder ``path``."""
    model = encoding.ship_model(docs.sparkSession, tokenizer)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding.encoder(model.value, keeps_space=True)
        return _blocks(_encoded(batches, tokens), tokens.tokenizer.get_vocab_size())

    ordered.drop("tie").mapInArrow(encode, BLOCKS).write.parquet(path)


def _encoded(batches: Iterator[pa.RecordBatch], tokens: encoding.PartEncoder) -> Iterator[tuple[int | None, np.ndarray]]:
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for lot in encoding.in_lots(rows, [len(text or "") for _, text in rows], LOT_CHARS):
            for (doc_id, _), ids in zip(lot, tokens.encode([text for _, text in lot])):
                yield doc_id, np.frombuffer(ids + end, "<u4")


def _blocks(docs: Iterator[tuple[int | None, np.ndarray]], vocabulary: int) -> Iterator[pa.RecordBatch]:
    """Coded blocks of consecutive documents, numbered within their shard."""
    shard = TaskContext.get().partitionId()
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
    block = first = held = 0
    doc_ids: list[int | None] = []
    parts: list[np.ndarray] = []

    def close() -> pa.RecordBatch:
        coded = grammar.compress(np.concatenate(parts), vocabulary)
        return pa.RecordBatch.from_pylist([{"shard": shard, "block": block, "first_id": first, "doc_ids": doc_ids, "lengths": [len(p) for p in parts], "ids": coded}], schema)

    for doc_id, ids in docs:
        if parts and held + len(ids) > BLOCK_IDS:
            yield close()
            block, first, held, doc_ids, parts = block + 1, first + held, 0, [], []
        doc_ids.append(doc_id)
        parts.append(ids)
        held += len(ids)
    if parts:
        yield close()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from its decoded ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the checksum of these as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: a few for each executor, however large the corpus.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = blocks.mapInArrow(_decoded, DOCUMENTS)
    return docs.join(starts, "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids = grammar.decompress(block["ids"]).astype("<u4")
            ends = np.cumsum(block["lengths"])
            starts = ends - block["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            shard = np.full(len(ends), block["shard"], np.int32)
            columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(shard), pa.array(block["first_id"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to a new store and list what it holds."""
    path = fresh_dir(spark, "token-store")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, path)

"""Encode texts to byte-level BPE ids with ``tiktoken`` and decode them to bytes.

Long texts are cut before spaces that a visible character follows.  The split
pattern always starts a new piece there, so the ids of the parts, joined, are
the ids of the text, and no single call grows with the longest text.

A null text counts as empty and has no ids.  Other columns are kept as they
are; the result columns take the place of columns with the same names.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded in one call, unless no boundary comes sooner.
PART_CHARS = 1 << 16

_BOUNDARY = re.compile(r" (?=\S)")
_codecs: dict[bytes, object] = {}


def codec(ranks: bytes):
    """The ``tiktoken`` encoding of a rank file's content; kept between tasks."""
    if ranks not in _codecs:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _codecs.clear()
        _codecs[ranks] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _codecs[ranks]


def split_long(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """Parts of a text that can be encoded alone."""
    start = 0
    while len(text) - start > most and (cut := _BOUNDARY.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, encoding) -> list[int]:
    return [i for part in split_long(text or "") for i in encoding.encode_ordinary(part)]


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text."""
    with open(ranks, "rb") as file:  # a few MB, whatever the corpus
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = codec(table.value)
        return pa.array([np.array(encode(text.as_py(), encoding), np.int32) for text in texts], pa.list_(pa.int32()))

    return docs.withColumn(ids_col, ids(text_col))


def decode_ids(docs: DataFrame, ranks: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the raw bytes that the ids stand for; null ids stay null."""
    with open(ranks, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def raw(ids: pa.Array) -> pa.Array:
        encoding = codec(table.value)
        return pa.array([encoding.decode_bytes(i.as_py()) if i.is_valid else None for i in ids], pa.binary())

    return docs.withColumn(bytes_col, raw(ids_col))


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

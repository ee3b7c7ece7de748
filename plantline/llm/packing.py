"""Pack token ids into training sequences by harmonic classes.

Piece lengths fall into classes by the reciprocals of the capacity: class k
holds lengths over capacity / (k + 1) and up to capacity / k, and each of its
sequences takes exactly k pieces.  Filling a sequence needs no search and no
knowledge of other classes, so every task packs its own documents and nothing
is shuffled.

Little is padded, as pieces are cut to suit their class: whole sequences come
first, and what is left of a document is cut at the largest reciprocal below it
until a class holds it with little slack.  Pieces that are left over when a
task ends are laid end to end and cut at powers of two, so they need no padding.

Null and empty texts consist of the end id alone.  Rows that repeat a document
id are packed each on its own.  Other columns of the documents are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import encoding

CAPACITY = 4096
END_ID = 2
# Share of a sequence that a class may leave empty before a piece is cut instead.
SLACK = 0.01
LOT_CHARS = 2 << 20
# Bytes of ids that are handed on at once.
BATCH_BYTES = 2 << 20

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)

Piece = tuple[int | None, int, int, bytes]  # document, start, ids of the document, ids


def cut(n: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Lengths of the pieces of a document with ``n`` ids."""
    pieces = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        size = capacity // (k + 1)
        if k * rest >= (1 - slack) * capacity or size == 0:
            size = rest
        pieces.append(size)
        rest -= size
    return pieces


def pack(docs: Iterator[tuple[int | None, bytes]], first_sequence: int, capacity: int = CAPACITY) -> Iterator[list[tuple[int, Piece]]]:
    """Sequences of (number, piece), each list filling one sequence in order."""
    open_classes: dict[int, list[Piece]] = defaultdict(list)
    number = first_sequence
    for doc_id, ids in docs:
        start, total = 0, len(ids) // 4
        for size in cut(total, capacity):
            k = capacity // size
            waiting = open_classes[k]
            waiting.append((doc_id, start, total, ids[4 * start : 4 * (start + size)]))
            start += size
            if len(waiting) == k:
                yield [(number, piece) for piece in open_classes.pop(k)]
                number += 1
    left = [piece for k in sorted(open_classes) for piece in open_classes[k]]
    todo = sum(len(piece[3]) // 4 for piece in left)
    while todo:
        room = min(capacity, 1 << (todo.bit_length() - 1))
        todo -= room
        sequence = []
        while room:
            doc_id, start, total, ids = left.pop()
            size = min(room, len(ids) // 4)
            sequence.append((number, (doc_id, start, total, ids[: 4 * size])))
            if 4 * size < len(ids):
                left.append((doc_id, start + size, total, ids[4 * size :]))
            room -= size
        yield sequence
        number += 1


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece with its ids, its place in the document and in a sequence.

    Sequences of more than half a slack below the capacity have a power of two
    of ids.  ``sequence_id`` is unique over all tasks.
    """
    model = encoding.ship_model(docs.sparkSession, tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding.encoder(model.value, keeps_space=False)
        first = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        size = 0
        for sequence in pack(_encoded(batches, tokens), first):
            offset = 0
            for number, (doc_id, start, total, ids) in sequence:
                held.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, number, offset, ids))
                offset += len(ids) // 4
            size += 4 * offset
            if size > BATCH_BYTES:
                yield _batch(held)
                held, size = [], 0
        yield _batch(held)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(packed, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.int64()] * (len(names) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def _encoded(batches: Iterator[pa.RecordBatch], tokens: encoding.PartEncoder) -> Iterator[tuple[int | None, bytes]]:
    end = END_ID.to_bytes(4, "little")
    for batch in batches:
        rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for lot in encoding.in_lots(rows, [len(text or "") for _, text in rows], LOT_CHARS):
            for (doc_id, _), ids in zip(lot, tokens.encode([text for _, text in lot])):
                yield doc_id, ids + end


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most 4096 ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids")

"""Score texts with a context tree and with a word-frequency baseline.

Both models see a text as its words, ASCII letters in lower case, joined by one
space and closed by an end sign, so their probabilities are of the same event.

Byte contexts and words are counted over all training texts, each task first
combining what it reads.  The context tree keeps every context and stays
distributed by branch: texts are scored in lots, whose distinct byte contexts go
to their branches and come back with their probabilities.  The counts of words
that make up at least ``COMMON_SHARE`` of all tokens are sent to the workers; the
other words of each text are joined with the full vocabulary.

Null and empty texts consist of the end sign alone.  Rows that repeat an id are
scored each on its own.  Texts without an id belong to the training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import context_tree, encoding
from plantline.llm.saved import saved

END = b"\n"
COMMON_SHARE = 2.0**-21
# Characters that a task counts, and scores, at once.
COUNTED_CHARS = 4 << 20
SCORED_CHARS = 1 << 20
# Characters of the texts that share one request for their contexts' probabilities.
LOT_CHARS = 32 << 20
# Distinct words a task counts before it hands them on.
_COUNTED_WORDS = 1 << 19


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by their id, that the models do not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _lots(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple]]:
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns)))
        yield from encoding.in_lots(rows, [len(row[0] or "") for row in rows], most)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lot in _lots(batches, COUNTED_CHARS):
        keys, _ = context_tree.grams([b" ".join(words_of(text)) + END for (text,) in lot])
        keys, n = context_tree.count(keys)
        yield pa.RecordBatch.from_arrays([pa.array(context_tree.branch(keys).astype(np.int32)), pa.array(keys.astype(np.int64)), pa.array(n)], ["branch", "gram", "n"])


def train_tree(texts: DataFrame) -> DataFrame:
    """Each byte of all texts in the only column with its context, branch and count."""
    counted = texts.mapInArrow(_count_grams, "branch int, gram long, n long")
    return saved(counted.groupBy("gram").agg(F.first("branch").alias("branch"), F.sum("n").alias("n")), "byte-contexts")


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of their branch, no branch cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        branch = batch.column("branch").to_numpy()
        start = int(np.searchsorted(branch, branch[-1]))
        if held and (start or held[-1].column("branch")[-1].as_py() != branch[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy().astype(np.uint64)


def find_crown(tree: DataFrame) -> context_tree.Crown:
    """Weigh all branches and join their first nodes, whose number byte values bound."""

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_branches(batches):
            node, *values = context_tree.branch_roots(_numbers(rows["gram"]), rows["n"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(node.astype(np.int64)), *map(pa.array, values)], ["node", "zeros", "ones", "weighted"])

    found = tree.sort("branch").mapInArrow(roots, "node long, zeros long, ones long, weighted double").toArrow()
    return context_tree.join_branches(_numbers(found["node"]), *(found[c].to_numpy() for c in ("zeros", "ones", "weighted")))


_LOT_FIELDS = "lot long, texts binary, branch int, asked binary"


def _make_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lots of texts: a row with the packed words and ids, and one for each branch with the distinct grams."""
    lot = TaskContext.get().partitionId() << 32
    texts: list[bytes] = []
    ids: list[int | None] = []
    size, seen, found = 0, context_tree.empty_cache(), []

    def finished() -> pa.RecordBatch:
        packed = pa.BufferOutputStream()
        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_binary()), pa.array(ids, pa.int64())], ["text", "doc_id"])
        with pa.ipc.new_stream(packed, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows)
        keys = np.unique(np.concatenate(found))
        branch = context_tree.branch(keys)
        order = np.argsort(branch, kind="stable")
        keys, branch = keys[order], branch[order]
        starts = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
        asked = [k.tobytes() for k in np.split(keys, starts[1:])]
        columns = [[lot] * (len(asked) + 1), [packed.getvalue().to_pybytes()] + [None] * len(asked), [None, *branch[starts].tolist()], [None, *asked]]
        kinds = [pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lot", "texts", "branch", "asked"])

    for rows in _lots(batches, SCORED_CHARS):
        part = [b" ".join(words_of(text)) for text, _ in rows]
        keys, _ = context_tree.grams([text + END for text in part])
        new = np.unique(keys[seen[context_tree.cache_slots(keys)] != keys])
        seen[context_tree.cache_slots(new)] = new
        found.append(new)
        texts += part
        ids += [doc_id for _, doc_id in rows]
        size += len(keys)
        if size >= LOT_CHARS:
            yield finished()
            lot, size, seen, found, texts, ids = lot + 1, 0, context_tree.empty_cache(), [], [], []
    if texts:
        yield finished()


def _answer(tree: DataFrame, lots: DataFrame) -> DataFrame:
    """The logarithm of the probability of every gram that a lot asks for."""
    shipped = tree.sparkSession.sparkContext.broadcast(find_crown(tree))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, model, learned = None, None, []
        for batch in batches:
            branch, asks = batch.column("branch").to_numpy(), batch.column("lot").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((branch[1:] != branch[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)] if len(batch) else []):
                if branch[start] != current:
                    current, model, learned = branch[start], None, []
                rows = batch.slice(start, end - start)
                if not asks[start]:
                    learned.append((_numbers(rows.column("gram")), rows.column("n").to_numpy()))
                    continue
                if model is None:
                    grams, n = (np.concatenate(x) for x in zip(*learned, (np.zeros(0, np.uint64), np.zeros(0, np.int64))))
                    model = context_tree.grow(grams, n, shipped.value)
                asked = rows.column("asked").to_pylist()
                distinct, at = np.unique(np.frombuffer(b"".join(asked), np.uint64), return_inverse=True)
                values = model.work_out(distinct).astype(np.float32)[at]
                found = [v.tobytes() for v in np.split(values, np.cumsum([len(a) // 8 for a in asked])[:-1])]
                yield pa.RecordBatch.from_arrays([rows.column("lot"), rows.column("asked"), pa.array(found, pa.binary())], ["lot", "asked", "found"])

    learned = tree.selectExpr("branch", "CAST(NULL AS long) AS lot", "gram", "n", "CAST(NULL AS binary) AS asked")
    asked = lots.where("branch IS NOT NULL").selectExpr("branch", "lot", "CAST(NULL AS long) AS gram", "CAST(NULL AS long) AS n", "asked")
    # What a branch has learned comes before what it is asked.
    rows = learned.union(asked).repartition("branch").sortWithinPartitions("branch", F.col("lot").asc_nulls_first())
    return rows.mapInArrow(answer, "lot long, asked binary, found binary")


def _known(answers: pa.Table) -> context_tree.Known:
    """The answered grams in order; the unsorted copies are let go before any text is scored."""
    keys = np.frombuffer(b"".join(answers["asked"].to_pylist()), np.uint64)
    order = np.argsort(keys)
    return context_tree.Known(keys[order], np.frombuffer(b"".join(answers["found"].to_pylist()), np.float32)[order])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for lot in _lots(batches, COUNTED_CHARS):
        for (text,) in lot:
            counts.update(words_of(text))
            counts[END] += 1
        if len(counts) > _COUNTED_WORDS:
            yield handed_on()
            counts.clear()
    yield handed_on()


def count_words(texts: DataFrame) -> DataFrame:
    """Each word of all texts in the only column, and the end sign, with its count."""
    counted = texts.mapInArrow(_count_words, "word binary, n long")
    return saved(counted.groupBy("word").agg(F.sum("n").alias("c")), "word-counts")


def score_texts(docs: DataFrame, tree: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts and both models' log10 probabilities of every whole text."""
    sums = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    tokens, room = sums[0], sums[0] + sums[1] + 1
    common = vocabulary.where(F.col("c") >= max(1, tokens * COMMON_SHARE)).toArrow()
    logs = {w: math.log10((c + 1) / room) for w, c in zip(common["word"].to_pylist(), common["c"].to_pylist())}
    shipped = docs.sparkSession.sparkContext.broadcast(logs)

    def score(lot: pa.Table, answers: pa.Table) -> pa.Table:
        known = shipped.value
        model = _known(answers)
        rows = pa.ipc.open_stream(lot["texts"][0].as_py()).read_all()
        texts, ids = rows["text"].to_pylist(), rows["doc_id"]
        scores = [model.log10([t + END for t in part]) for part in encoding.in_lots(texts, list(map(len, texts)), SCORED_CHARS)]
        columns: list[list] = [[], [], [], []]
        for text in texts:
            found = [*text.split(), END]
            values = list(map(known.get, found))
            rare = Counter(w for w, v in zip(found, values) if v is None)
            for column, value in zip(columns, (len(found), len(found) - rare.total(), sum(v for v in values if v is not None), [{"word": w, "n": n} for w, n in rare.items()])):
                column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))]
        n_tokens, common, common_score, rare_words = (pa.array(c, k) for c, k in zip(columns, kinds))
        place = [pa.array([lot["lot"][0].as_py()] * len(texts), pa.int64()), pa.array(range(len(texts)), pa.int64())]
        return pa.table(
            [ids, *place, n_tokens, common, common_score, pa.array(np.concatenate(scores)), rare_words],
            ["doc_id", "lot", "row", "n_tokens", "common", "common_score", "score", "rare"],
        )

    fields = "doc_id long, lot long, row long, n_tokens long, common long, common_score double, score double, rare array<struct<word: binary, n: long>>"
    lots = saved(docs.select(text_col, F.col(id_col).cast("long")).mapInArrow(_make_lots, _LOT_FIELDS), "text-lots")
    packed = lots.where("texts IS NOT NULL").select("lot", "texts")
    scored = packed.groupBy("lot").cogroup(_answer(tree, lots).groupBy("lot")).applyInArrow(score, fields)
    text = F.struct("lot", "row", "doc_id", "n_tokens", "common", "common_score", "score").alias("text")
    rare = scored.select(text, F.explode_outer("rare").alias("rare")).select("text", "rare.word", "rare.n")
    counted = rare.join(vocabulary, "word", "left")
    log = F.log10((F.coalesce("c", F.lit(0)) + 1) / F.lit(float(room)))
    sums = counted.groupBy("text").agg(
        F.coalesce(F.sum(F.when(F.col("c") > 0, F.col("n"))), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.col("n") * log), F.lit(0.0)).alias("rare_score"),
    )
    return sums.select(
        "text.doc_id",
        held_out(F.col("text.doc_id")).alias("held_out"),
        "text.n_tokens",
        (F.col("text.common") + F.col("known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("text.common_score") + F.col("rare_score")).alias("base_score"),
        "text.score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models of the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    texts = docs.where(~held_out(F.col("doc_id"))).select("text")
    return score_texts(docs, train_tree(texts), count_words(texts))

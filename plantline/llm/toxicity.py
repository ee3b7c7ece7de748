"""Toxicity by averaged subword embeddings and a linear softmax.

A word is the mean of the embeddings of its character n-grams and of itself, a
passage the mean of its words, and a softmax over two classes reads the passage's
vector.  A text is as toxic as its most toxic passage of ``PASSAGE`` words, so
clean words around a passage do not hide it.  Embeddings and softmax are trained together, so a misspelling that was
never seen still lies near the word it shares n-grams with.

As everything before the softmax is a mean, each word adds a fixed amount to a
passage's margin.  Workers remember these amounts, which makes scoring a lookup
per word.

Texts without words, null texts included, have the margin of the bias alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
WIDTH = 8
GRAMS = (3, 4)
EPOCHS = 40
RATE = 0.5
BATCH = 64
PASSAGE = 12
# Times the model is fitted anew on the passages that it finds most toxic.
REFITS = 2
# Labelled documents of each class that the model is fitted on, at most.  Linear
# models of this size gain little from more.
SAMPLE_PER_CLASS = 1000
_REMEMBERED_WORDS = 1 << 20


def subwords(word: str) -> list[int]:
    """Embedding rows of a word: its n-grams, with marks at both ends, and the whole."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in [*grams, marked]]


@dataclass
class Model:
    """Margin per embedding row (embeddings times the softmax's weight difference) and bias."""

    rows: np.ndarray
    bias: float
    words: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"rows": self.rows, "bias": self.bias, "words": {}}

    def word(self, word: str) -> float:
        margin = self.words.get(word)
        if margin is None:
            if len(self.words) >= _REMEMBERED_WORDS:
                self.words.clear()
            margin = self.words[word] = float(self.rows[subwords(word)].mean())
        return margin

    def worst(self, words: list[str]) -> tuple[int, float]:
        """Start and mean margin of the most toxic of all passages; a shorter text is one passage."""
        if not words:
            return 0, 0.0
        size = min(PASSAGE, len(words))
        sums = np.cumsum([0.0, *map(self.word, words)])
        sums = sums[size:] - sums[:-size]
        start = int(sums.argmax())
        return start, float(sums[start]) / size

    def score(self, text: str | None) -> float:
        """Probability that the text has a toxic passage."""
        margin = self.bias + self.worst((text or "").lower().split())[1]
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(texts: list[str | None], toxic: np.ndarray, seed: int = 7) -> Model:
    """Train on whole texts, then on the passages that the models so far found most toxic.

    Those of earlier models stay, or the next one forgets that they are clean.
    """
    words = [(text or "").lower().split() for text in texts]
    model = _fit(words, toxic, seed)
    passages: list[list[str]] = []
    for refits in range(1, REFITS + 1):
        starts = [model.worst(w)[0] for w in words]
        passages += [w[i : i + PASSAGE] for w, i in zip(words, starts)]
        model = _fit(passages, np.tile(toxic, refits), seed)
    return model


def _fit(texts: list[list[str]], toxic: np.ndarray, seed: int) -> Model:
    """Train embeddings and softmax jointly with Adagrad on batches of texts, given as their words."""
    vocabulary: dict[str, int] = {}
    bags = []
    for words in texts:
        found = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        bags.append(np.unique(np.array(found, np.int64), return_counts=True))
    grams = [np.array(subwords(w)) for w in vocabulary]
    gram_ends = np.cumsum([0, *map(len, grams)])
    flat = np.concatenate([*grams, np.zeros(0, np.int64)])

    rng = np.random.default_rng(seed)
    lots = np.split(order := rng.permutation(len(bags)), range(BATCH, len(order), BATCH))
    mixes = [_mix([bags[i] for i in lot], flat, gram_ends) for lot in lots]
    # Shares are mostly zero: only one batch at a time has room for all of them.
    room = np.zeros(max((len(lot) * len(used) for lot, (used, _, _) in zip(lots, mixes)), default=0), np.float32)
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weight, bias = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full(a.shape, 1e-6, np.float32) for a in (table, weight, bias)]
    target = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    for _ in range(EPOCHS):
        for k in rng.permutation(len(lots)):
            used, cells, shares = mixes[k]
            room[cells] = shares
            mix = room[: len(lots[k]) * len(used)].reshape(len(lots[k]), -1)
            vectors = mix @ table[used]
            logits = vectors @ weight + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - target[lots[k]]) / len(lots[k])
            steps = (mix.T @ (error @ weight.T), vectors.T @ error, error.sum(0))
            room[cells] = 0
            for value, total, step, where in ((table, seen[0], steps[0], used), (weight, seen[1], steps[1], ...), (bias, seen[2], steps[2], ...)):
                total[where] += step**2
                value[where] -= RATE * step / np.sqrt(total[where])
    return Model(table @ (weight[:, 1] - weight[:, 0]), float(bias[1] - bias[0]))


def _mix(bags: list, flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows that a batch uses, and where in a table of texts by rows which share of a mean stands."""
    words = np.concatenate([w for w, _ in bags])
    docs = np.repeat(np.arange(len(bags)), [len(w) for w, _ in bags])
    share = np.concatenate([n / max(n.sum(), 1) for _, n in bags])
    sizes = ends[words + 1] - ends[words]
    first = np.repeat(ends[words] - np.cumsum(sizes) + sizes, sizes)
    used, at = np.unique(flat[first + np.arange(sizes.sum())], return_inverse=True)
    cells = np.repeat(docs, sizes) * len(used) + at
    mix = np.bincount(cells, np.repeat(share / sizes, sizes), len(bags) * len(used))
    filled = np.flatnonzero(mix)
    return used, filled, mix[filled].astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id, whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on labelled documents outside the held-out fifth.

    Takes up to ``per_class`` documents of each class, in the order of a hash of
    their ids, and afterwards moves the bias to the odds that all labelled
    documents have.  Without labels of both classes every text scores zero.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    ids = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id")
    rows = sample.select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    taken = np.bincount(rows["toxic"].astype(int), minlength=2)
    if not taken.all():
        return Model(np.zeros(BUCKETS, np.float32), -np.inf)
    model = fit(rows["text"].tolist(), rows["toxic"].to_numpy())
    all_of = dict(usable.where("toxic IN (0, 1)").groupBy("toxic").count().collect())
    model.bias += float(np.log(all_of[1] / all_of[0]) - np.log(taken[1] / taken[0]))
    return model


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of embedding rows

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shipped.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(score_col, score(text_col))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

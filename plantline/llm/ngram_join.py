"""Link documents that share three quarters of their five-word sequences.

1. Each text becomes a set of hashed sequences.  Documents with equal sets are
   one node from here on, so copies cost nothing more.
2. Nodes meet where they share one of their ``KEYS`` smallest hashes.  The
   smallest hashes of a union are a fair sample of it, so two sets that are
   similar enough miss each other with a chance of 0.25 ** KEYS, below one in
   10 ** 12; sets of up to ``KEYS`` elements never do.  A signature tree finds
   the pairs whose signatures and sizes allow a link, and hands on a spanning forest.
3. The components of these possible links are small and hold every real link
   whole.  Each brings its texts together once, and a second traversal compares
   the sets themselves.

Groups with more members than a task should hold are compared in pairs of
blocks.  Null texts and texts without words have empty sets and link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import signature_tree
from plantline.llm.blocks import in_blocks
from plantline.llm.components import Forest, connected_components
from plantline.llm.saved import saved
from plantline.llm.signature_tree import LEAF, SignatureTree

KEYS = 20
BLOCK = 4096

LINKS = "a long, b long"


def _node(elements: np.ndarray) -> int:
    """A number that stands for a set."""
    return int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [signature_tree.shingles(text) for text in batch.column("text").to_pylist()]
        columns = [
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
            pa.array([signature_tree.signature(s).tobytes() for s in sets], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "keys", "signature"])


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, signature_tree.WIDTH)


def _possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A forest of possible links for each bucket of rows sorted by bucket and size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and _bucket(held[-1], -1) != _bucket(batch, -1):
            # The last bucket may go on in the next batch.
            table = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            last = _starts(table)[-1]
            yield _forests(table.slice(0, last))
            held = [table.slice(last)]
        else:
            held.append(batch)
    if held:
        yield _forests(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _bucket(batch: pa.RecordBatch, row: int) -> tuple:
    return tuple(batch.column(c)[row].as_py() for c in ("key", "low", "high"))


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    columns = np.stack([batch.column(c).to_numpy() for c in ("key", "low", "high")])
    return np.flatnonzero(np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(0)]))


def _forests(batch: pa.RecordBatch) -> pa.RecordBatch:
    node, size, block = (batch.column(c).to_numpy() for c in ("node", "n_shingles", "block"))
    across = batch.column("low").to_numpy() != batch.column("high").to_numpy()
    signatures, starts = _signatures(batch.column("signature")), _starts(batch)
    ends = np.append(starts[1:], len(node))
    end_of = np.repeat(ends, ends - starts)
    small = np.repeat(ends - starts <= LEAF, ends - starts)
    pairs = []
    for step in range(1, LEAF):  # buckets that fit a leaf, all at once
        i = np.flatnonzero(small & (np.arange(len(node)) + step < end_of))
        fits = signature_tree.maybe_similar(signatures[i], signatures[i + step], size[i], size[i + step])
        pairs.append(np.stack([i[fits], i[fits] + step]))
    for start, end in zip(starts, ends):
        if end - start > LEAF:
            tree, own = SignatureTree(signatures[start:end], size[start:end]), block[start:end]
            apart = (lambda i, j, own=own: own[i] != own[j]) if across[start] else None
            found = tree.connect(Forest(end - start), lambda i, j: True, apart)
            pairs.append(np.array(found, np.int64).reshape(-1, 2).T + start)
    a, b = np.concatenate(pairs, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """The links that hold a group of texts together, each verified on the whole sets."""
    sets = [signature_tree.shingles(text) for text in rows["text"]]
    # A repeated id brings texts of other nodes along.
    own = [i for i, (s, node) in enumerate(zip(sets, rows["node"])) if len(s) and _node(s) == node]
    own = sorted(own, key=lambda i: (len(sets[i]), sets[i][:4].tolist()))
    if len(own) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets, nodes, block = [sets[i] for i in own], rows["node"].to_numpy()[own], rows["block"].to_numpy()[own]
    tree = SignatureTree(np.stack([signature_tree.signature(s) for s in sets]), np.array([len(s) for s in sets]))
    across = rows["low"].iat[0] != rows["high"].iat[0]
    found = tree.connect(
        Forest(len(sets)), lambda i, j: signature_tree.similar(sets[i], sets[j]), (lambda i, j: block[i] != block[j]) if across else None
    )
    return pd.DataFrame({"a": nodes[[i for i, _ in found]], "b": nodes[[j for _, j in found]]}, dtype="int64")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``node`` of every document.

    ``component_id`` is the smallest id that links lead to; ``node`` is equal for
    documents with equal sets and null for empty ones.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    fields = "doc_id long, n_shingles long, node long, keys array<long>, signature binary"
    features = saved(texts.mapInArrow(_features, fields), "shingle-sets")

    sets = features.where("node IS NOT NULL")
    first = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min_by("keys", "doc_id").alias("keys"), F.min_by("signature", "doc_id").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    nodes = saved(first, "shingle-nodes")
    postings = nodes.select("node", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.count("node").alias("n")).where("n > 1").select("key")
    members = in_blocks(postings.join(shared, "key"), ["key"], "node", BLOCK)
    members = members.join(nodes.select("node", "n_shingles", "signature"), "node")
    buckets = members.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "n_shingles", "node")
    possible = connected_components(buckets.mapInArrow(_possible_links, LINKS))

    groups = possible.withColumnRenamed("id", "node").join(nodes.select("node", "doc_id"), "node")
    gathered = in_blocks(groups, ["component"], "node", BLOCK).join(texts, "doc_id")
    links = gathered.groupBy("component", "low", "high").applyInPandas(_links, LINKS)
    parts = connected_components(links).withColumnRenamed("id", "node")

    named = parts.join(nodes.select("node", "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "component").select("node", "component_id")
    alone = nodes.select("node", F.col("doc_id").alias("first_id"))
    return (
        features.select("doc_id", "n_shingles", "node")
        .join(alone, "node", "left")
        .join(linked, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"), "node")
    )


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("node")

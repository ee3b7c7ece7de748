"""Clean a corpus and pack it into training sequences.

The stages run in order over all documents that their predecessor kept:

1. toxicity: documents that the toxicity model rejects go.
2. exact copies: of equal texts the one with the smallest id stays.
3. near copies: of each group of documents linked by shared five-word sequences
   the one with the smallest id stays.
4. packing: the rest becomes token ids in sequences of 4096.

Each stage's result is written to the shared working folder and read back, so
a later failure repeats no earlier stage.  All stages but the last return the
columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import content_sort, ngram_join, packing, toxicity
from plantline.llm.saved import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model, trained on the labelled ones among them, does not reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score_texts(rows, model).where("score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return content_sort.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group; one without an id stays."""
    groups = ngram_join.link_documents(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token ids with their place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

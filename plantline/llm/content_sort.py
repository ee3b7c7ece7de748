"""Exact duplicates by sorting content.

Rows are range-partitioned by their normalised text with splitters that Spark
samples, sorted within their partitions, and compared in full with the row
before them; a difference starts a new group.  The range key is bounded (the
first bytes of the text and its digest), so splitters stay small however long
texts are.

A text with more copies than a quarter of an average partition is counted
beforehand with partial aggregation and its rows are cut into slices, so that
no partition has to hold all its copies.  There are at most four such texts per
partition, which bounds the table that is broadcast.

Null texts count as empty.  Texts are equal when they are identical after each
run of ASCII white space is replaced by one space.  Of equal texts the row with
the smallest id stays; rows without an id stay only if no other has one, and of
rows that also share the id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Runs of ASCII white space that are not one space already.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_HEAD_CHARS = 16
_SLICES_PER_PARTITION = 4


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the group of equal texts it belongs to.

    Columns: ``row`` (the input row), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text in UTF-8).
    """
    rows = docs.select(F.struct("*").alias("row"))
    row_id, text = F.col("row")[id_col], normalised(F.col("row")[text_col])
    keyed = rows.withColumn("digest", F.sha2(text.cast("binary"), 256)).withColumn("head", F.substring(text, 1, _HEAD_CHARS))

    common = _common_texts(docs, id_col, text_col)
    slice_of = F.when(F.col("copies").isNotNull(), F.pmod(F.xxhash64(row_id), F.col("slices"))).otherwise(F.lit(0))
    dealt = (
        keyed.join(F.broadcast(common), "digest", "left")
        .withColumn("slice", slice_of)
        .repartitionByRange("head", "digest", "slice")
        .withColumn("content", text)
    )
    sliced = ["head", "digest", "slice"]
    neighbours = Window.partitionBy(*sliced).orderBy("content", row_id.asc_nulls_last())
    begins = F.coalesce((F.lag("content").over(neighbours) != F.col("content")).cast("int"), F.lit(0))
    found = dealt.withColumn("begins", begins).withColumn("run", F.sum("begins").over(neighbours)).drop("content")

    equal = Window.partitionBy(*sliced, "run")
    ordered = equal.orderBy(row_id.asc_nulls_last())
    grouped = found.withColumn("place", F.row_number().over(ordered)).withColumn("first", F.first(row_id).over(ordered))
    keep_id = F.coalesce("least", "first")
    return grouped.select(
        "row",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.count(F.lit(1)).over(equal)).alias("group_size"),
        ((F.col("place") == 1) & row_id.eqNullSafe(keep_id) & F.coalesce(F.col("slice") == F.col("least_slice"), F.lit(True))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _common_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with so many copies that their rows are dealt out in slices."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = docs.count() / (partitions * _SLICES_PER_PARTITION)
    counted = docs.groupBy(F.sha2(normalised(F.col(text_col)).cast("binary"), 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.col(id_col)).alias("least")
    )
    slices = F.ceil(F.col("copies") / F.lit(max(share, 1.0)))
    common = counted.where(F.col("copies") > max(share, 1.0)).withColumn("slices", slices)
    return common.withColumn("least_slice", F.pmod(F.xxhash64("least"), "slices"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    return exact_groups(docs, id_col, text_col).where("kept").select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and fate of every document by its exact text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return exact_groups(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


# The same result in SQL over a view ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY content)
"""

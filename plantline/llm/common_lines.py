"""Drop lines that many documents share, such as menus, footers and licence notices.

The hashes of all lines are range-partitioned and sorted by hash, document and
position, so that equal lines lie together and the first one of each document can
be told by looking at the row before.  Counting these gives the number of
documents of a line.  A range may end within the rows of one hash, so a line that
a third of all documents hold is spread over many partitions; the counts are
added up per partition before they are shuffled.

What comes back for a document is a bitmap with one bit a line, set where the
line stays; the text itself is read once more where the bitmap is applied.

A line's key is the line without ASCII white space at both ends and with A to Z in
lower case.  Null and empty texts are one empty line, and empty keys always stay.
Keys are compared by two independent 64-bit hashes.  Rows with the same id and
the same text count as one document; rows that share only the id are documents of
their own, as are rows without an id.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.saved import saved

LEAST_DOCUMENTS = 10
LEAST_CHARS = 1
_CROWDS_PER_PARTITION = 4
_SPACE = " \t\n\x0b\x0c\r"
_DOCUMENT = ["id", "content"]
_KEY = ["hash", "second_hash"]


def line_key(line: Column) -> Column:
    """What makes two lines count as equal."""
    bare = F.trim(line, F.lit(_SPACE))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row with the two values that name its document."""
    rows = docs.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    return rows.select("row", F.col("row")[id_col].alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))


def _hashed_lines(documents: DataFrame, least_chars: int) -> DataFrame:
    """Position and hashes of every line that may be dropped, and of every 64th.

    The latter see to it that each word of each bitmap has a row.
    """
    lines = documents.select(*_DOCUMENT, F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    keyed = lines.select(*_DOCUMENT, "place", line_key(F.col("line")).alias("key"))
    counts = F.length("key") >= least_chars
    hashes = F.when(counts, F.xxhash64("key")).alias("hash"), F.when(counts, F.xxhash64(F.lit(1), "key")).alias("second_hash")
    return keyed.where(counts | (F.col("place") % 64 == 0)).select(*_DOCUMENT, "place", *hashes)


def keep_bitmaps(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``keep``: 64 lines to a long, lowest bit first, for each ``id`` and ``content``."""
    lines = saved(_hashed_lines(documents, least_chars), "line-hashes")
    together = lines.where("hash IS NOT NULL").repartitionByRange(*_KEY, *_DOCUMENT)
    in_document = Window.partitionBy(*_KEY, *_DOCUMENT).orderBy("place")
    ordered = saved(together.withColumn("begins", F.row_number().over(in_document) == 1), "line-order")

    found = ordered.where("begins").groupBy(*_KEY).agg(F.count(F.lit(1)).alias("documents"))
    common = saved(found.where(F.col("documents") >= least_documents), "common-lines")
    places = _with_keys(ordered, common).select(*_DOCUMENT, "place", F.lit(1).cast("long").alias("common"))
    places = places.union(lines.where("place % 64 = 0").select(*_DOCUMENT, "place", F.lit(0).cast("long")))
    bit = F.call_function("shiftleft", F.col("common"), F.col("place") % 64)
    words = places.groupBy(*_DOCUMENT, F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("dropped"))
    in_order = F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("kept"))))
    return words.groupBy(*_DOCUMENT).agg(in_order["kept"].alias("keep"))


def _with_keys(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The lines whose key is among the common ones.

    Keys held by more documents than a quarter of an average partition's lines are
    sent to all tasks, so their lines need not meet in one; there are at most four
    of them per partition.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = F.col("documents") > lines.count() / (partitions * _CROWDS_PER_PARTITION)
    crowds = F.broadcast(common.where(crowded).select(*_KEY))
    others = lines.join(crowds, _KEY, "left_anti").join(common.where(~crowded), _KEY, "left_semi")
    return lines.join(crowds, _KEY, "left_semi").union(others)


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """Every row as ``row``, with ``n_lines``, ``n_dropped`` and the ``kept`` text.

    Lines whose key has at least ``least_chars`` characters and is found in at
    least ``least_documents`` documents are left out of all of them.
    """
    documents = _documents(docs, id_col, text_col)
    bitmaps = keep_bitmaps(documents, least_documents, least_chars)
    same = documents["id"].eqNullSafe(bitmaps["id"]) & (documents["content"] == bitmaps["content"])
    lines = _lines(F.col("text"))
    stays = F.filter(lines, lambda _, i: F.getbit(F.get("keep", F.shiftright(i, 6)), i % 64) == 1)
    marked = documents.join(bitmaps, same).select("row", F.size(lines).cast("long").alias("n_lines"), stays.alias("stays"))
    return marked.select("row", "n_lines", (F.col("n_lines") - F.size("stays")).alias("n_dropped"), F.array_join("stays", "\n").alias("kept"))


def filtered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines and of dropped ones, and the digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return drop_common_lines(docs).select("row.doc_id", "n_lines", "n_dropped", kept)


# The same result in SQL over a view ``documents``.
FILTERED_DOCUMENTS_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

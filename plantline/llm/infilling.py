"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two unit ends into prefix, middle and suffix, and written with
the middle last, either prefix first (``psm``) or suffix first (``spm``).  Units
are lines, the last of which may lack its line feed.

Cuts are found on words of eight bytes.  A few operations on a whole batch of
texts, seen as 64-bit integers, mark the bytes that end a unit; the marks of each
word are counted; and the running count is searched for the word that holds the
wanted end, whose place in the word follows from its lowest marks.  Characters
are counted in the same way, so no text is decoded.

Where to cut is drawn from a digest of the seed and the id, so it can be repeated
anywhere and in any order.  Rows that share an id share the draw, and each has
its own text cut; a missing id counts as an empty one.  Null and empty texts, and
texts that contain one of the markers, stay as they are (``plain``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.encoding import in_lots

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
UNIT_END = 0x0A
SEED = 7
# Bytes of text that are marked at once, unless a single text is longer.
LOT_BYTES = 8 << 20

ARRANGED = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"

_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)


class Marks:
    """Marked bytes of a text: the highest bit of each is set in ``words``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each position."""
        below = (np.uint64(1) << (np.uint64(8) * (at & 7).astype(np.uint64))) - np.uint64(1)
        return self.before[at >> 3] + np.bitwise_count(self.words[at >> 3] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Positions of the marked bytes with these numbers, counted from 0."""
        word = np.searchsorted(self.before, number, "right") - 1
        left, bits = number - self.before[word], self.words[word]
        for _ in range(7):
            bits = np.where(left > 0, bits & (bits - np.uint64(1)), bits)
            left = left - 1
        return word * 8 + (np.bitwise_count((bits & -bits) - np.uint64(1)) >> 3)


def bytes_equal(words: np.ndarray, byte: int) -> np.ndarray:
    """Marks of the bytes with one value."""
    other = words ^ (_ONES * np.uint64(byte))
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def char_starts(words: np.ndarray) -> np.ndarray:
    """Marks of the bytes that begin a UTF-8 character."""
    return _HIGH & ~(words & ~(words << np.uint64(1)))


def arrange(texts: list[bytes], draws: np.ndarray, share: int, suffix_first: int) -> list[tuple]:
    """Units, form, characters of prefix and middle, and output of each text.

    ``draws`` holds four numbers a text: two for the cuts, one that makes it plain
    unless below ``share`` in a hundred, one for the form.
    """
    data = b"".join(texts)
    words = np.frombuffer(data + bytes(8 + -len(data) % 8), "<u8")
    units, chars = Marks(bytes_equal(words, UNIT_END)), Marks(char_starts(words))
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first, closed_by = units.rank(starts), units.rank(ends)
    open_end = (lengths > 0) & (units.rank(np.maximum(ends - 1, starts)) == closed_by)
    n = closed_by - first + open_end

    def cut(after: np.ndarray) -> np.ndarray:
        """Where the given number of units ends."""
        at = starts.copy()
        inner = (after > 0) & (first + after <= closed_by)
        at[inner] = units.select(first[inner] + after[inner] - 1) + 1
        return np.where((after > 0) & ~inner, ends, at)

    a, b = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
    low, high = cut(np.minimum(a, b)), cut(np.maximum(a, b))
    prefix_chars, middle_chars = chars.rank(low) - chars.rank(starts), chars.rank(high) - chars.rank(low)
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    out = []
    for i, text in enumerate(texts):
        if not text or draws[i, 2] % 100 >= share or p in text or s in text or m in text:
            out.append((n[i], PLAIN, None, None, text))
            continue
        x, y = low[i] - starts[i], high[i] - starts[i]
        if draws[i, 3] % 100 < suffix_first:
            form, parts = SUFFIX_FIRST, (s, text[y:], p, text[:x], m, text[x:y])
        else:
            form, parts = PREFIX_FIRST, (p, text[:x], s, text[y:], m, text[x:y])
        out.append((n[i], form, prefix_chars[i], middle_chars[i], b"".join(parts)))
    return out


def _column(rows: list[tuple]) -> pa.Array:
    n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
    longs = [pa.array(c, pa.int64()) for c in (n, prefix, middle)]
    columns = [longs[0], pa.array(form, pa.string()), *longs[1:], pa.array(output, pa.binary()).view(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    out_col: str = "arranged",
    seed: int = SEED,
    share: int = 100,
    suffix_first: int = 50,
) -> DataFrame:
    """Add the rearranged text of every row as a struct ``out_col``.

    ``share`` in a hundred texts are rearranged, and ``suffix_first`` in a hundred
    of these begin with the suffix.  Other columns stay; one already called
    ``out_col`` is replaced.
    """

    @F.arrow_udf(ARRANGED)
    def arranged(texts: pa.Array, digests: pa.Array) -> pa.Array:
        bodies = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        draws = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), ">u4").reshape(-1, 8).astype(np.int64)
        chunks, start = [], 0
        for lot in in_lots(bodies, [len(t) for t in bodies], LOT_BYTES):
            chunks.append(_column(arrange(lot, draws[start : start + len(lot)], share, suffix_first)))
            start += len(lot)
        return pa.concat_arrays(chunks) if chunks else _column([])

    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    return docs.withColumn(out_col, arranged(F.col(text_col), F.sha2(drawn_by.cast("binary"), 256)))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\\z", "$2$3$1")
    return F.when(form == PREFIX_FIRST, psm).when(form == SUFFIX_FIRST, spm).otherwise(output)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document, rearranged by lines and restored."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = fill_in_middle(docs).select("doc_id", "arranged.*")
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )

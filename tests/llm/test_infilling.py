"""Texts rearranged for filling in the middle, against a plain version on characters."""

import hashlib
import random
import re

import numpy as np

from plantline.llm import infilling


def _plain_version(doc_id, text, share=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or h3 % 100 >= share or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(4)
    pieces = ["\n", "\n\n", "a", "word ", "é", "漢字", "🙂", "\r\n", "<", "P>", "<S", " $1 \\", "\x00", " "]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(400)]
    return [None, "", "\n", "no end", "has <M> inside", "x" * 300_000 + "\n" + "y" * 7, "\n" * 5000, *texts]


def test_outputs_match_plain_version_and_restore(spark):
    rows = list(enumerate(_texts())) + [(3, "repeated id\nwith another text\n"), (None, "no id\nat all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS arranged")
    for share, suffix_first in ((100, 50), (60, 0)):
        found = infilling.fill_in_middle(docs, share=share, suffix_first=suffix_first)
        assert found.columns == docs.columns
        back = infilling.restored(found["arranged.output"], found["arranged.form"]).alias("back")
        got = found.select("doc_id", "text", "arranged.*", back).collect()
        assert len(got) == len(rows)
        for r in got:
            assert tuple(r[2:7]) == _plain_version(r.doc_id, r.text, share, suffix_first)
            assert r.back == (r.text or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_count_and_find_bytes():
    data = np.random.default_rng(2).integers(0, 256, 8000).astype(np.uint8)
    for byte in (0, 10, 127, 128, 255):
        marks = infilling.Marks(infilling.bytes_equal(data.view("<u8"), byte))
        at = np.flatnonzero(data == byte)
        assert marks.select(np.arange(len(at))).tolist() == at.tolist()
        assert marks.rank(np.arange(7999)).tolist() == [int((data[:i] == byte).sum()) for i in range(7999)]

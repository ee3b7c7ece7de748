"""Lines shared by many documents, against SQL and a plain version."""

import random
from collections import defaultdict

import duckdb

from plantline.llm import common_lines

SPACE = " \t\n\x0b\x0c\r"


def test_filtered_documents_match_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{odd_dir}/documents.parquet'")
    want = con.sql(common_lines.FILTERED_DOCUMENTS_SQL).fetchall()
    got = sorted(map(tuple, common_lines.filtered_documents(spark, odd_dir).collect()))
    assert got == sorted(want)
    assert sum(r[2] for r in got) > 0


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _plain_version(rows, least_documents, least_chars):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add((doc_id, text or ""))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < least_chars or len(holders[_key(x)]) < least_documents]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_odd_rows_match_plain_version(spark):
    rng = random.Random(9)
    pool = ["", " ", "\r", "Menu", " menu\t", "MENÜ", "menü", "menÜ", "É", "é", "a", " a", "footer"] + [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 200)))) for i in range(60)]
    rows += [(1000, None), (1001, ""), (1002, "\n"), (5, "footer\nline 3"), (None, "footer"), (None, "Menu\nno id"), rows[7], rows[7]]
    rows.append((1003, "\n".join(["only here"] * 20 + ["x"] * 5000 + ["menu"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept", "2 AS hash", "3 AS id")
    for least_documents, least_chars in ((10, 1), (3, 5)):
        got = common_lines.drop_common_lines(docs, least_documents=least_documents, least_chars=least_chars)
        got = got.select("row.*", "n_lines", "n_dropped", got["kept"].alias("left_over")).drop("text", "kept", "hash", "id")
        assert sorted(map(tuple, got.collect()), key=repr) == _plain_version(rows, least_documents, least_chars)
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0

"""Duplicates, links, filters and scores against plain versions on small made-up rows."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from plantline.llm import byte_lm, content_sort, context_tree, ngram_join, path_templates, preferences, signature_tree, toxicity, vector_links
from plantline.llm.components import connected_components


def _documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_exact_duplicates_match_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{odd_dir}/documents.parquet'")
    want = con.sql(content_sort.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, content_sort.exact_duplicates(spark, odd_dir).collect())) == sorted(want)


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(3, "a  b"), (1, "a\tb"), (1, "a b"), (None, "a b"), (5, None), (4, ""), (None, "c"), (7, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept", "2 AS row")
    kept = content_sort.deduplicate(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 4, None, 7])
    assert content_sort.deduplicate(docs.limit(0)).count() == 0


def _plain_components(texts):
    """Union of all pairs that share three quarters of their five-word runs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_documents_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: "one two", 3: "One  two", 4: "one two three four five", 5: " \n"}
    for group in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(12):
            changed = [w if rng.random() > 0.02 else "new" for w in words]
            texts[len(texts)] = " ".join(changed[: len(words) - rng.randrange(3)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(docs).collect()}
    assert found == _plain_components(texts)
    assert ngram_join.link_documents(docs.limit(0)).count() == 0


def test_shingles_of_long_texts():
    words = [str(i % 70_001) for i in range(100_000)]
    runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    assert len(signature_tree.shingles(" ".join(words))) == len(runs)


def test_signatures_tell_long_texts_apart():
    """Bitmaps of thousands of sequences are nearly full; a changed copy still passes, another text does not."""
    rng = np.random.default_rng(5)
    first, other = (rng.integers(0, 1 << 64, 6000, np.uint64) for _ in range(2))
    copy = np.concatenate([first[:5200], other[:700]])  # 5,200 of 6,700 are shared
    rows = [signature_tree.signature(elements)[None] for elements in (first, copy, other)]
    sizes = [np.array([len(elements)]) for elements in (first, copy, other)]
    assert signature_tree.similar(np.sort(first), np.sort(copy))
    assert signature_tree.maybe_similar(rows[0], rows[1], sizes[0], sizes[1]).all()
    assert not signature_tree.maybe_similar(rows[0], rows[2], sizes[0], sizes[2]).any()


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.12, base[:5], base[:5] * 3])
    rows = [(i, v.tolist(), int(i % 2 if i < 40 else (i - 40) % 20 % 2)) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, rows[0][1], None)]
    found = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:70]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:70]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [found[i]["n_links"] for i in range(70)] == (near.sum(1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i >= 100)


def test_toxicity_catches_unseen_spellings():
    rng = random.Random(2)
    words = ["river", "stone", "walking", "evening", "letter", "garden", "window", "morning"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(200)]
    toxic = np.arange(200) % 2
    texts = [t + " zuckrat" + rng.choice(["te", "ten", "ty"]) if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.fit(texts, toxic)
    assert model.score(texts[0] + " zuckrattig") > 0.5 > model.score(texts[2])
    assert 0 <= model.score(None) == model.score("") <= 1


def test_toxic_passage_in_a_long_clean_text():
    # Made-up texts; the toxic ones have a few invented words.
    rng = random.Random(4)
    words = ["river", "stone", "walking", "evening", "letter", "garden", "window", "morning"]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(200)]
    toxic = np.arange(200) % 2
    model = toxicity.fit([t + " zuckratte blorvik" * 3 if bad else t for t, bad in zip(texts, toxic)], toxic)
    clean = " ".join(rng.choices(words, k=3000))
    assert model.score(f"{clean} {'zuckratte blorvik ' * 3} {clean}") > 0.5 > model.score(clean)


def test_context_tree_is_a_distribution():
    text = b"the cat sat on the mat\n" * 50
    keys, counts = context_tree.count(context_tree.grams([text])[0])
    tree = context_tree.weigh(*context_tree.nodes(keys, counts))
    for start in (b"", b"the c", b"zq"):
        scores = tree.log10([start + bytes([b]) for b in range(256)])
        before = tree.log10([start])[0]
        assert np.isclose((10 ** (scores - before)).sum(), 1, atol=1e-3)
    assert tree.log10([b"the cat\n"])[0] > tree.log10([b"tac eht\n"])[0] + 3


def test_nothing_is_impossible_in_a_large_corpus():
    """A comma that a billion texts go on after, and one text ends with."""
    keys, counts = context_tree.count(context_tree.grams([b"a, b\n"])[0])
    counts = counts * 10**9
    crown = context_tree.join_branches(*context_tree.branch_roots(keys, counts))
    for tree in (context_tree.grow(keys, counts, crown), context_tree.weigh(*context_tree.nodes(keys, counts))):
        usual, unseen = tree.log10([b"a, b\n", b"a,\n"])
        assert -0.01 < usual <= 0 and -100 < unseen < -5


def test_rare_contexts_stay_in_the_tree(spark, monkeypatch):
    monkeypatch.setattr(byte_lm, "LOT_CHARS", 1 << 20)
    texts = ["the cat sat on the mat " * 8000] * 24 + ["quixotic zebras vex\0\0\0\0\0\0\0 jumpy wolves"] * 2 + ["", None, "quixotic unseen wolves é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learned = docs.where("doc_id < 26").select("text")
    found = {r["doc_id"]: r["score"] for r in byte_lm.score_texts(docs, byte_lm.train_tree(learned), byte_lm.count_words(learned)).collect()}
    plain = [b" ".join(byte_lm.words_of(t)) + byte_lm.END for t in texts]
    whole = context_tree.weigh(*context_tree.nodes(*context_tree.count(context_tree.grams(plain[:26])[0])))
    assert np.allclose([found[i] for i in range(len(texts))], whole.log10(plain), rtol=1e-3)


def test_word_baseline_matches_plain_counts(spark):
    rows = [(i, t) for i, t in enumerate([None, "", "a b A", "b  c\n", "unseen"] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = docs.where(~byte_lm.held_out(docs.doc_id)).select("text")
    found = byte_lm.score_texts(docs, byte_lm.train_tree(texts), byte_lm.count_words(texts)).collect()
    tokens = {r["doc_id"]: [*(dict(rows)[r["doc_id"]] or "").lower().split(), "\n"] for r in found}
    counts = Counter(w for r in found if not r["held_out"] for w in tokens[r["doc_id"]])
    total = counts.total()
    assert len(found) == len(rows)
    for r in found:
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r["doc_id"]])
        assert np.isclose(r["base_score"], want) and r["train_tokens"] == total and r["score"] < 0


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://A.Example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("x://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("x://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
        ("x://b.org", "b.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = path_templates.judge_pages(pages).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_templates_follow_the_labels(spark):
    # Made-up pages: one branch of a host is blocked by rule, and so are its pages on a host without rules.
    urls = [f"x://{h}/{s}/{i}" for h in ("a.com", "b.com", "c.net") for s in ("de", "fr") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = path_templates.judge_pages(pages).where("host = 'a.com'").collect()
    assert {(r["template"], r["verdict"]) for r in rows} == {("/de/*", "block"), ("/fr/*", "allow")}


def test_preferences_share_their_prompt(spark):
    same = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "and?")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in same] + [(1, "chosen", 3, "assistant", "good"), (1, "rejected", 3, "assistant", None)]
    rows += [(2, "chosen", 0, "user", "alone"), (None, "chosen", None, None, None), rows[0]]
    found = {r["pair_id"]: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert found[1]["prompt"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nand?<|end|>\n"
    assert [tuple(s) for s in found[1]["chosen"]] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(s) for s in found[1]["rejected"]] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert found[2]["prompt"] == "" and found[2]["rejected"] == [] and len(found) == 3


def test_pipeline_keeps_clean_documents(spark, mid_dir):
    import corpus_pipeline

    docs = _documents(spark, mid_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, mid_dir)
        assert kept.columns == docs.columns
        assert kept.count() > 0.8 * docs.count()

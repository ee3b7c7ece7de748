"""Empty tables give empty results; preferences and toxicity against plain versions."""

import os
import random
from itertools import groupby

import pytest

from plantline.llm import byte_codec, byte_lm, packing, path_templates, preferences, toxicity, vector_links

FOLDER = os.environ["TOKENIZER_DIR"]
TURNS = "pair_id long, side string, turn long, role string, text string"


def _score_all(docs):
    texts = docs.select("text")
    return byte_lm.score_texts(docs, byte_lm.train_tree(texts), byte_lm.count_words(texts))


@pytest.mark.parametrize(
    "schema, job",
    [
        (TURNS, preferences.format_preferences),
        ("vec_id long, embedding array<float>, label int", vector_links.link_vectors),
        ("doc_id long, text string", _score_all),
        ("page_id long, url string", path_templates.judge_pages),
        ("doc_id long, text string", lambda docs: packing.pack_documents(docs, f"{FOLDER}/word_bpe_49k.json")),
        ("doc_id long, text string", lambda docs: byte_codec.encode_texts(docs, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")),
    ],
    ids=["preferences", "vectors", "text scores", "pages", "packing", "byte codec"],
)
def test_nothing_gives_nothing(spark, schema, job):
    assert job(spark.createDataFrame([], schema)).collect() == []


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_texts(docs, model).collect()] == pytest.approx([0, 0])
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_toxicity_finds_held_out_documents(spark):
    """Made-up texts: toxic ones hold spellings of an invented word, some only outside the training rows."""
    rng = random.Random(6)
    words = ["river", "stone", "walking", "evening", "letter", "garden", "window", "morning"]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text.insert(rng.randrange(40), "blorvik" + rng.choice("abcdefgh"))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_texts(docs.drop("toxic"), toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    found = scored.where(toxicity.held_out(scored.doc_id)).collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found)
    assert len(found) > 50 and right >= 0.95 * len(found)


def _plain_pair(chosen, rejected):
    """Prompt and completions of two lists of (role, text)."""
    same = 0
    while same < min(len(chosen), len(rejected)) and chosen[same] == rejected[same]:
        same += 1
    prompt = "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in chosen[:same])
    return prompt, *([part for role, text in side[same:] for part in ((f"<|{role}|>\n", False), (f"{text}<|end|>\n", role == "assistant"))] for side in (chosen, rejected))


def test_preferences_match_a_plain_walk(spark):
    """Made-up chats of few different turns, so that many pairs share a beginning and some are equal."""
    rng = random.Random(8)
    rows, want = [], {}
    for pair in range(60):
        start = [(("user", "assistant")[k % 2], rng.choice(["yes", "no"])) for k in range(rng.randrange(1, 7))]
        sides = []
        for side in ("chosen", "rejected"):
            turns = start[: rng.randrange(1, len(start) + 1)] + [("assistant", rng.choice(["good", "bad"]))] * rng.randrange(2)
            rows += [(pair, side, k, *turn) for k, turn in enumerate(turns)]
            sides.append(turns)
        want[pair] = _plain_pair(*sides)
    rng.shuffle(rows)
    found = sorted(preferences.format_preferences(spark.createDataFrame(rows, TURNS)).collect(), key=lambda r: r["pair_id"])
    got = {pair: next(parts) for pair, parts in groupby(found, key=lambda r: r["pair_id"])}
    assert {p: (r["prompt"], [tuple(s) for s in r["chosen"]], [tuple(s) for s in r["rejected"]]) for p, r in got.items()} == want

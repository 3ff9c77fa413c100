"""Language identification, vector codes and ranked search against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from graphloom.llm import language_id, ranked_search
from graphloom.llm.language_id import (
    WINDOW,
    count_phrases,
    identify_held_out,
    identify_languages,
    learn_languages,
    letters,
    transition_table,
)
from graphloom.llm.ranked_search import rank_documents
from graphloom.llm.vector_codes import compress_vectors, encode_vectors, learn_codebooks, usable_vectors
from graphloom.llm.words import CHUNK_BYTES, text_runs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ba do fi gu la".split(), "bb": "ñe ço stra wu ba".split(), "cc": "жи ло ми ру да".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, lang := rng.choice(["aa", "aa", "aa", "bb", "cc"]), rng.randrange(3, 60)), lang, "s", 1)
            for i in range(300)]
    return spark.createDataFrame([*rows, rows[7], (900, None, "aa", None, None), (901, "", "bb", "", 0),
                                  (902, "12 + ½ = 12.5", "cc", "s", 1), (None, "ba do fi", None, "s", 1)], DOCS)


def longest_match_phrases(sample: bytes, text: bytes) -> int:
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrases_are_longest_matches():
    rng = random.Random(3)
    sample = bytes(rng.choices(b"abcd ", k=400))
    texts = [bytes(rng.choices(b"abcdx ", k=rng.randrange(WINDOW + 1))) for _ in range(50)]
    table, columns = transition_table(sample)
    windows = np.frombuffer(b"".join(t.ljust(WINDOW, b"\xff") for t in texts), dtype=np.uint8).reshape(-1, WINDOW)
    assert count_phrases(table, columns, windows).tolist() == [longest_match_phrases(sample, t) for t in texts]


def test_languages_of_held_out_documents(spark, docs):
    assert letters("It's 5 ÉTÉ_x!") == "it s été x".encode() and letters("½ 12") == b""
    rows = identify_held_out(docs.selectExpr("*", "1 as score", "'x' as lang_pred", "'y' as held_out")).collect()
    assert len(rows) == docs.count() and {r["lang_pred"] for r in rows} == {"aa", "bb", "cc", "und"}
    known = {r["doc_id"]: r["lang"] for r in docs.collect() if r["doc_id"] is not None and r["doc_id"] < 900}
    right = [known[r["doc_id"]] == r["lang_pred"] for r in rows if r["held_out"] and r["doc_id"] in known]
    assert len(right) > 30 and sum(right) >= 0.95 * len(right) and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["lang_pred"], r["score"]) == ("und", 0) for r in rows if r["doc_id"] in (900, 901, 902))
    assert identify_held_out(docs.limit(0)).isEmpty()
    assert {r["lang_pred"] for r in identify_languages(docs, []).collect()} == {"und"}


def test_a_long_text_counts_to_its_end(spark, docs):
    languages = learn_languages(docs)
    assert [lang.lang for lang in languages] == ["aa", "bb", "cc"]
    rng = random.Random(4)
    text = prose(rng, "aa", 3000) + " " + prose(rng, "cc", 9000)
    rows = identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), languages).collect()
    assert rows[0]["lang_pred"] == "cc"


def lloyd(vectors: list[tuple[int, list[float]]], entries: int, rounds: int):
    """Plain product quantisation of distinct ids: (code, error) by id, and the digest of the codebooks."""
    parts = {i: np.floor(np.array(v) * 1024).astype(int).reshape(4, -1) for i, v in sorted(vectors)}
    books = np.stack([parts[i] for i in list(parts)[:entries]], axis=1)

    def nearest(part, book):
        apart = ((book - part) ** 2).sum(axis=1)
        return int(apart.argmin()), int(apart.min())

    for _ in range(rounds):
        owner = {(i, p): nearest(parts[i][p], books[p])[0] for i in parts for p in range(4)}
        for p in range(4):
            for e in range(books.shape[1]):
                held = [parts[i][p] for i in parts if owner[i, p] == e]
                if held:
                    books[p, e] = sum(held) // len(held)
    coded = {i: [nearest(parts[i][p], books[p]) for p in range(4)] for i in parts}
    return ({i: ("".join(f"{e:02x}" for e, _ in c), sum(d for _, d in c)) for i, c in coded.items()},
            hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest())


def test_vector_codes_equal_plain_lloyd(spark):
    rng = np.random.default_rng(8)
    good = [(int(i), rng.normal(size=8).round(1).tolist()) for i in rng.permutation(400)]
    good += [(1000 + i, good[0][1]) for i in range(150)]
    bad = [(2000, None), (2001, [1.0] * 7 + [None]), (2002, [math.nan] * 8), (2003, [math.inf] * 8)]
    rows = spark.createDataFrame([(i, v, None if i % 3 == 0 else i % 3, "x") for i, v in good + bad],
                                 "vec_id long, embedding array<float>, label int, code string")
    found = compress_vectors(rows).collect()
    good = [(i, np.array(v, dtype=np.float32).astype(float).tolist()) for i, v in good]
    expected, digest = lloyd(good, 256, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected and len(found) == len(good)
    assert {r["codebooks_sha256"] for r in found} == {digest}
    for r in found:
        assert r["label_error"] == sum(expected[i][1] for i, _ in good if i % 3 == r["vec_id"] % 3)


def test_vectors_of_odd_shapes(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert compress_vectors(spark.createDataFrame([], schema)).isEmpty()
    odd = spark.createDataFrame([(1, [], 1), (1, [], 1), (None, [0.5, 1e30], None), (3, [0.5, 1.0, -2.0], 1)], schema)
    rows = compress_vectors(odd).collect()
    assert len(rows) == 4 and all(r["error"] == 0 and len(r["code"]) == 8 for r in rows)
    books = learn_codebooks(usable_vectors(odd), positions=2, entries=1, rounds=1)
    assert books.shape == (2, 1, 2) and encode_vectors(odd, books).count() == 4
    assert compress_vectors(odd.where("size(embedding) = 0")).count() == 2


LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranking(docs, queries, k):
    """Score every document for every query."""
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, words = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in queries:
        scores = []
        for i, c in counted:
            norm = 100 - 50 + 50 * sum(c.values()) * n // words
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 20 * norm)) for w in set(terms(text)) & set(c)), i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return found


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(21)
    word = [f"w{i}" for i in range(60)] + ["Été", "ß9", "The"]
    texts = [" ".join(word[min(int(rng.paretovariate(0.6)), 62)] + rng.choice(["", ",", "-x"])
                      for _ in range(rng.randrange(1, 90))) for _ in range(700)]
    texts += [texts[5]] * 200 + [None, "", "...", "THE the tHe"]
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(word, k=8))) for i in range(20)] + [(50, None), (51, "unheard-of"), (52, "the")]
    monkeypatch.setattr(ranked_search, "BLOCK", 8)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank")
    asked = spark.createDataFrame(queries, "item_id int, text string").selectExpr("*", "3 as doc_id")
    found = rank_documents(table, asked, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, queries, 10))
    assert rank_documents(table.limit(0), asked).isEmpty() and rank_documents(table, asked.limit(0)).isEmpty()


def test_blocks_that_cannot_matter_stay_packed():
    docs = np.arange(4000)
    keys = np.concatenate([docs[::2] * 2, docs[:100] * 2 + 1])
    weights = np.array([math.floor(1000 * math.log(8002 / (2 * df + 1))) for df in (2000, 100)])
    row = ranked_search._pack_shard(docs, np.full(4000, 40), keys, np.ones(len(keys), dtype=np.int64), 2)
    shard = ranked_search._Shard(type("Row", (), row), ranked_search.Statistics(4000, 160000, weights))
    scores, ids = shard.best(np.array([0, 1]), 5, 0)
    assert len(shard.blocks) == 17 and len(shard.unpacked) == 2
    assert set(ids[scores == scores.max()]) == set(range(0, 100, 2))


def test_missing_ids_and_shared_ids_in_search(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (9, "c")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a"), ("q", "b"), (None, "c")], "item_id string, text string")
    rows = {(r["item_id"], r["rank"]): r["doc_id"] for r in rank_documents(docs, asked).collect()}
    assert rows == {("q", 1): 4, ("q", 2): 4, ("q", 3): None, (None, 1): 9}


def test_long_texts_are_cut_at_spaces():
    text = "word " * (CHUNK_BYTES // 2)
    runs = list(text_runs(["a", text, None, "b"], ranked_search._WORD_BYTES))
    assert len(runs) > 2 and all(sum(map(len, run)) < CHUNK_BYTES + 10 for _, run in runs)
    assert b"".join(p for o, run in runs for i, p in zip(o, run, strict=True) if i == 1).decode() == text
    assert language_id.letters(None) == b""

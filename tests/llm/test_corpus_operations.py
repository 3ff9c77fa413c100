"""Language model, fingerprints, mixing, quality, shards, licences and archives on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import textwrap
from importlib.resources import files
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm.fingerprint import compare_with_edits
from graphloom.llm.language_model import START, score_texts, token_log10, train_ngram_model
from graphloom.llm.licence_scan import bundled_licences, scan_licences
from graphloom.llm.mixing import mix_sources, repeat_to_mixture
from graphloom.llm.quality import drop_low_quality, score_quality
from graphloom.llm.sharding import assign_shards, partition_contiguously, smallest_capacity
from graphloom.llm.warc import read_records, write_archives
from graphloom.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(1)) % 50}" for _ in range(rng.randrange(1, 80))), "en",
             rng.choice(["a", "a", "a", "b", "c", None]), i) for i in range(200)]
    return spark.createDataFrame([*rows, (500, None, None, None, None), (501, "", "", "", 0), rows[0]], DOCS)


def test_model_is_a_distribution_and_beats_word_frequencies(spark, docs):
    model = train_ngram_model(docs)
    from graphloom.llm.language_model import END
    from graphloom.llm.words import hash_words
    known = np.append(hash_words([b" ".join(b"w%d" % i for i in range(50))]).codes, END)
    known = np.array([k for k in known if token_log10(model, np.array([k]), np.array([START]))[1][0] > 0])
    assert len(known) == model.vocabulary
    unknown = hash_words([b"never-seen"]).codes
    total = sum(10 ** token_log10(model, np.array([k]), np.array([START]))[0][0] for k in np.append(known, unknown))
    assert total == pytest.approx(1.0)
    rows = score_texts(docs, model).collect()
    assert len(rows) == docs.count() and all(r["n_tokens"] == r["n_known"] for r in rows)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert score_texts(docs.limit(0), train_ngram_model(docs.limit(0))).isEmpty()


def test_word_statistics_take_little_room_in_the_jvm(spark):
    """Their rows hold five small counts a word; at full width they took 48 bytes a word and pair part."""
    words = spark.range(20000).select(F.concat(F.lit("w"), F.col("id")).alias("text"))
    model = train_ngram_model(words)
    assert (model.vocabulary, model.distinct_pairs) == (20001, 40000)
    folder = model.pairs[0].rpartition("/")[0]
    stored = spark.read.parquet(f"{folder}/word-statistics").agg(
        F.sum(F.length("ids") + F.length("sums")).alias("bytes")).first()
    assert stored["bytes"] < 8 * model.distinct_pairs


def test_fingerprints_and_edits(spark, docs):
    rows = {r["doc_id"]: r for r in compare_with_edits(docs.dropDuplicates(["doc_id"])).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted(texts)
    for at, i in enumerate(order):
        own, after = texts[i], texts[order[(at + 1) % len(order)]]
        edited = own[:len(own) - len(own) // 2] + after[:len(own) // 2]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(own) and 0 <= rows[i]["near_next"] <= 1
    assert rows[500]["fingerprint"] == rows[501]["fingerprint"] and rows[500]["near_next"] == 1
    assert compare_with_edits(docs.limit(0)).isEmpty()


def test_mix_meets_targets(spark, docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    sums = {}
    for r in rows:
        sums.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    total = sum(r["size"] for r in rows)
    assert sum(t for _, t in sums) == pytest.approx(1.5 * total)
    for (size, target), taken in sums.items():
        assert target <= 2 * size and abs(sum(taken) - target) <= 80
    assert repeat_to_mixture(docs).count() == sum(r["copies"] for r in rows)
    assert mix_sources(docs.limit(0)).isEmpty()
    clashing = docs.selectExpr("*", "-1 as size", "'x' as copies", "'y' as target", "'z' as row", "0 as tilt")
    mixed = repeat_to_mixture(clashing)
    assert mixed.columns == clashing.columns and mixed.where("size = -1 and copies = 'x'").count() == mixed.count()
    assert mixed.count() == sum(r["copies"] for r in rows)


def test_smallest_capacity_matches_every_possible_cut():
    rng = random.Random(6)
    for _ in range(200):
        sizes, shards = [rng.randrange(1, 20) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        cuts = [(0, *c, len(sizes)) for c in combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1)]
        best = min(max(sum(sizes[a:b]) for a, b in zip(c, c[1:], strict=False)) for c in cuts)
        assert smallest_capacity(sizes, shards) == best
        chosen = [0, *partition_contiguously(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(chosen, chosen[1:], strict=False)) == best


def test_shards_are_balanced_and_numbered(spark, docs):
    copies = docs.union(spark.createDataFrame([(1000 + i, "same " * 50, None, None, None) for i in range(100)], DOCS))
    rows = assign_shards(copies, 5).collect()
    slots, sizes = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(5))
    assert len({r["shard"] for r in rows if r["doc_id"] >= 1000}) == 1
    assert sorted(sizes.values())[3] - min(sizes.values()) < 700
    assert assign_shards(docs.limit(0), 5).isEmpty()


def test_quality_is_learnt_from_both_views(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeiourst") for _ in range(5))
    rows = [(i, " ".join(word() + ("***" if i % 4 == 0 else "") for _ in range(40)), "en", f"s{i % 3}", 1) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(3, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["keep"] for r in score_quality(docs, labels).collect()}
    assert len(found) == 401 and sum(found[i] == (i % 4 > 0) for i in range(200, 400)) >= 196
    assert drop_low_quality(docs, labels.limit(0)).count() == 401
    assert score_quality(docs.limit(0), labels).isEmpty()


def test_licences_match_whatever_their_case_and_holder(spark):
    known = bundled_licences(spark)
    text = known.where("license_id = 'MIT' and length(text) > 200").first()["text"]
    other = text.replace("<year> <copyright holders>", "2021 Someone").replace("sublicense", "sub-licence").upper()
    docs = spark.createDataFrame([(1, other), (2, text + " And more."), (3, "Some words.\nReleased under the MIT license\n"),
                                  (4, None), (4, "")], "doc_id long, text string")
    found = {(r["doc_id"], r["line_no"]): r["license_id"] for r in scan_licences(docs, known).collect()}
    assert found == {(1, 0): "MIT", (2, 0): None, (3, 0): None, (3, 2): "MIT", (4, 0): None}


def test_bsd_licences_and_reserved_rights_are_known(spark):
    known = bundled_licences(spark)
    rows = []
    for i, name in enumerate(("BSD-2-Clause", "BSD-3-Clause")):
        text = files("graphloom.llm").joinpath(f"licences/{name}.txt").read_text("utf-8")
        terms = text[text.index("Redistribution"):]
        rows += [(3 * i, text), (3 * i + 1, terms), (3 * i + 2, f"(c) 2020 Someone\nAll rights reserved.\n\n{terms}")]
    docs = spark.createDataFrame([*rows, (9, "Some words.\nAll rights reserved.")], "doc_id long, text string")
    found = {(r["doc_id"], r["line_no"]): r["license_id"] for r in scan_licences(docs, known).collect()}
    assert found == {(i, 0): "BSD-2-Clause" if i < 3 else "BSD-3-Clause" for i in range(6)} | {
        (2, 2): "All-Rights-Reserved", (5, 2): "All-Rights-Reserved", (9, 0): None, (9, 2): "All-Rights-Reserved"}


def test_archives_round_trip(spark):
    page = "<p>ü</p>" * 20
    pages = spark.createDataFrame([(3, "http://a/", page), (1, "http://b/\r\nx", page), (2, None, "short"), (4, "u", "short"),
                                   (5, "u", None), (None, "u", page)], "page_id long, url string, html string")
    index = write_archives(pages, new_run_dir(spark, "test-archives"))
    rows = {r["page_id"]: r for r in read_records(index).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None), 4: ("response", None),
        5: ("response", None)}
    assert bytes(rows[1]["payload"]).decode() == page and rows[3]["payload_bytes"] == len(page.encode())
    assert rows[5]["payload_digest"] == hashlib.sha256(b"").hexdigest() and math.isclose(rows[2]["payload_bytes"], 5)
    some = read_records(index.where("url = 'u'")).collect()
    assert {r["page_id"] for r in some} == {4, 5, None}
    assert read_records(write_archives(pages.limit(0), new_run_dir(spark, "test-archives"))).isEmpty()


def _wrapped(text: str, width: int) -> str:
    paragraphs = re.split(r"\n\s*\n", text)
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in paragraphs)


def test_licences_are_known_however_lines_are_wrapped(spark):
    known = bundled_licences(spark)
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8")
             for f in files("graphloom.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")}
    rows = [(i, _wrapped(t, width)) for i, t in enumerate(texts.values()) for width in (60, 80, 100, 10 ** 6)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).where("line_no = 0").collect()
    names = list(texts)
    assert {(names[r["doc_id"]], r["license_id"]) for r in found} == {(n, n) for n in names}
    clause = "(c) You must retain"
    assert clause in texts["Apache-2.0"]
    changed = [(1, texts["Apache-2.0"].replace(clause, "(c) You need not retain")),
               (2, texts["MIT"].replace("<year> <copyright holders>", "2020 Ada").replace("[year] [fullname]", "2020 Ada"))]
    found = {r["doc_id"]: r["license_id"] for r in scan_licences(
        spark.createDataFrame(changed, "doc_id long, text string"), known).where("line_no = 0").collect()}
    assert found == {1: None, 2: "MIT"}
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string"), known).isEmpty()

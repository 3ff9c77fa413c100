"""Near-duplicates, repeated lines and benchmark passages against brute force on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import xxhash

from graphloom.llm.decontamination import drop_contaminated, find_contamination, find_items, index_benchmark
from graphloom.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from graphloom.llm.simhash import drop_near_duplicates, linked_pairs, near_duplicate_groups, simhash
from graphloom.operators import components
from graphloom.operators.components import connected_components
from graphloom.session import materialize

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_simhash_follows_its_definition():
    text = "One two\tTHREE four Ünd"
    shingles = ["one two three", "two three four", "three four Ünd"]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert simhash(text) == sum(1 << b for b in range(64) if sum(v >> b & 1 for v in values) * 2 > 3)
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_links_are_all_pairs_within_two_bits(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    codes = sorted({b ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}) for b in base for _ in range(8)})
    signed = [int(np.uint64(c).view(np.int64)) for c in codes]
    found = [frozenset(r) for r in linked_pairs(
        spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")).collect()]
    expected = {frozenset((i, j)) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2}
    assert len(found) == len(set(found)) and set(found) == expected


def test_index_keys_of_fingerprints_are_not_broadcast(spark, tmp_path, capsys):
    """Every fingerprint makes 64 keys, so a table that is small as a file is not small in the join."""
    spark.range(100).selectExpr("id", "id * 3 AS fingerprint").write.parquet(str(tmp_path / "codes"))
    linked_pairs(spark.read.parquet(str(tmp_path / "codes"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_long_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (5, 5), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_links_left_shrink_from_turn_to_turn(spark, monkeypatch):
    sizes = []

    def counted(df, kind):
        stored = materialize(df, kind)
        if kind == "links":
            sizes.append(stored.count())
        return stored

    monkeypatch.setattr(components, "materialize", counted)
    chain = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    assert components.connected_components(chain).where("root = 0").count() == 500
    assert sizes[0] == 500 and sum(sizes) < 4 * 500


def test_component_of_two_nodes_that_share_a_larger_one(spark):
    found = connected_components(spark.createDataFrame([(1, 3), (2, 3)], "a long, b long"))
    assert sorted(map(tuple, found.select("node", "root").collect())) == [(2, 1), (3, 1)]


def test_components_match_brute_force_on_random_links(spark):
    rng = random.Random(1)
    for _ in range(3):
        links = [tuple(rng.sample(range(12), 2)) for _ in range(rng.randrange(4, 12))]
        least = {n: n for link in links for n in link}
        for _ in least:
            for a, b in links:
                least[a] = least[b] = min(least[a], least[b])
        found = connected_components(spark.createDataFrame(links, "a long, b long")).select("node", "root").collect()
        assert sorted(map(tuple, found)) == sorted((n, r) for n, r in least.items() if n != r), links


def test_near_duplicates_keep_one_row_of_each_group(spark):
    text = " ".join(_words(random.Random(2), 60))
    rows = [(3, text, None, "a", 1), (1, text.upper(), "en", None, None), (2, None, None, None, None), (4, "", "", "", 0),
            (5, "alone here now", "en", "b", 3), (None, text, None, None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", fingerprint string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 3: 1, None: 1, 2: 2, 4: 2, 5: 5}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 5, None}
    assert near_duplicate_groups(docs.limit(0)).isEmpty()


def test_rows_without_an_id_link_others(spark):
    rng = random.Random(11)
    words = _words(rng, 400)
    middle = " ".join(words)
    near = []
    for place in range(400):
        text = " ".join([*words[:place], "other", *words[place + 1:]])
        if 1 <= (simhash(text) ^ simhash(middle)).bit_count() <= 2:
            near.append(text)
    left, right = next((x, y) for x in near for y in near if (simhash(x) ^ simhash(y)).bit_count() > 2)
    rows = [(7, left), (4, right), (None, middle), (9, "far from these"), (None, "known to no row with an id")]
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(7, 4), (4, 4), (None, 4), (9, 9), (None, None)}


def test_repeated_lines_match_a_brute_force_join(spark):
    rng = random.Random(3)
    lines = [_words(rng, rng.randrange(1, 30)) for _ in range(60)]
    for line in list(lines):
        changed = list(line)
        for _ in range(rng.randrange(0, 4)):
            changed[rng.randrange(len(changed))] = f"w{rng.randrange(400)}"
        lines.append(changed)
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(w) for w in lines[i:i + 4]) for i in range(0, len(lines), 4)]
    seen, expected = [], {}
    for doc, text in enumerate(texts):
        for n, line in enumerate(text.split("\n"), 1):
            words = set(line.split())
            if any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                expected.setdefault(doc, []).append(n)
            seen.append(words)
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(99, None, "", "", 0)], DOCS)
    found = {r["doc_id"]: r["removed"] for r in find_repeated_lines(docs).collect()}
    assert {k: v for k, v in found.items() if v} == expected and len(found) == len(texts) + 1
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert sum(len(t.split("\n")) for t in kept.values() if t) == len(lines) - sum(map(len, expected.values()))
    assert find_repeated_lines(docs.limit(0)).isEmpty()
    clashing = docs.selectExpr("*", "'x' as removed", "1 as line_no")
    other = drop_repeated_lines(clashing)
    assert other.columns == clashing.columns and {r["doc_id"]: r["text"] for r in other.collect()} == kept


def test_repeated_lines_among_long_ones_with_equal_beginnings(spark):
    rng = random.Random(8)
    long_line = [f"v{i}" for i in range(600)]
    lines = [long_line, long_line[:500], long_line[:470] + [f"u{i}" for i in range(130)], [*long_line[:-2], "t"],
             _words(rng, 300, 5000), long_line[::-1]]
    docs = spark.createDataFrame([(i, " ".join(w), None, None, None) for i, w in enumerate(lines)], DOCS)
    sets = [set(w) for w in lines]
    expected = {i for i in range(len(sets)) if any(len(sets[i] & s) >= 0.8 * len(sets[i] | s) for s in sets[:i])}
    assert {r["doc_id"] for r in find_repeated_lines(docs).where("size(removed) > 0").collect()} == expected == {1, 3, 5}


def test_reordered_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    item, other = _words(rng, 40), _words(rng, 40)
    moved = " ".join(_words(rng, 30) + item[20:] + _words(rng, 3) + item[:20])
    docs = spark.createDataFrame(
        [(1, moved, None, None, None), (2, " ".join(_words(rng, 500)), None, None, None), (3, None, None, None, None),
         (4, " ".join(item).upper().replace(" ", ", "), None, None, None), (5, " ".join(item[:12]), None, None, None)], DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "too short"), (10, None)],
                                      "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["coverage"], r["tiles"]) for r in find_contamination(docs, benchmark).collect()}
    assert found == {(1, 7): (1.0, 2), (4, 7): (1.0, 1)}
    assert find_contamination(docs, benchmark.limit(0)).isEmpty() and find_contamination(docs.limit(0), benchmark).isEmpty()


def test_lines_of_texts_that_share_an_id_are_judged_each(spark):
    texts = ["one two three four five six", "seven eight nine\none two three four five six", "seven eight nine\nten eleven"]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (2, texts[2])], "doc_id long, text string")
    kept = sorted(r["text"] for r in drop_repeated_lines(docs).collect())
    assert sum(t.count("ten eleven") for t in kept) == 1 and sum(t.count("seven eight nine") for t in kept) == 1
    assert sum(t.count("one two three") for t in kept) == 1


def _tiles(doc: list[str], item: list[str]) -> tuple[int, int]:
    """Greedy string tiling word by word."""
    marked, used, tiles = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(doc)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n]
                       and a + n not in marked and b + n not in used):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < 5:
            return len(used), tiles
        marked |= set(range(a, a + n))
        used |= set(range(b, b + n))
        tiles += 1


def test_tiling_matches_a_word_by_word_search():
    rng = random.Random(9)
    for vocabulary in (1, 2, 3, 8, 50):
        for _ in range(12):
            item = _words(rng, rng.randrange(5, 40), vocabulary)
            doc = _words(rng, 25, vocabulary) + item[15:] + _words(rng, 4, 99) + item[:15] + _words(rng, 9, vocabulary)
            found = find_items([" ".join(doc), None], index_benchmark([7], [" ".join(item)]), 0)
            covered, tiles = _tiles(doc, item)
            assert found[1] == [] and [(round(c * len(item)), n) for _, c, n in found[0]] in ([(covered, tiles)], [] if not tiles else None)


def test_repetitive_texts_take_little_memory():
    items = index_benchmark([1, 2], ["same " * 500, "too short"])
    tracemalloc.start()
    found = find_items(["same " * 60_000, "Too short!", "much too short"], items, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [[(1, 1.0, 1)], [(2, 1.0, 1)], []] and peak < 60e6

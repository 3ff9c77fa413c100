"""Composite keys and value references against brute force, on random rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from graphloom.operators.composite_keys import discover_composite_keys, smallest_keys
from graphloom.operators.value_references import _row_digests, value_references


def brute_keys(rows: set[tuple], columns: list[str]) -> dict[tuple, int]:
    found = {}
    for size in range(1, len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            names = tuple(columns[i] for i in places)
            values = [tuple(r[i] for i in places) for r in rows]
            violations = len(rows) - len({v for v in values if None not in v})
            if violations <= 0.05 * len(rows) and not any(set(k) < set(names) for k in found):
                found[names] = violations
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_smallest_keys_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(30), rng.choice("abcdefgh"), rng.choice([None, *range(25)]), str(i // 6),
             rng.choice(["x", "X", " x", ""]), 0.5) for i in range(240)]
    schema = "a int, b string, c int, d string, e string, weight double"
    df = spark.createDataFrame(rows + rows[:50], schema)
    found = discover_composite_keys(spark, {"t": df}).collect()
    expected = brute_keys(set(rows), list("abcde"))
    assert {tuple(r["key_columns"]): r["n_violations"] for r in found} == (expected or {(): None})
    assert {r["n_rows"] for r in found} == {len(set(rows))}


def test_repeated_rows_need_no_copy_of_the_table(spark):
    rows = [(f"a{i % 10}", f"b{i // 10}") for i in range(100)] + [("x", None), (None, "x")]
    df = spark.createDataFrame(rows * 3, "a string, b string")
    assert smallest_keys(df, ["a", "b"]) == (102, {("a", "b"): 2})


def test_tables_without_a_key_and_without_rows(spark):
    same = spark.createDataFrame([("x", i % 2) for i in range(50)], "a string, b int")
    rows = discover_composite_keys(spark, {"same": same.selectExpr("a", "b", "rand() as noise")}).collect()
    assert [tuple(r) for r in rows] == [("same", [], 50, None)]
    rows = discover_composite_keys(spark, {"none": same.limit(0)}).collect()
    assert [(r["key_columns"], r["n_violations"]) for r in rows] == [(["a"], 0), (["b"], 0)]


def test_references_match_brute_force(spark):
    rng = random.Random(5)
    long = "long text " * 20
    tables = {
        "boats": (("boat_no", "owner", "port"), [(i, rng.choice([f"u{j}" for j in range(40)]), long + str(i % 3))
                                                 for i in range(100)]),
        "people": (("login", "age"), [(f"u{i}", rng.choice([None, i % 7])) for i in range(60)]),
        "ports": (("title", "berths"), [(long + str(i), i) for i in range(30)] + [(None, 5)]),
        "empty": (("x", "y"), [])}
    frames = {t: spark.createDataFrame(rows + rows[:9], ", ".join(
        f"{c} {'int' if c in ('boat_no', 'age', 'berths') else 'string'}" for c in columns))
        for t, (columns, rows) in tables.items()}
    values = {(t, c): [None if r[i] is None else str(r[i]) for r in set(rows)]
              for t, (columns, rows) in tables.items() for i, c in enumerate(columns)}
    distinct = {k: set(v) - {None} for k, v in values.items()}
    keys = [k for k, v in values.items() if len(v) - len(distinct[k]) <= 0.05 * len(v)]
    expected = set()
    for c, held in distinct.items():
        refs = [k for k in keys if k[0] != c[0] and held and len(held & distinct[k]) >= 0.95 * len(held)]
        least = min((len(distinct[k]) for k in refs), default=0)
        expected |= {(*c, *k, len(held), len(held & distinct[k]), len(distinct[k]), len(distinct[k]) == least)
                     for k in refs}
    found = value_references(frames).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r["column_name"] for r in found} >= {"owner", "port"}


def test_rows_are_told_apart_without_their_values(spark):
    rows = [("a", None, 1.5), (None, "a", 1.5), ("a", "", 1.5), ("a", None, None), (None, None, None)]
    found = _row_digests("t", spark.createDataFrame(rows * 2, "a string, b string, c double"))
    assert found.columns == ["table_name", "digest_0", "digest_1"] and found.distinct().count() == len(rows)

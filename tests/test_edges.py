"""Edge operators: endpoint checks, join conditions, self-joins, odd names, upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphloom.mapping import MappingError, Relationship
from graphloom.operators.edges import (candidate_pairs, classify_pairs, edge_join_tables, edge_same_table,
                                       edge_upsert, match_by_property, match_endpoints)
from graphloom.functions.json_docs import join_keys, normalized_condition


def test_unknown_or_null_end_is_dropped_with_reason_and_no_node(spark):
    pairs = spark.createDataFrame([("a", "p"), ("a", "missing"), ("a", None), (None, "p"), ("zz", "p")],
                                  "src string, dst string")
    src = spark.createDataFrame([("a",)], "key string")
    dst = spark.createDataFrame([("p",)], "key string")
    got = {(r["src"], r["dst"], r["status"]) for r in classify_pairs(pairs, src, dst).collect()}
    assert got == {("a", "p", "kept"), ("a", "missing", "unknown_target"), ("a", None, "null_target"),
                   (None, "p", "null_source"), ("zz", "p", "unknown_source")}
    kept = match_endpoints(pairs, src, dst).collect()
    assert [tuple(r) for r in kept] == [("a", "p")]


def test_condition_spellings_give_the_same_keys(spark):
    df = spark.createDataFrame([("A.x==B.y", "A"), ("A.x = B.y", "A"), (" B.y = A.x ", "A"), (None, "A"),
                                ("None", "A"), ("  ", "A")], "c string, s string")
    got = [r[0] for r in df.select(join_keys(F.col("c"), F.col("s"))).collect()]
    assert [tuple(tuple(k) for k in g) for g in got[:3]] == [(("x", "y"),)] * 3
    assert all(len(g) == 0 for g in got[3:])


def test_condition_with_two_comparisons_gives_two_keys(spark):
    df = spark.createDataFrame([("A.x==B.y and A.z = B.w", "A"), ("B.y=A.x && B.w == A.z", "A")], "c string, s string")
    for text in (F.col("c"), normalized_condition(F.col("c"))):
        got = df.select(join_keys(text, F.col("s")).alias("k")).collect()
        assert [[tuple(k) for k in r["k"]] for r in got] == [[("x", "y"), ("z", "w")]] * 2


def test_self_join_takes_src_from_source_and_dst_from_target(spark):
    a = spark.createDataFrame([(1, "s1", "j")], "id int, name string, k string")
    b = spark.createDataFrame([(2, "t1", "j")], "id int, name string, k string")
    got = edge_join_tables(a, b, "id", "id", [("k", "k")]).collect()
    assert [tuple(r) for r in got] == [(1, 2)]


def test_two_join_keys_need_both_equal(spark):
    a = spark.createDataFrame([("o1", "p1", "s1"), ("o1", "p2", "s2")], "o string, p string, s string")
    got = {tuple(r) for r in edge_join_tables(a, a, "s", "s", [("o", "o"), ("p", "p")]).collect()}
    assert got == {("s1", "s1"), ("s2", "s2")}


def test_relationship_across_tables_without_condition_is_an_error(spark):
    t = spark.createDataFrame([("a", "b")], "x string, y string")
    rel = Relationship("R", "A", "X", "t1", "x", "B", "Y", "t2", "y")
    with pytest.raises(MappingError):
        candidate_pairs({"t1": t, "t2": t}, rel)


def test_odd_column_names_build(spark):
    df = spark.createDataFrame([("a", "b", "c")], "`a b` string, `a.b` string, `it's` string")
    got = edge_same_table(df, "a b", "a.b").collect()
    assert [tuple(r) for r in got] == [("a", "b")]
    got = edge_join_tables(df, df, "a b", "it's", [("a.b", "a.b")]).collect()
    assert [tuple(r) for r in got] == [("a", "c")]


def test_integer_end_compares_as_text(spark):
    pairs = spark.createDataFrame([(7, "p")], "src int, dst string")
    nodes = spark.createDataFrame([("007",), ("7",), ("X1",)], "key string")
    dst = spark.createDataFrame([("p",)], "key string")
    got = match_endpoints(pairs, nodes, dst).collect()
    assert [tuple(r) for r in got] == [("7", "p")]


def test_match_on_non_key_property_links_every_carrier(spark):
    nodes = spark.createDataFrame([("p1", "Ann"), ("p2", "Ann"), ("p3", None)], "K string, Name string")
    pairs = spark.createDataFrame([("Ann", "a1"), (None, "a2")], "src string, dst string")
    got = {tuple(r) for r in match_by_property(pairs, nodes, "Name", "K").collect()}
    assert got == {("p1", "a1"), ("p2", "a1")}


def test_edges_matched_on_a_property_are_distinct_without_a_shuffle_of_their_own(spark, capsys):
    nodes = spark.createDataFrame([(f"p{i}", "Ann") for i in range(3)], "K string, Name string")
    pairs = spark.createDataFrame([("Ann", "a1"), ("Ann", "a1"), ("Ann", "a2")], "src string, dst string")
    edges = match_by_property(pairs, nodes, "Name", "K")
    assert sorted(map(tuple, edges.collect())) == [(f"p{i}", a) for i in range(3) for a in ("a1", "a2")]
    capsys.readouterr()
    edges.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < min(plan.index("Exchange"), plan.index("HashAggregate"))


def test_upsert_adds_and_never_removes(spark):
    old = spark.createDataFrame([("a", "p")], "src string, dst string")
    new = spark.createDataFrame([("a", "q"), ("a", "p")], "src string, dst string")
    once = edge_upsert(old, new)
    assert {tuple(r) for r in once.collect()} == {("a", "p"), ("a", "q")}
    assert once.count() == 2
    assert {tuple(r) for r in edge_upsert(once, new).collect()} == {("a", "p"), ("a", "q")}

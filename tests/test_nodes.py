"""Node operators: last line wins (nulls included), unmapped properties stay, upserts, order laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphloom.plans.hospital_nodes import property_census
from graphloom.mapping import Entity, MappingError, TableBinding, entities_from_bindings
from graphloom.operators.nodes import NodeInput, build_nodes, node_upsert

SCHEMA = "seq int, k string, v string"


def _nodes(spark, rows, repartition=None):
    df = spark.createDataFrame(rows, SCHEMA)
    if repartition:
        df = df.repartition(repartition)
    out = build_nodes([NodeInput(df, "k", (("V", "v"),), ("seq",))], "K")
    return {r["K"]: r["V"] for r in out.collect()}


def test_later_line_sets_the_value(spark):
    assert _nodes(spark, [(1, "a", "x"), (2, "a", "y")]) == {"a": "y"}
    assert _nodes(spark, [(2, "a", "y"), (1, "a", "x")], repartition=3) == {"a": "y"}


def test_later_null_erases_a_value(spark):
    assert _nodes(spark, [(1, "a", "x"), (2, "a", None)]) == {"a": None}


def test_null_key_makes_no_node(spark):
    assert _nodes(spark, [(1, None, "x"), (2, "b", "y")]) == {"b": "y"}


def test_keys_are_raw_text(spark):
    got = _nodes(spark, [(1, "007", "a"), (2, "7", "b"), (3, " 7", "c"), (4, "X1", "d")])
    assert set(got) == {"007", "7", " 7", "X1"}


def test_table_that_does_not_map_a_property_leaves_it(spark):
    t1 = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    t2 = spark.createDataFrame([(2, "a", None), (3, "b", None)], SCHEMA)
    out = build_nodes([NodeInput(t1, "k", (("V", "v"),), ("seq",)), NodeInput(t2, "k", (), ("seq",))], "K")
    assert {r["K"]: r["V"] for r in out.collect()} == {"a": "x", "b": None}


def test_later_table_wins_a_shared_property(spark):
    t1 = spark.createDataFrame([(9, "a", "first")], SCHEMA)
    t2 = spark.createDataFrame([(1, "a", "second")], SCHEMA)
    out = build_nodes([NodeInput(t1, "k", (("V", "v"),), ("seq",)), NodeInput(t2, "k", (("V", "v"),), ("seq",))],
                      "K")
    assert out.collect()[0]["V"] == "second"


def test_upsert_overwrites_mapped_keeps_others_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", "Ann", "40"), ("b", "Bob", "50")], "K string, Name string, Age string")
    ent = Entity("P", "K", (TableBinding("t", "k", (("Name", "name"),)),))
    batch = spark.createDataFrame([(datetime(2024, 1, 1), "f", 1, "a", None), (datetime(2024, 1, 2), "f", 2, "c", "Cy")],
                                  "extract_ts timestamp, extract_file string, line_no int, k string, name string")
    once = node_upsert(stored, batch, ent)
    twice = node_upsert(once, batch, ent)
    expect = {("a", None, "40"), ("b", "Bob", "50"), ("c", "Cy", None)}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect


def test_entity_without_key_or_with_two_keys_fails_naming_it():
    with pytest.raises(MappingError, match="Diagnosis"):
        entities_from_bindings([("Diagnosis", "Name", False, "t", "c")])
    with pytest.raises(MappingError, match="Course"):
        entities_from_bindings([("Course", "Id", True, "t", "id"), ("Course", "Name", True, "t", "name")])
    with pytest.raises(MappingError, match="Patient"):
        entities_from_bindings([("Patient", "Id", True, "t", "id"), ("Patient", "Age", False, "t", "age"),
                                ("Patient", "Age", False, "t", "comments")])


rows_strategy = st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["a", "b", "c", None]),
                                   st.sampled_from(["x", "y", None])), min_size=1, max_size=25,
                         unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_result_ignores_order_partitioning_and_copies(spark, rows, parts):
    expect = {}
    for seq, k, v in sorted(rows):
        if k is not None:
            expect[k] = v
    assert _nodes(spark, list(reversed(rows)) + rows, repartition=parts) == expect


def test_a_label_without_nodes_is_counted(spark):
    nodes = spark.createDataFrame([("k", None, "x")], "id string, a string, b string")
    rows = property_census(spark, [("Full", "id", nodes), ("Empty", "id", nodes.limit(0))]).collect()
    assert {tuple(r) for r in rows} == {("Full", "a", 1, 1, 0), ("Full", "b", 1, 0, 1), ("Empty", "a", 0, 0, 0),
                                        ("Empty", "b", 0, 0, 0)}

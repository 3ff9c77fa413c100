"""History of a graph, its islands, erased patients and people registered twice, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from graphloom.mapping import Entity, Mapping, MappingError, TableBinding
from graphloom.operators.components import component_members
from graphloom.operators.history import property_history
from graphloom.operators.nodes import uniform_properties
from graphloom.operators.similar_text import one_edit_pairs
from graphloom.plans import hospital_upkeep
from graphloom.plans.build import build_graph
from graphloom.plans.graph import GraphPlan
from graphloom.plans.graph_history import graph_at, write_history
from graphloom.plans.hospital_model import HOSPITAL_GRAPH, hospital_tables
from graphloom.plans.patient_register import duplicate_people
from graphloom.session import new_run_dir
from graphloom.sources.graph_store import StoredGraph

UTC = timezone.utc


def _groups(nodes, links) -> dict:
    """Node to (smallest node of its group, size), by merging sets."""
    group = {n: {n} for n in nodes}
    for a, b in links:
        small, large = sorted((group[a], group[b]), key=len)
        if small is not large:
            large |= small
            group.update(dict.fromkeys(small, large))
    named = {key: (min(g), len(g)) for key, g in {id(g): g for g in group.values()}.items()}
    return {n: named[id(g)] for n, g in group.items()}


def test_component_members_match_merged_sets(spark):
    rnd = random.Random(3)
    links = [(f"n{rnd.randrange(60):02}", f"n{rnd.randrange(60):02}") for _ in range(45)] + [("n01", "n01")]
    want = {n: g for n, g in _groups({n for link in links for n in link}, links).items() if g[1] > 1}
    rows = component_members(spark.createDataFrame(links + [(None, "n03")], "a string, b string")).collect()
    assert len(rows) == len(want) and {r["node"]: (r["root"], r["size"]) for r in rows} == want


def test_component_members_of_no_links(spark):
    assert component_members(spark.createDataFrame([], "a string, b string")).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_edit_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = {(rnd.choice("xy"), "".join(rnd.choice("abé😀") for _ in range(rnd.randrange(6)))) for _ in range(250)}
    want = {(x, a, b) for x, a in rows for y, b in rows if x == y and a.encode() < b.encode() and _one_edit(a, b)}
    df = spark.createDataFrame([*rows, ("x", None), (None, "ab"), (None, "abb")], "block string, text string")
    got = [tuple(r) for r in one_edit_pairs(df, "block", "text").collect()]
    assert len(got) == len(want) and set(got) == want


def test_variants_of_a_small_table_are_not_broadcast(spark, tmp_path, capsys):
    """Every text makes many variants, so a table that is small as a file need not be small in the join."""
    spark.createDataFrame([("x", "ab"), ("x", "abc")], "block string, text string").write.parquet(str(tmp_path / "texts"))
    one_edit_pairs(spark.read.parquet(str(tmp_path / "texts")), "block", "text").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


REGISTER = "patient_id string, patient_name string, birth_date string, extract_file string, line_no long, extract_ts timestamp"


def test_people_registered_twice(spark):
    """Register lines made up for the test."""
    t1, t2 = datetime(2023, 1, 1, tzinfo=UTC), datetime(2023, 2, 1, tzinfo=UTC)
    rows = [("P1", "Ann Lee", "1980-01-01", "f1", 2, t1), ("P2", " ann LEE ", "1980-01-01 ", "f1", 3, t1),
            ("P3", "Anna Lee", "1980-01-01", "f1", 4, t1), ("P4", "Annas Lee", "1980-01-01", "f1", 5, t1),
            ("P5", "Ann Lee", "1981-01-01", "f1", 6, t1),  # born on another day
            ("P6", "Bo Wu", "1900-01-01", "f1", 7, t1), ("P7", "Bo Wu", " 1900-01-01", "f1", 8, t1),  # day not known
            ("P8", None, "1980-01-01", "f1", 9, t1), ("P9", "  ", "1980-01-01", "f1", 10, t1),
            ("Q1", "Cy Roe", "1990-05-05", "f1", 11, t1), ("Q2", "Cy Roe", "1990-05-05", "f1", 12, t1),
            ("Q2", "Cy Major", "1990-05-05", "f2", 2, t2),  # a later line has another name
            (None, "Cy Roe", "1990-05-05", "f1", 13, t1)]
    folder = new_run_dir(spark, "duplicates")
    got = duplicate_people(spark.createDataFrame(rows + rows[:3], REGISTER), folder).collect()
    assert sorted(map(tuple, got)) == [(p, "P1", 4) for p in ("P1", "P2", "P3", "P4")]
    pairs = {tuple(r) for r in StoredGraph(spark, folder).table("matching_pairs").collect()}
    assert ("P1", "Ann Lee", "P2", " ann LEE ") in pairs and len(pairs) == 3


def test_people_registered_twice_match_brute_force(spark, sf001):
    register = spark.read.parquet(f"{sf001}/patient_register.parquet")
    latest = {}
    for r in sorted(register.where("patient_id is not null").collect(), key=lambda r: (r.extract_ts, r.extract_file, r.line_no)):
        latest[r.patient_id] = ((r.patient_name or "").strip().lower(), (r.birth_date or "").strip())
    known = {}
    for p, (name, birth) in latest.items():
        if name and birth and birth != "1900-01-01":
            known.setdefault(birth, []).append((p, name))
    links = [(p, q) for born in known.values() for p, a in born for q, b in born if p < q and (a == b or _one_edit(a, b))]
    want = {p: g for p, g in _groups(latest, links).items() if g[1] > 1}
    got = duplicate_people(register, new_run_dir(spark, "duplicates")).collect()
    assert want and {r.patient_id: (r.person_id, r.group_size) for r in got} == want and len(got) == len(want)


def test_history_gives_the_graph_of_any_time(spark, odd):
    tables = hospital_tables(spark, odd)
    history = write_history(spark, tables, HOSPITAL_GRAPH, new_run_dir(spark, "history"))
    first, last = tables["patient_visits"].selectExpr("min(extract_ts)", "max(extract_ts)").first()
    for at in (first.replace(tzinfo=UTC), first.replace(tzinfo=UTC) + (last - first) / 2, last.replace(tzinfo=UTC) + timedelta(days=99)):
        plan = GraphPlan({n: df.where(df.extract_ts <= at) for n, df in tables.items()}, HOSPITAL_GRAPH)
        then = graph_at(history, at)
        nodes = {(label, r.key) for label in plan.labels for r in plan.keys(label).collect()}
        assert {tuple(r) for r in then["nodes"].collect()} == nodes
        values = {tuple(r) for e in HOSPITAL_GRAPH.entities
                  for r in uniform_properties(e.name, plan.nodes(e.name), e.key_property).collect()}
        got = [tuple(r) for r in then["properties"].collect()]
        assert {r for r in got if r[3] is not None} == {r for r in values if r[3] is not None and (r[0], r[2]) not in {
            (e.name, e.key_property) for e in HOSPITAL_GRAPH.entities}}
        assert len(got) == len({r[:3] for r in got}) == sum(
            len(HOSPITAL_GRAPH.entity(label).properties) for label, _ in nodes)
        edges = {(r.name, *p) for r in HOSPITAL_GRAPH.relationships for p in plan.edges(r.name).collect()}
        assert {tuple(r) for r in then["edges"].collect()} == edges


def test_property_mapped_by_two_tables_follows_the_later_table(spark):
    lines = "id string, v string, extract_file string, line_no long, extract_ts timestamp"
    days = [datetime(2023, 1, d, tzinfo=UTC) for d in range(1, 6)]
    a = spark.createDataFrame([("k", "a1", "a", 2, days[0]), ("k", "a2", "a", 3, days[1]), ("k", "a3", "a", 4, days[3])], lines)
    b = spark.createDataFrame([("k", None, "b", 2, days[2]), ("k", None, "b", 3, days[3]), ("k", "b2", "b", 4, days[4])], lines)
    entity = Entity("E", "ID", (TableBinding("a", "id", (("V", "v"),)), TableBinding("b", "id", (("V", "v"),))))
    got = [(r.value, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in property_history({"a": a, "b": b}, entity).orderBy("valid_from").collect()]
    assert got == [("a1", 1, 2), ("a2", 2, 3), (None, 3, 5), ("b2", 5, None)]
    with pytest.raises(MappingError):
        property_history({"a": a}, Entity("E", "ID", (TableBinding("a", "id"),)))
    only_keys = Mapping((Entity("E", "ID", (TableBinding("a", "id"),)),))
    history = write_history(spark, {"a": a}, only_keys, new_run_dir(spark, "history"))
    assert [tuple(r) for r in graph_at(history, days[4])["nodes"].collect()] == [("E", "k")]


def test_erased_patients_leave_nothing_behind(spark, odd):
    tables = hospital_tables(spark, odd)
    cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    stored = new_run_dir(spark, "graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, stored)
    gone = hospital_upkeep.expired_nodes(StoredGraph(spark, stored), tables["patient_visits"], cutoff)
    left = hospital_upkeep.erase_nodes(spark, stored, gone, new_run_dir(spark, "graph"))
    erased = {(label, r.node_key) for label, keys in gone.items() for r in keys.collect()}
    assert {label for label, _ in erased} == {"Patient", "Appointment", "Prescription"}
    before = {tuple(r) for r in StoredGraph(spark, stored).all_nodes().collect()}
    assert {tuple(r) for r in left.all_nodes().collect()} == before - erased
    for src, rel_type, dst in left.edge_types():
        kept = {tuple(r) for r in StoredGraph(spark, stored).pairs(src, rel_type, dst).collect()
                if (src, r.src) not in erased and (dst, r.dst) not in erased}
        assert {tuple(r) for r in left.pairs(src, rel_type, dst).collect()} == kept
    again = hospital_upkeep.expired_nodes(left, tables["patient_visits"], cutoff)
    assert all(keys.isEmpty() for keys in again.values())


def test_current_lines_hold_only_what_edges_are_made_from(spark):
    assert hospital_upkeep.linked_columns(HOSPITAL_GRAPH, "patient_visits") == ["appointment_id", "doctor_id", "patient_id"]
    lines = spark.createDataFrame(
        [("a1", "p1", "long text", 1, "f", 1), ("a1", None, "long text", 1, "f", 2), (None, "p2", "x", 2, "f", 3)],
        "appointment_id string, patient_id string, comments string, extract_ts int, extract_file string, line_no int")
    found = hospital_upkeep.latest_lines(lines, "appointment_id", ["appointment_id", "patient_id"])
    assert found.columns == ["appointment_id", "patient_id"] and [tuple(r) for r in found.collect()] == [("a1", None)]

"""Traversal: breadth-first reach against a plain Python search, top-1 neighbours, two hops."""

from __future__ import annotations

import random
from collections import deque

from pyspark.sql import functions as F

from graphloom.operators.traverse import (latest_neighbor, neighbours, reachable_within, shortest_route, two_hop,
                                          undirected)


def _bfs(edges, start, max_hops):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    dist = {start: 0}
    q = deque([start])
    while q:
        n = q.popleft()
        if dist[n] == max_hops:
            continue
        for m in adj.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                q.append(m)
    return dist


def test_reach_matches_python_search_on_a_small_graph(spark):
    edges = [(("P", "1"), ("A", "1")), (("P", "2"), ("A", "1")), (("D", "1"), ("A", "1")), (("D", "1"), ("A", "2")),
             (("P", "3"), ("A", "2")), (("A", "2"), ("R", "1")), (("P", "9"), ("A", "9")), (("P", "1"), ("P", "1")),
             (("A", "1"), ("P", "1"))]
    df = spark.createDataFrame([(s[0], s[1], d[0], d[1]) for s, d in edges],
                               "src_label string, src_key string, dst_label string, dst_key string")
    start = spark.createDataFrame([("P", "1")], "label string, node_key string")
    for hops in (0, 1, 2, 4):
        got = {((r["label"], r["node_key"]), r["hops"]) for r in reachable_within(undirected(df), start, hops).collect()}
        assert got == set(_bfs(edges, ("P", "1"), hops).items())


def test_latest_neighbor_breaks_ties_by_larger_key(spark):
    df = spark.createDataFrame([("p", "a1", 5), ("p", "a2", 5), ("p", "a0", 3), ("q", "b", None)],
                               "s string, n string, d int")
    order = F.struct(F.col("d").isNotNull(), F.col("d"), F.col("n"))
    got = {r["s"]: r["n"] for r in latest_neighbor(df, "s", "n", order).collect()}
    assert got == {"p": "a2", "q": "b"}


def test_two_hop_second_backwards(spark):
    att = spark.createDataFrame([("p1", "a1"), ("p2", "a1")], "src string, dst string")
    han = spark.createDataFrame([("d1", "a1")], "src string, dst string")
    got = {tuple(r) for r in two_hop(att, han, second_backwards=True).collect()}
    assert got == {("p1", "d1"), ("p2", "d1")}


def _brute_route(edges, start, end):
    links = {}
    for a, b, rel in edges:
        links.setdefault(a, set()).add((*b, rel))
        links.setdefault(b, set()).add((*a, rel))
    routes, seen = [[(*start, None)]], {start}
    while routes:
        there = [r for r in routes if r[-1][:2] == end]
        if there:
            return min(there, key=lambda r: [(*n[:2], n[2] or "") for n in r])
        routes = [[*r, n] for r in routes for n in links.get(r[-1][:2], ()) if n[:2] not in seen]
        seen |= {r[-1][:2] for r in routes}
    return []


def test_shortest_routes_match_brute_force(spark):
    """Random graphs made up for the test: three kinds of nodes, many routes of equal length, and parts apart."""
    rng = random.Random(12)
    nodes = [(label, f"k{i}") for label in "ABC" for i in range(12)]
    edges = sorted({(rng.choice(nodes[:30]), rng.choice(nodes[:30]), rng.choice("xy")) for _ in range(45)})
    table = spark.createDataFrame([(*a, rel, *b) for a, b, rel in edges],
                                  "src_label string, src_key string, rel_type string, dst_label string, dst_key string")
    adjacency = neighbours(table).persist()
    pairs = [tuple(rng.sample(nodes[:30], 2)) for _ in range(6)] + [(nodes[0], nodes[-1]), (nodes[3], nodes[3])]
    for start, end in pairs:
        found = [tuple(r)[1:] for r in shortest_route(adjacency, start, end).orderBy("step").collect()]
        assert found == _brute_route(edges, start, end)
    adjacency.unpersist()


def test_both_directions_need_no_shuffle(spark, capsys):
    edges = spark.createDataFrame([("P", "1", "A", "1")] * 2,
                                  "src_label string, src_key string, dst_label string, dst_key string")
    both = undirected(edges)
    assert {tuple(r) for r in both.collect()} == {("P", "1", "A", "1"), ("A", "1", "P", "1")}
    capsys.readouterr()
    both.explain()
    assert "Exchange" not in capsys.readouterr().out

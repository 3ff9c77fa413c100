"""Graph questions as joins: one hop, two hops, values at a path's end, top neighbour, reach.

Edges are ``(src, dst)`` DataFrames.  A hop backwards swaps the columns.  Paths are
joined on the shared middle node and deduplicated; aggregations run per start
node with partial aggregation, so a hub node does not pull its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def one_hop(edges: DataFrame, start: str = "start", end: str = "end", backwards: bool = False) -> DataFrame:
    e = reverse(edges) if backwards else edges
    return e.select(F.col("src").alias(start), F.col("dst").alias(end))


def two_hop(first: DataFrame, second: DataFrame, first_backwards: bool = False,
            second_backwards: bool = False, start: str = "start", end: str = "end") -> DataFrame:
    """Distinct (start, end) over ``start -first-> mid -second-> end`` (each hop either direction)."""
    a = one_hop(first, start, "__mid", first_backwards)
    b = one_hop(second, "__mid", end, second_backwards)
    return a.join(b, "__mid").select(start, end).distinct()


def collect_sorted(df: DataFrame, group: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Per group, the sorted distinct non-null values (empty array when all are null).

    Rows are made distinct first, so each value crosses the shuffle once per task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    return (df.select(*groups, value).distinct().groupBy(*groups)
            .agg(F.array_sort(F.collect_list(value)).alias(alias)))


def latest_neighbor(pairs: DataFrame, start: str, neighbor: str, order: Column) -> DataFrame:
    """Top-1 neighbour per start by ``order`` (a comparable expression), as a ``max_by`` aggregate.

    ``max_by`` aggregates partially on the map side, unlike a window that sorts a
    whole hub group in one task.
    """
    return pairs.groupBy(start).agg(F.max_by(F.col(neighbor), order).alias(neighbor))


def undirected(edges: DataFrame) -> DataFrame:
    """Uniform edges ``(src_label, src_key, dst_label, dst_key)`` in both directions as
    ``(label, node_key, n_label, n_key)``; edges that repeat stay repeated, which saves a shuffle of them all."""
    fwd = edges.select(F.col("src_label").alias("label"), F.col("src_key").alias("node_key"),
                       F.col("dst_label").alias("n_label"), F.col("dst_key").alias("n_key"))
    bwd = edges.select(F.col("dst_label").alias("label"), F.col("dst_key").alias("node_key"),
                       F.col("src_label").alias("n_label"), F.col("src_key").alias("n_key"))
    return fwd.unionByName(bwd)


def reachable_within(adjacency: DataFrame, start: DataFrame, max_hops: int) -> DataFrame:
    """Breadth-first reach: ``(label, node_key, hops)`` for nodes within ``max_hops``.

    ``adjacency`` is :func:`undirected` output; ``start`` holds ``(label, node_key)``.
    Each round joins the frontier to the adjacency and removes visited nodes with
    an anti-join.  Every new frontier is written to the shared work folder, and the
    visited set is the union of those frontiers, so plans stay one round deep and a
    lost executor recomputes one round only.
    """
    frontier = materialize(start.select("label", "node_key", F.lit(0).alias("hops")).distinct(), "reached")
    rounds = [frontier]
    for hop in range(1, max_hops + 1):
        visited = rounds[0]
        for r in rounds[1:]:
            visited = visited.unionByName(r)
        frontier = materialize(
            frontier.select("label", "node_key").join(adjacency, ["label", "node_key"])
            .select(F.col("n_label").alias("label"), F.col("n_key").alias("node_key")).distinct()
            .join(visited.select("label", "node_key"), ["label", "node_key"], "left_anti")
            .withColumn("hops", F.lit(hop)), "reached")
        rounds.append(frontier)
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def neighbours(edges: DataFrame) -> DataFrame:
    """Uniform edges in both directions: each ``node`` with the ``next`` one and the relationship that links them.

    ``node`` is (label, node_key) and ``next`` is (label, node_key, rel_type).
    """
    ends = [F.struct(F.col(f"{end}_label").alias("label"), F.col(f"{end}_key").alias("node_key")) for end in ("src", "dst")]
    return reduce(DataFrame.union, [edges.select(a.alias("node"), F.struct(
        b["label"].alias("label"), b["node_key"].alias("node_key"), "rel_type").alias("next"))
        for a, b in (ends, reversed(ends))])


def shortest_route(adjacency: DataFrame, start: tuple[str, str], end: tuple[str, str]) -> DataFrame:
    """The shortest route between two nodes, each given as (label, key): (step, label, node_key, rel_type).

    ``adjacency`` is a stored table of :func:`neighbours`.  Of several shortest routes the one whose nodes are smallest
    in order of label and key wins, compared from the start.  No route gives no rows.

    The search goes on from both ends in turn, always where fewer nodes were reached last, until they meet.  Every node
    reached keeps the smallest way to its end, so each round is one join and one aggregation, and the way is read off
    where the searches meet.  Only the sizes of rounds come to the driver.
    """
    spark = adjacency.sparkSession
    way = "array<struct<label:string,node_key:string,rel_type:string>>"
    sides = [[materialize(spark.createDataFrame([(node, [])], f"node struct<label:string,node_key:string>, way {way}"),
                          "route")] for node in (start, end)]
    sizes = [1, 1]
    while (met := materialize(sides[0][-1].alias("a").join(sides[1][-1].alias("b"), "node").select(
            F.concat("a.way", "b.way").alias("way")), "route")).isEmpty():
        side = int(sizes[1] < sizes[0])
        last, earlier = sides[side][-1], reduce(DataFrame.union, [d.select("node") for d in sides[side]])
        step = last.join(adjacency, "node")
        reached = F.struct("next.label", "next.node_key")
        # From the start a way ends with the new node; from the end it begins with the node that was reached before.
        grown = F.concat("way", F.array("next")) if side == 0 else F.concat(F.array(F.struct(
            "node.label", "node.node_key", "next.rel_type")), "way")
        found = (step.select(reached.alias("node"), grown.alias("way")).groupBy("node").agg(F.min("way").alias("way"))
                 .join(earlier, "node", "left_anti"))
        sides[side].append(materialize(found, "route"))
        sizes[side] = sides[side][-1].count()
        if not sizes[side]:
            return spark.createDataFrame([], "step int, label string, node_key string, rel_type string")
    first = F.array(F.struct(F.lit(start[0]).alias("label"), F.lit(start[1]).alias("node_key"),
                             F.lit(None).cast("string").alias("rel_type")))
    return met.agg(F.min("way").alias("way")).select(F.posexplode(F.concat(first, "way")).alias("step", "at")).select(
        "step", "at.*")

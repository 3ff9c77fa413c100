"""Connected components of a table of links, found by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize


def _contracted(edges: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Move every node of ``edges`` to the first node around it, itself included, in an order drawn anew for each turn.

    Returns the moves (``node``, ``to``) and the links that are left between the nodes moved to.
    """
    def place(end: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), end).alias("drawn"), F.col(end).alias("to"))

    around = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(place("b")).alias("first"))
    moves = materialize(around.select(F.col("a").alias("node"), F.least("first", place("a"))["to"].alias("to")), "moves")
    # Both tables grow with the links, and stored files are smaller than their rows: never broadcast them.
    for end in ("a", "b"):
        edges = edges.join(moves.withColumnRenamed("node", end).hint("merge"), end).drop(end).withColumnRenamed("to", end)
    left = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return moves, materialize(left, "links")


def component_members(links: DataFrame) -> DataFrame:
    """Every linked node with its component's smallest node and number of nodes: ``node``, ``root``, ``size``.

    ``links`` has two columns, ``a`` and ``b``, of one type that has an order: numbers, text, or structs of these.  Links
    with a null end and links of a node to itself count for nothing.  An empty table gives an empty one.

    Each turn merges every node into one next to it, which keeps components apart and whole.  The number of nodes falls
    by a constant factor a turn on average, whatever the shape of the graph, so all turns together cost a few
    times the first one.  When no link is left, each node follows its moves to the one that stands for its component.
    """
    edges = materialize(links.where("a <> b").select("a", "b"), "links")
    turns: list[DataFrame] = []
    while not edges.isEmpty():
        moves, edges = _contracted(edges, len(turns))
        turns.append(moves)
    found = turns.pop() if turns else edges.select(F.col("a").alias("node"), F.col("b").alias("to"))
    while turns:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("end")).hint("merge")
        found = materialize(turns.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to")), "moves")
    sizes = materialize(found.groupBy("to").agg(F.min("node").alias("root"), F.count("*").alias("size")), "components")
    return found.join(sizes.hint("merge"), "to").select("node", "root", "size")


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach, as in ``component_members``: columns ``node`` and ``root``.

    A root is not listed itself.
    """
    return component_members(links).where("node <> root").select("node", "root")

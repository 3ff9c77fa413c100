"""Edge operators: candidate pairs, endpoint matching, dropped pairs, upsert.

An edge is directed and typed and has no properties; there is at most one per
(source node, type, target node).  Candidate pairs come either from both ends of
one row of one table, or from an inner equi-join of two tables.  A pair becomes
an edge only when both ends are existing nodes; a build never creates a node for
an unknown key, it reports the pair instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.mapping import MappingError, Relationship

# Reasons a candidate pair is not an edge, in the order they are tested.
DROP_REASONS = ("null_source", "unknown_source", "null_target", "unknown_target")
KEPT = "kept"


def _c(name: str):
    return F.col(f"`{name}`")


def _aligned(a: DataFrame, a_col: str, b: DataFrame, b_col: str):
    """Column pair to compare; a string on one side turns the other into text."""
    ta, tb = a.schema[a_col].dataType, b.schema[b_col].dataType
    if ta != tb:
        return a.withColumn(a_col, _c(a_col).cast("string")), b.withColumn(b_col, _c(b_col).cast("string"))
    return a, b


def edge_same_table(df: DataFrame, source_column: str, target_column: str) -> DataFrame:
    """Both endpoint values from each row: distinct (src, dst), null counting as a value."""
    return df.select(_c(source_column).alias("src"), _c(target_column).alias("dst")).distinct()


def edge_join_tables(source: DataFrame, target: DataFrame, source_column: str,
                     target_column: str, join_keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct (src, dst) over ``source JOIN target`` on every join-key pair (equal, non-null).

    Each side is reduced to its distinct (join keys, endpoint) values first, so a
    row repeated many times, or a hot join value, is shuffled once per partition.
    """
    if not join_keys:
        raise MappingError("a joined relationship needs join keys")
    s_cols = [_c(sc).alias(f"__j{i}") for i, (sc, _) in enumerate(join_keys)]
    t_cols = [_c(tc).alias(f"__j{i}") for i, (_, tc) in enumerate(join_keys)]
    s = source.select(*s_cols, _c(source_column).alias("src"))
    t = target.select(*t_cols, _c(target_column).alias("dst"))
    names = [f"__j{i}" for i in range(len(join_keys))]
    for n in names:
        s, t = _aligned(s, n, t, n)
    not_null_s = F.lit(True)
    not_null_t = F.lit(True)
    for n in names:
        not_null_s = not_null_s & F.col(n).isNotNull()
        not_null_t = not_null_t & F.col(n).isNotNull()
    s = s.where(not_null_s).distinct()
    t = t.where(not_null_t).distinct()
    return s.join(t, names, "inner").select("src", "dst").distinct()


def candidate_pairs(tables: dict[str, DataFrame], rel: Relationship) -> DataFrame:
    """Distinct candidate (src, dst) pairs of a mapped relationship."""
    if rel.is_join:
        return edge_join_tables(tables[rel.source_table], tables[rel.target_table],
                                rel.source_column, rel.target_column, rel.join_keys)
    if rel.source_table != rel.target_table:
        raise MappingError(
            f"relationship {rel.name!r} spans {rel.source_table!r} and {rel.target_table!r} "
            "but has no joining condition")
    return edge_same_table(tables[rel.source_table], rel.source_column, rel.target_column)


def classify_pairs(pairs: DataFrame, source_keys: DataFrame | None, target_keys: DataFrame | None) -> DataFrame:
    """(src, dst, status): ``kept`` when both ends are nodes, else the first failing reason.

    ``source_keys`` and ``target_keys`` are one-column DataFrames of distinct node
    keys; None means that every non-null end is a node, which saves the join.
    Adaptive execution broadcasts a node side once its measured size is small.  It
    splits a hot key otherwise, but only if the keys come from a stored table: an
    aggregation right before the join would fix the partitioning.
    """
    marked = pairs
    for end, mark, keys in (("src", "__s", source_keys), ("dst", "__t", target_keys)):
        if keys is None:
            marked = marked.withColumn(mark, F.lit(True))
            continue
        known = keys.select(F.col(f"`{keys.columns[0]}`").alias(end)).withColumn(mark, F.lit(True))
        marked, known = _aligned(marked, end, known, end)
        marked = marked.join(known, end, "left")
    status = (F.when(F.col("src").isNull(), F.lit("null_source"))
              .when(F.col("__s").isNull(), F.lit("unknown_source"))
              .when(F.col("dst").isNull(), F.lit("null_target"))
              .when(F.col("__t").isNull(), F.lit("unknown_target"))
              .otherwise(F.lit(KEPT)))
    return marked.select("src", "dst", status.alias("status"))


def match_endpoints(pairs: DataFrame, source_keys: DataFrame | None, target_keys: DataFrame | None) -> DataFrame:
    """Keep a pair only if both ends are existing nodes; never creates a node.

    Keys may repeat: a semi-join does not mind, and without a ``distinct`` before it
    a hot key can be split over several tasks.  None means that every non-null end is
    a node.
    """
    for end, keys in (("src", source_keys), ("dst", target_keys)):
        if keys is None:
            pairs = pairs.where(F.col(end).isNotNull())
            continue
        pairs, known = _aligned(pairs, end, keys.select(F.col(f"`{keys.columns[0]}`").alias(end)), end)
        pairs = pairs.join(known, end, "left_semi")
    return pairs.select("src", "dst")


def match_by_property(pairs: DataFrame, source_nodes: DataFrame, source_property: str,
                      source_key: str) -> DataFrame:
    """Resolve the source end on a non-key property: one edge per node carrying that value.

    ``pairs.src`` holds property values; the result's ``src`` holds node keys.
    Null values match nothing.  ``source_nodes`` holds each key once, so distinct
    pairs give distinct edges: the edges, far more than the pairs where many nodes
    share a value, are never shuffled.
    """
    by_value = (source_nodes.where(_c(source_property).isNotNull())
                .select(_c(source_property).alias("__v"), _c(source_key).alias("__k")))
    p = pairs.where(F.col("src").isNotNull()).select(F.col("src").alias("__v"), "dst").distinct()
    return p.join(by_value, "__v", "inner").select(F.col("__k").alias("src"), "dst")


def edge_upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add unseen edges of a later batch; nothing is ever removed."""
    cols = existing.columns
    new = batch.select(*cols).distinct().join(existing, cols, "left_anti")
    return existing.unionByName(new.select(*cols))


def resolve_ends(pairs: DataFrame, side: str, nodes: DataFrame, prop: str, key: str) -> DataFrame:
    """Replace the ``side`` column's property values by the keys of every node carrying them.

    Used when a relationship names a non-key property as an endpoint: a value shared
    by several nodes links each of them.  Pairs whose value no node carries drop out.
    """
    lookup = (nodes.where(_c(prop).isNotNull())
              .select(_c(prop).cast("string").alias("__v"), _c(key).alias("__k")).distinct())
    other = "dst" if side == "src" else "src"
    p = pairs.withColumn("__v", F.col(side).cast("string"))
    return p.join(lookup, "__v").select(F.col("__k").alias(side), other).select("src", "dst").distinct()


def endpoint_values(nodes: DataFrame, prop: str) -> DataFrame:
    """Distinct non-null values of the property an endpoint matches on."""
    return nodes.where(_c(prop).isNotNull()).select(_c(prop).alias("key")).distinct()

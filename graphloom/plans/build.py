"""Mapping-driven graph build: validate, build all nodes, then all edges, into a new snapshot.

The build reads the mapping once on the driver (it is catalog-sized) and then
declares one plan per label and one per relationship.  Nodes are written before
any edge is formed, and edges match their ends against the *written* node
tables, so a lost executor recomputes from stored nodes rather than re-running
every node plan.  Candidate pairs of a relationship are classified once and
written once, partitioned by status: the ``kept`` partition is the edge table and
the others are the dropped pairs with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Mapping, MappingError
from graphloom.operators.edges import (KEPT, candidate_pairs, classify_pairs, edge_upsert, endpoint_values,
                                       resolve_ends)
from graphloom.operators.nodes import entity_nodes, node_upsert
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph

REPORT_SCHEMA = "element string, name string, n_rows bigint, n_dropped bigint"


def check_mapping_against(tables: dict[str, DataFrame], mapping: Mapping) -> None:
    """Fail before any data job when the mapping names a table or column that does not exist."""
    problems = []
    for e in mapping.entities:
        for b in e.bindings:
            cols = tables[b.table].columns if b.table in tables else None
            if cols is None:
                problems.append(f"entity {e.name!r}: unknown table {b.table!r}")
                continue
            for c in (b.key_column, *[c for _, c in b.properties]):
                if c not in cols:
                    problems.append(f"entity {e.name!r}: no column {c!r} in {b.table!r}")
    names = {e.name: (e.key_property, *e.properties) for e in mapping.entities}
    for r in mapping.relationships:
        for ent, prop in ((r.source_entity, r.source_property), (r.target_entity, r.target_property)):
            if ent not in names:
                problems.append(f"relationship {r.name!r}: unknown entity {ent!r}")
            elif prop not in names[ent]:
                problems.append(f"relationship {r.name!r}: entity {ent!r} has no property {prop!r}")
        for t, c in ((r.source_table, r.source_column), (r.target_table, r.target_column)):
            if t not in tables or c not in tables[t].columns:
                problems.append(f"relationship {r.name!r}: no column {c!r} in {t!r}")
        if not r.is_join and r.source_table != r.target_table:
            problems.append(f"relationship {r.name!r}: tables differ and there is no joining condition")
        for sc, tc in r.join_keys:
            for t, c in ((r.source_table, sc), (r.target_table, tc)):
                if t in tables and c not in tables[t].columns:
                    problems.append(f"relationship {r.name!r}: no join column {c!r} in {t!r}")
    if problems:
        raise MappingError("; ".join(problems))


def _null_key_lines(tables: dict[str, DataFrame], mapping: Mapping, label: str) -> DataFrame:
    """One row per line with a null key, over every table bound to ``label``.

    Extract lines that were delivered twice count once; other tables have no line
    numbers, and each of their rows counts.
    """
    frames = []
    for b in mapping.entity(label).bindings:
        rows = tables[b.table].where(F.col(f"`{b.key_column}`").isNull())
        if "line_no" in rows.columns:
            rows = rows.select("extract_file", "line_no").distinct()
        frames.append(rows.select(F.lit(b.table).alias("t")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def classified_edges(pairs: DataFrame, rel, mapping: Mapping, graph: StoredGraph) -> DataFrame:
    """(src, dst, status) for a relationship's candidate pairs against stored nodes.

    An end matches node keys, or, when the relationship names a non-key property,
    that property's values; kept pairs then link every node carrying the value.  An
    end read from a column that itself defines the nodes needs no check.
    """
    ends, known = [], []
    for ent_name, prop, table, column in (
            (rel.source_entity, rel.source_property, rel.source_table, rel.source_column),
            (rel.target_entity, rel.target_property, rel.target_table, rel.target_column)):
        ent = mapping.entity(ent_name)
        nodes = graph.nodes(ent_name)
        by_key = prop == ent.key_property
        ends.append((nodes, prop, ent.key_property, by_key))
        if not by_key:
            known.append(endpoint_values(nodes, prop))
        else:
            known.append(None if ent.defined_by(table, column) else nodes.select(f"`{ent.key_property}`"))
    (sn, sp, sk, s_by_key), (tn, tp, tk, t_by_key) = ends
    status = classify_pairs(pairs, *known)
    if s_by_key and t_by_key:
        return status
    kept = status.where(F.col("status") == KEPT).select("src", "dst")
    if not s_by_key:
        kept = resolve_ends(kept, "src", sn, sp, sk)
    if not t_by_key:
        kept = resolve_ends(kept, "dst", tn, tp, tk)
    dropped = status.where(F.col("status") != KEPT)
    return kept.select(F.col("src").cast("string"), F.col("dst").cast("string"), F.lit(KEPT).alias("status")) \
        .unionByName(dropped.select(F.col("src").cast("string"), F.col("dst").cast("string"), "status"))


def build_graph(spark: SparkSession, tables: dict[str, DataFrame], mapping: Mapping, snapshot: str,
                order_by: dict[str, tuple[str, ...]] | None = None, strict_keys: bool = False) -> DataFrame:
    """Build every node and edge of ``mapping`` into ``snapshot``; return the build report.

    Report rows: (element, name, n_rows, n_dropped) per label and relationship.
    Lines with a null key are dropped and counted; with ``strict_keys`` the build
    fails instead, naming the entity, before anything is written.
    """
    check_mapping_against(tables, mapping)
    if strict_keys:
        for e in mapping.entities:
            if _null_key_lines(tables, mapping, e.name).limit(1).count():
                raise MappingError(f"entity {e.name!r} has lines with a null key")
    w = SnapshotWriter(spark, snapshot)
    for e in mapping.entities:
        w.write_nodes(e.name, e.key_property, entity_nodes(tables, e, order_by))
    stored = StoredGraph(spark, snapshot)
    for r in mapping.relationships:
        w.write_classified_pairs(r.source_entity, r.name, r.target_entity,
                                 classified_edges(candidate_pairs(tables, r), r, mapping, stored))
    w.commit()
    return build_report(spark, tables, mapping, snapshot)


def build_report(spark: SparkSession, tables: dict[str, DataFrame], mapping: Mapping, snapshot: str) -> DataFrame:
    """(element, name, n_rows, n_dropped) counted from the written snapshot."""
    g = StoredGraph(spark, snapshot)
    frames = []

    def tagged(df: DataFrame, element: str, name: str, kept: int) -> DataFrame:
        return df.select(F.lit(element).alias("element"), F.lit(name).alias("name"),
                         F.lit(kept).alias("kept"), F.lit(1 - kept).alias("dropped"))

    for e in mapping.entities:
        frames.append(tagged(g.nodes(e.name), "node", e.name, 1))
        frames.append(tagged(_null_key_lines(tables, mapping, e.name), "node", e.name, 0))
    for r in mapping.relationships:
        frames.append(tagged(g.edges(r.source_entity, r.name, r.target_entity), "edge", r.name, 1))
        frames.append(tagged(g.dropped_pairs(r.source_entity, r.name, r.target_entity), "edge", r.name, 0))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    counts = out.groupBy("element", "name").agg(F.sum("kept").cast("bigint").alias("n_rows"),
                                                F.sum("dropped").cast("bigint").alias("n_dropped"))
    names = spark.createDataFrame([("node", e.name) for e in mapping.entities]
                                  + [("edge", r.name) for r in mapping.relationships], "element string, name string")
    return (names.join(counts, ["element", "name"], "left")
            .select("element", "name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")))


def upsert_graph(spark: SparkSession, stored_snapshot: str, batch_tables: dict[str, DataFrame],
                 mapping: Mapping, snapshot: str) -> StoredGraph:
    """Apply a later batch to a stored graph, writing the result as a new snapshot.

    Nodes are upserted first (new keys inserted, mapped properties overwritten,
    nothing removed).  Edges are formed from the batch rows alone, kept when
    both ends are nodes after the upsert, and added to the stored edges.
    """
    check_mapping_against(batch_tables, mapping)
    old = StoredGraph(spark, stored_snapshot)
    w = SnapshotWriter(spark, snapshot)
    for e in mapping.entities:
        merged = old.nodes(e.name)
        for b in e.bindings:
            single = type(e)(e.name, e.key_property, (b,))
            merged = node_upsert(merged, batch_tables[b.table], single)
        w.write_nodes(e.name, e.key_property, merged)
    new = StoredGraph(spark, snapshot)
    for r in mapping.relationships:
        pairs = classified_edges(candidate_pairs(batch_tables, r), r, mapping, new)
        kept = pairs.where(F.col("status") == KEPT).select("src", "dst")
        w.write_edges(r.source_entity, r.name, r.target_entity,
                      edge_upsert(old.edges(r.source_entity, r.name, r.target_entity), kept))
    w.commit()
    return StoredGraph(spark, snapshot)

"""Lazy composition of node and edge operators for one mapping over one set of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.mapping import Mapping, Relationship
from graphloom.operators.edges import candidate_pairs, classify_pairs, match_endpoints
from graphloom.operators.nodes import entity_nodes
from graphloom.session import materialize


class GraphPlan:
    """Nodes, node keys and edges of a mapping, as DataFrame plans.

    With ``materialize=True`` every edge set is computed once and written to the
    shared work folder the first time it is asked for, so a question that walks
    the same edges several times scans the source tables once per edge type
    instead of once per use.  Node and key sets stay lazy: they are cheap
    one-column projections that Spark prunes and pushes down.
    """

    def __init__(self, tables: dict[str, DataFrame], mapping: Mapping,
                 order_by: dict[str, tuple[str, ...]] | None = None, materialize: bool = False):
        self.tables = tables
        self.mapping = mapping
        self.order_by = order_by or {}
        self.materialize = materialize
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _once(self, kind: str, name: str, build) -> DataFrame:
        """One DataFrame per part, so repeated uses share a plan; edges are written once on request."""
        if (kind, name) not in self._memo:
            df = build()
            self._memo[(kind, name)] = materialize(df, kind) if self.materialize and kind == "edges" else df
        return self._memo[(kind, name)]

    def nodes(self, label: str) -> DataFrame:
        return self._once("nodes", label,
                          lambda: entity_nodes(self.tables, self.mapping.entity(label), self.order_by))

    def keys(self, label: str) -> DataFrame:
        """Distinct non-null keys of a label over every table bound to it."""
        return self._once("keys", label, lambda: self.key_rows(label).distinct())

    def stored_keys(self, label: str) -> DataFrame:
        """``keys``, written once: outer joins to a stored table can split a hot key."""
        return self._once("stored-keys", label, lambda: materialize(self.keys(label), "keys"))

    def key_rows(self, label: str) -> DataFrame:
        """Non-null keys of a label, one for each row that names it: all that a semi-join needs."""
        ent = self.mapping.entity(label)
        frames = [self.tables[b.table].select(F.col(f"`{b.key_column}`").alias("key"))
                  for b in ent.bindings]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.where(F.col("key").isNotNull())

    def relationship(self, name: str) -> Relationship:
        for r in self.mapping.relationships:
            if r.name == name:
                return r
        raise KeyError(name)

    def candidates(self, name: str) -> DataFrame:
        return candidate_pairs(self.tables, self.relationship(name))

    def classified(self, name: str) -> DataFrame:
        r = self.relationship(name)
        return classify_pairs(self.candidates(name), *self._unproven(r, self.stored_keys))

    def _unproven(self, r: Relationship, keys_of) -> list[DataFrame | None]:
        """Keys to check each end against; None where the end's column itself defines the nodes."""
        return [None if self.mapping.entity(entity).defined_by(table, column) else keys_of(entity)
                for entity, table, column in ((r.source_entity, r.source_table, r.source_column),
                                              (r.target_entity, r.target_table, r.target_column))]

    def edges(self, name: str) -> DataFrame:
        """Kept (src, dst) pairs: both ends are nodes of the right labels."""
        return self._once("edges", name, lambda: self._edges(name))

    def _edges(self, name: str) -> DataFrame:
        r = self.relationship(name)
        pairs = self.candidates(name).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        return match_endpoints(pairs, *self._unproven(r, self.key_rows))

    @cached_property
    def labels(self) -> tuple[str, ...]:
        return tuple(e.name for e in self.mapping.entities)

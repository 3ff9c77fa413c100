"""Node operators: project, merge by key, last-line-wins properties, upsert.

A node's identity is (label, key).  When several lines share a key, the latest
line sets every property it maps, nulls included (a later null erases a value),
and a table that does not map a property leaves it alone.  All of it is one
``groupBy(key)`` with ``max_by`` per group of properties: partial aggregation
collapses hot keys on the map side, so a key holding a third of all rows costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.ordering import LINE_ID, LINE_ORDER
from graphloom.mapping import Entity


def node_project(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the mapped columns under their property names and drop the rest."""
    return df.select(*[F.col(f"`{c}`").alias(p) for p, c in columns])


def node_keys(df: DataFrame, key_column: str, alias: str = "key") -> DataFrame:
    """Distinct non-null keys of one column (a key-only entity needs nothing more)."""
    c = F.col(f"`{key_column}`")
    return df.where(c.isNotNull()).select(c.alias(alias)).distinct()


def null_key_lines(df: DataFrame, key_column: str) -> DataFrame:
    """Distinct lines whose key is null: rows a build drops."""
    return (df.where(F.col(f"`{key_column}`").isNull())
            .select(*LINE_ID).distinct())


@dataclass(frozen=True)
class NodeInput:
    """One input of a node build: a DataFrame, its key column, mapped columns, ordering."""

    df: DataFrame
    key_column: str
    properties: tuple[tuple[str, str], ...]  # (property, column)
    # Ordering columns; () for a plain table (values break ties); None for stored
    # nodes that are older than every ordered input.
    order_by: tuple[str, ...] | None = LINE_ORDER


def _order_types(inputs: Sequence[NodeInput]) -> list[T.DataType]:
    for i in inputs:
        if i.order_by:
            return [i.df.schema[c].dataType for c in i.order_by]
    return []


def build_nodes(inputs: Sequence[NodeInput], key_property: str,
                properties: Sequence[str] | None = None) -> DataFrame:
    """Merge inputs into one row per distinct non-null key.

    Inputs are in precedence order: a later input wins every property it maps
    when it holds the key; within an input the latest line (by ``order_by``)
    wins.  An input that does not map a property leaves it to earlier inputs.
    Returns ``key_property`` followed by ``properties``.
    """
    if properties is None:
        properties = []
        for i in inputs:
            for p, _ in i.properties:
                if p not in properties:
                    properties.append(p)
    properties = list(properties)
    if not properties:
        keys = None
        for i in inputs:
            k = i.df.where(F.col(f"`{i.key_column}`").isNotNull()).select(
                F.col(f"`{i.key_column}`").alias(key_property))
            keys = k if keys is None else keys.unionByName(k)
        return keys.distinct()

    otypes = _order_types(inputs)
    ptypes: dict[str, T.DataType] = {}
    for i in inputs:
        for p, c in i.properties:
            ptypes.setdefault(p, i.df.schema[c].dataType)

    # Properties mapped by the same set of inputs share one ordering and one max_by.
    signature = {p: tuple(idx for idx, i in enumerate(inputs) if p in dict(i.properties))
                 for p in properties}
    groups: dict[tuple[int, ...], list[str]] = {}
    for p in properties:
        groups.setdefault(signature[p], []).append(p)
    group_list = list(groups.items())

    # Inputs without ordering columns (plain tables) break ties on their values, so
    # the winner never depends on partitioning.
    needs_tie = any(i.order_by == () for i in inputs)
    frames = []
    for idx, i in enumerate(inputs):
        mapped = dict(i.properties)
        fields = [F.lit(idx).alias("_rank")]
        if i.order_by:
            fields += [F.col(f"`{c}`").alias(f"_o{n}") for n, c in enumerate(i.order_by)]
        else:
            fields += [F.lit(None).cast(t).alias(f"_o{n}") for n, t in enumerate(otypes)]
        if needs_tie:
            fields.append(F.to_json(F.struct(*[F.col(f"`{c}`") for _, c in i.properties])).alias("_tie"))
        ordering = F.struct(*fields)
        cols = [F.col(f"`{i.key_column}`").alias("__key")]
        for g, (members, props) in enumerate(group_list):
            cols.append(F.when(F.lit(idx in members), ordering).alias(f"__o{g}"))
        for p in properties:
            if p in mapped:
                cols.append(F.col(f"`{mapped[p]}`").cast(ptypes[p]).alias(p))
            else:
                cols.append(F.lit(None).cast(ptypes[p]).alias(p))
        frames.append(i.df.select(*cols))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    union = union.where(F.col("__key").isNotNull())
    aggs = [F.max_by(F.struct(*[F.col(f"`{p}`") for p in props]), F.col(f"__o{g}")).alias(f"__v{g}")
            for g, (_, props) in enumerate(group_list)]
    merged = union.groupBy("__key").agg(*aggs)
    out = [F.col("__key").alias(key_property)]
    for g, (_, props) in enumerate(group_list):
        out += [F.col(f"__v{g}")[p].alias(p) for p in props]
    return merged.select(*out).select(key_property, *properties)


def entity_nodes(tables: dict[str, DataFrame], entity: Entity,
                 order_by: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Nodes of one mapped entity over its bound tables, in binding order."""
    inputs = []
    for b in entity.bindings:
        df = tables[b.table]
        default = LINE_ORDER if all(c in df.columns for c in LINE_ORDER) else ()
        ob = (order_by or {}).get(b.table, default)
        inputs.append(NodeInput(df, b.key_column, b.properties, ob))
    return build_nodes(inputs, entity.key_property, list(entity.properties))


def node_upsert(existing: DataFrame, batch: DataFrame, entity: Entity,
                batch_binding_columns: Sequence[tuple[str, str]] | None = None,
                order_by: tuple[str, ...] = LINE_ORDER) -> DataFrame:
    """Apply a later batch to stored nodes.

    New keys are inserted; for keys in the batch the properties the batch maps
    are overwritten by its latest line (nulls included); every other property
    and every other node is kept.  Applying the same batch twice gives the same
    result.
    """
    key = entity.key_property
    props = list(existing.columns)
    props.remove(key)
    stored = NodeInput(existing, key, tuple((p, p) for p in props), None)
    b = entity.bindings[0]
    mapped = tuple(batch_binding_columns) if batch_binding_columns is not None else b.properties
    fresh = NodeInput(batch, b.key_column, mapped, order_by)
    return build_nodes([stored, fresh], key, props)


def uniform_nodes(label: str, nodes: DataFrame, key_property: str) -> DataFrame:
    """(label, node_key) rows with the key as text."""
    return nodes.select(F.lit(label).alias("label"), F.col(key_property).cast("string").alias("node_key"))


def uniform_properties(label: str, nodes: DataFrame, key_property: str) -> DataFrame:
    """(label, node_key, property, value) for every non-null property, as text."""
    props = [c for c in nodes.columns if c != key_property]
    if not props:
        return nodes.sparkSession.createDataFrame(
            [], "label string, node_key string, property string, value string")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("property"), F.col(f"`{p}`").cast("string").alias("value"))
        for p in props]))
    return (nodes.select(F.col(key_property).cast("string").alias("node_key"), stacked.alias("kv"))
            .select(F.lit(label).alias("label"), "node_key", "kv.property", "kv.value")
            .where(F.col("value").isNotNull()))

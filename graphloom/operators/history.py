"""The history of a mapped graph: from when until when each property value and each edge held.

The graph at a time is the one that a build makes from the lines extracted up to then.  Lines of one node are first
reduced to one row for each extract time, so a node named by a third of all lines has as many rows as there are extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.mapping import Entity, Mapping, MappingError, Relationship


def _text(column: str) -> Column:
    return F.col(f"`{column}`").cast("string")


def first_seen(tables: dict[str, DataFrame], entity: Entity) -> DataFrame:
    """(node_key, valid_from): the time from which each node of an entity exists."""
    lines = [tables[b.table].select(_text(b.key_column).alias("node_key"), "extract_ts") for b in entity.bindings]
    return (reduce(DataFrame.union, lines).where("node_key is not null")
            .groupBy("node_key").agg(F.min("extract_ts").alias("valid_from")))


def property_history(tables: dict[str, DataFrame], entity: Entity) -> DataFrame:
    """(node_key, property, value, valid_from, valid_to): one row for each longest span with one value, null being one.

    The span that still holds has no ``valid_to``.  Of several tables that map a property, the last one in the mapping
    that names the node gives its value, as in a build.
    """
    if not entity.properties:
        raise MappingError(f"entity {entity.name!r} has no property besides its key")
    lines = [tables[b.table].select(
        _text(b.key_column).alias("node_key"), "extract_ts", F.struct("extract_file", "line_no").alias(f"order{i}"),
        F.struct(F.lit(True).alias("present"), F.struct(*[_text(c).alias(f"p{entity.properties.index(p)}")
                                                          for p, c in b.properties] or [F.lit(0)]).alias("of")).alias(f"line{i}"))
        for i, b in enumerate(entity.bindings)]
    numbers = range(len(lines))
    moments = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), lines).where("node_key is not null")
               .groupBy("node_key", "extract_ts").agg(*[F.max_by(f"line{i}", f"order{i}").alias(f"line{i}") for i in numbers]))
    so_far = Window.partitionBy("node_key").orderBy("extract_ts")
    known = moments.select("node_key", "extract_ts", *[
        F.last(f"line{i}", ignorenulls=True).over(so_far).alias(f"line{i}") for i in numbers])

    def value(n: int, name: str) -> Column:
        out = F.lit(None).cast("string")
        for i, b in enumerate(entity.bindings):
            if name in dict(b.properties):
                out = F.when(F.col(f"line{i}.present"), F.col(f"line{i}.of.p{n}")).otherwise(out)
        return F.struct(F.lit(name).alias("property"), out.alias("value"))

    values = known.select("node_key", "extract_ts", F.inline(F.array(
        *[value(n, p) for n, p in enumerate(entity.properties)])))
    in_time = Window.partitionBy("node_key", "property").orderBy("extract_ts")
    changes = values.withColumn("same", F.lag("extract_ts").over(in_time).isNotNull()
                                & F.col("value").eqNullSafe(F.lag("value").over(in_time))).where("not same")
    return changes.select("node_key", "property", "value", F.col("extract_ts").alias("valid_from"),
                          F.lead("extract_ts").over(in_time).alias("valid_to"))


def edge_history(tables: dict[str, DataFrame], mapping: Mapping, rel: Relationship, nodes: dict[str, DataFrame]) -> DataFrame:
    """(src, dst, valid_from) of each edge: the first time at which its pair and both its nodes are known.

    ``nodes`` gives :func:`first_seen` of each label.  Join columns are compared as text.
    """
    ends = ((rel.source_entity, rel.source_property, rel.source_table, rel.source_column, "src"),
            (rel.target_entity, rel.target_property, rel.target_table, rel.target_column, "dst"))
    if any(mapping.entity(entity).key_property != prop for entity, prop, *_ in ends):
        raise MappingError(f"relationship {rel.name!r} has an end that is not a node key")
    if not rel.is_join and rel.source_table != rel.target_table:
        raise MappingError(f"relationship {rel.name!r} spans two tables but has no joining condition")
    if rel.is_join:
        on = [f"on{i}" for i in range(len(rel.join_keys))]
        sides = []
        for side, (_, _, table, column, end) in enumerate(ends):
            rows = tables[table].select(*[_text(k[side]).alias(o) for k, o in zip(rel.join_keys, on)],
                                        _text(column).alias(end), "extract_ts").dropna()
            sides.append(rows.groupBy(*on, end).agg(F.min("extract_ts").alias(f"{end}_ts")))
        pairs = sides[0].join(sides[1], on).select("src", "dst", F.greatest("src_ts", "dst_ts").alias("extract_ts"))
    else:
        pairs = tables[rel.source_table].select(
            _text(rel.source_column).alias("src"), _text(rel.target_column).alias("dst"), "extract_ts").dropna()
    pairs = pairs.groupBy("src", "dst").agg(F.min("extract_ts").alias("valid_from"))
    for entity, _, table, column, end in ends:
        # A column that defines the nodes names them no earlier than the pair.
        if not mapping.entity(entity).defined_by(table, column):
            known = nodes[entity].select(F.col("node_key").alias(end), F.col("valid_from").alias("known_from"))
            pairs = pairs.join(known, end).select("src", "dst", F.greatest("valid_from", "known_from").alias("valid_from"))
    return pairs

"""Mapping documents and the metagraph.

Mapping documents are JSON bodies in a table (one row per document).  They are
parsed on executors into two flat tables::

    bindings(doc_id, domain, version, entity, property, is_key, source_table, source_column)
    relationships(doc_id, domain, version, relationship, source_*, target_*, join_condition, join_keys)

The metagraph stores the merged mapping as six tables: ENTITY, PROPERTY and
HAS_PROPERTY for entities; RELATIONSHIP, CONNECTS_FROM and CONNECTS_TO for
relationships.  Merging only adds: a rebound property keeps both bindings.  A
relationship is identified by its whole row, so two relationships sharing a
name never pair each other's ends when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.json_docs import (entity_doc_status, join_keys, no_join, normalized_condition,
                                           relationship_doc_status)
from graphloom.sources.graph_store import StoredGraph

BINDING_COLUMNS = ("entity", "property", "is_key", "source_table", "source_column")
RELATIONSHIP_COLUMNS = ("relationship", "source_entity", "source_property", "source_table", "source_column",
                        "target_entity", "target_property", "target_table", "target_column")


def flatten_entity_docs(docs: DataFrame) -> DataFrame:
    """One row per property binding of every entity of every readable entities document."""
    return placed_bindings(docs).drop("place")


def placed_bindings(docs: DataFrame) -> DataFrame:
    """``flatten_entity_docs`` with each binding's ``place`` in its document: the entity's and the property's number."""
    parsed, reason = entity_doc_status(F.col("body"))
    ok = (docs.where(F.col("kind") == "entities")
          .select("doc_id", "domain", "version", parsed.alias("doc"), reason.alias("reason"))
          .where(F.col("reason").isNull()))
    ents = ok.select("doc_id", "domain", "version", F.posexplode("doc.entities").alias("i", "e"))
    props = ents.select("doc_id", "domain", "version", F.col("e.entity").alias("entity"), "i",
                        F.posexplode("e.properties").alias("j", "p"))
    return props.select("doc_id", "domain", "version", "entity",
                        F.col("p.property").alias("property"), F.col("p.is_key_property").alias("is_key"),
                        F.col("p.mapping_table").alias("source_table"),
                        F.col("p.mapping_column").alias("source_column"), F.struct("i", "j").alias("place"))


def flatten_relationship_docs(docs: DataFrame) -> DataFrame:
    """One row per relationship entry of every readable relationships document.

    ``join_condition`` keeps the text as given; ``join_keys`` holds it parsed into
    (source_column, target_column) pairs, empty for no join.
    """
    parsed, reason = relationship_doc_status(F.col("body"))
    ok = (docs.where(F.col("kind") == "relationships")
          .select("doc_id", "domain", "version", parsed.alias("doc"), reason.alias("reason"))
          .where(F.col("reason").isNull()))
    rels = ok.select("doc_id", "domain", "version", F.explode("doc.relationships").alias("r"))
    return rels.select(
        "doc_id", "domain", "version",
        F.col("r.relationship").alias("relationship"),
        F.col("r.source_entity").alias("source_entity"), F.col("r.source_property").alias("source_property"),
        F.col("r.source_mapping_table").alias("source_table"),
        F.col("r.source_mapping_column").alias("source_column"),
        F.col("r.target_entity").alias("target_entity"), F.col("r.target_property").alias("target_property"),
        F.col("r.target_mapping_table").alias("target_table"),
        F.col("r.target_mapping_column").alias("target_column"),
        F.col("r.joining_condition").alias("join_condition"),
        join_keys(F.col("r.joining_condition"), F.col("r.source_mapping_table")).alias("join_keys"))


def unreadable_docs(docs: DataFrame) -> DataFrame:
    """Documents a build must never use, with the reason: null_body, invalid_json or bad_shape."""
    _, ent_reason = entity_doc_status(F.col("body"))
    _, rel_reason = relationship_doc_status(F.col("body"))
    reason = (F.when(F.col("kind") == "entities", ent_reason)
              .when(F.col("kind") == "relationships", rel_reason)
              .when(F.col("body").isNull(), F.lit("null_body"))
              .otherwise(F.lit("bad_shape")))
    return (docs.select("doc_id", "domain", "kind", "version", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def merge_bindings(bindings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """HAS_PROPERTY: distinct (domain, entity, property, is_key, source_table, source_column).

    Additive: the result of merging in any order, or merging a document twice, is the same.
    """
    new = bindings.select("domain", *BINDING_COLUMNS)
    if existing is not None:
        new = existing.select("domain", *BINDING_COLUMNS).unionByName(new)
    return new.distinct()


def relationship_rows(rels: DataFrame) -> DataFrame:
    """Distinct relationship rows with the condition normalised (null for no join).

    Of several spellings of one condition, ``condition_text`` keeps the first in text order.
    """
    return (rels.select("domain", *RELATIONSHIP_COLUMNS,
                        normalized_condition(F.col("join_condition")).alias("join_condition"),
                        F.when(no_join(F.col("join_condition")), F.lit(None).cast("string"))
                        .otherwise(F.col("join_condition")).alias("condition_text"))
            .groupBy("domain", *RELATIONSHIP_COLUMNS, "join_condition")
            .agg(F.min("condition_text").alias("condition_text")))


def merge_relationships(rels: DataFrame, entities: DataFrame, existing: DataFrame | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Relationships whose two entities are known in their domain, and those left out.

    ``entities`` holds (domain, entity).  Returns (kept, left_out) relationship rows.
    """
    rows = relationship_rows(rels)
    if existing is not None:
        rows = existing.unionByName(rows).dropDuplicates(["domain", *RELATIONSHIP_COLUMNS, "join_condition"])
    src = entities.select("domain", F.col("entity").alias("source_entity")).distinct().withColumn("_s", F.lit(True))
    dst = entities.select("domain", F.col("entity").alias("target_entity")).distinct().withColumn("_t", F.lit(True))
    marked = rows.join(src, ["domain", "source_entity"], "left").join(dst, ["domain", "target_entity"], "left")
    known = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    return marked.where(known).select(*rows.columns), marked.where(~known).select(*rows.columns)


def relationship_id() -> F.Column:
    """Identity of a relationship row: a hash of the whole row."""
    return F.sha2(F.to_json(F.struct("domain", *RELATIONSHIP_COLUMNS, "join_condition")), 256)


def metagraph_tables(has_property: DataFrame, relationships: DataFrame) -> dict[str, DataFrame]:
    """The six metagraph tables from merged bindings and kept relationship rows."""
    rel = relationships.withColumn("id", relationship_id())
    return {
        "ENTITY": has_property.select("domain", F.col("entity").alias("name")).distinct(),
        "PROPERTY": has_property.select("domain", F.col("property").alias("name")).distinct(),
        "HAS_PROPERTY": has_property,
        "RELATIONSHIP": rel.select("domain", "id", F.col("relationship").alias("name"), "join_condition",
                                   "condition_text"),
        "CONNECTS_FROM": rel.select("domain", "id", F.col("source_entity").alias("entity"),
                                    F.col("source_property").alias("property"),
                                    F.col("source_table").alias("source_table"),
                                    F.col("source_column").alias("source_column")),
        "CONNECTS_TO": rel.select("domain", "id", F.col("target_entity").alias("entity"),
                                  F.col("target_property").alias("property"),
                                  F.col("target_table").alias("target_table"),
                                  F.col("target_column").alias("target_column")),
    }


def relationship_config(relationship: DataFrame, connects_from: DataFrame, connects_to: DataFrame) -> DataFrame:
    """Ten-column relationship rows read back along ENTITY <- RELATIONSHIP -> ENTITY by id."""
    f = connects_from.select("id", F.col("entity").alias("source_entity"),
                             F.col("property").alias("source_property"), "source_table", "source_column")
    t = connects_to.select("id", F.col("entity").alias("target_entity"),
                           F.col("property").alias("target_property"), "target_table", "target_column")
    r = relationship.select("id", F.col("name").alias("relationship"),
                            F.col("condition_text").alias("joining_condition"))
    return r.join(f, "id").join(t, "id").select("relationship", "source_entity", "source_property", "source_table",
                                                "source_column", "target_entity", "target_property", "target_table",
                                                "target_column", "joining_condition")


def stored_relationships(metagraph: StoredGraph) -> DataFrame:
    """The relationship rows of a stored metagraph, as ``relationship_rows`` gives them."""
    ends = {end: metagraph.table(table).select("id", *[F.col(c).alias(f"{end}_{c.removeprefix(f'{end}_')}")
                                                       for c in ("entity", "property", f"{end}_table", f"{end}_column")])
            for end, table in (("source", "CONNECTS_FROM"), ("target", "CONNECTS_TO"))}
    return (metagraph.table("RELATIONSHIP").withColumnRenamed("name", "relationship")
            .join(ends["source"], "id").join(ends["target"], "id")
            .select("domain", *RELATIONSHIP_COLUMNS, "join_condition", "condition_text"))


def entity_bindings_for_table(has_property: DataFrame, table: str) -> DataFrame:
    """(entity, property, is_key, source_column) bound to one source table."""
    return (has_property.where(F.col("source_table") == F.lit(table))
            .select("entity", "property", "is_key", "source_column").distinct())


def entity_config_violations(bindings: DataFrame) -> DataFrame:
    """(source_table, entity, problem) where a table binds two keys or a property to two columns."""
    keys = (bindings.where(F.col("is_key")).groupBy("source_table", "entity")
            .agg(F.count_distinct("property").alias("n")).where(F.col("n") > 1)
            .select("source_table", "entity", F.lit("several key properties").alias("problem")))
    cols = (bindings.groupBy("source_table", "entity", "property")
            .agg(F.count_distinct("source_column").alias("n")).where(F.col("n") > 1)
            .select("source_table", "entity", F.concat(F.lit("property "), F.col("property"),
                                                       F.lit(" bound to several columns")).alias("problem")))
    return keys.unionByName(cols)


def entity_config(bindings: DataFrame) -> DataFrame:
    """Per (source_table, entity): property-to-column map and key property (null if none)."""
    distinct = bindings.select(*BINDING_COLUMNS).distinct()
    return distinct.groupBy("source_table", "entity").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("property", "source_column")))).alias("properties"),
        F.max(F.when(F.col("is_key"), F.col("property"))).alias("key_property"))

"""Mapping-document and metagraph jobs.

Documents are read from the ``mapping_docs`` table (doc_id, domain, kind, version,
created_ts, body).  Parsing and merging run as DataFrame plans; only the final
mapping of one domain and version (a few dozen rows) is collected to drive a build.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Mapping, MappingError, Relationship, entities_from_bindings
from graphloom.operators import metagraph as mg
from graphloom.operators.validate import validate_data, validate_structure
from graphloom.session import new_run_dir
from graphloom.sources.extracts import (HOSPITAL_TABLES, MAPPING_TABLE, UNIVERSITY_TABLES,
                                        catalog_table_schemas, distinct_lines, read_table, read_tables)
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MAPPING_TABLE)


def mapping_rows(docs: DataFrame, domain: str, version: int | None = None) -> tuple[list, list]:
    """Distinct binding rows and relationship rows of a domain (and version), collected once.

    Both lists are catalog-sized: a mapping grows with columns, never with data rows.  Bindings
    keep the order in which the documents give them, earlier versions first.
    """
    b = mg.placed_bindings(docs).where(F.col("domain") == domain)
    r = mg.flatten_relationship_docs(docs).where(F.col("domain") == domain)
    if version is not None:
        b = b.where(F.col("version") == version)
        r = r.where(F.col("version") == version)
    bindings = (b.groupBy(*mg.BINDING_COLUMNS).agg(F.min(F.struct("version", "place")).alias("at"))
                .orderBy("at", *mg.BINDING_COLUMNS).drop("at").collect())
    rels = (mg.relationship_rows(r).withColumn("join_keys", _join_keys_of_normalized())
            .drop("domain").collect())
    return bindings, rels


def bindings_frame(spark: SparkSession, bindings: list) -> DataFrame:
    return spark.createDataFrame([tuple(x) for x in bindings],
                                 "entity string, property string, is_key boolean, source_table string, "
                                 "source_column string")


def relationships_frame(spark: SparkSession, rels: list) -> DataFrame:
    cols = (*mg.RELATIONSHIP_COLUMNS, "join_condition")
    return spark.createDataFrame([tuple(x[c] for c in cols) for x in rels],
                                 ", ".join(f"{c} string" for c in cols))


def mapping_from_rows(bindings: list, rels: list, table_order: Sequence[str] = ()) -> Mapping:
    """Assemble a :class:`Mapping`; raises :class:`MappingError` naming a badly keyed entity."""
    entities = entities_from_bindings([tuple(x) for x in bindings], tuple(table_order))
    out = []
    for x in sorted(rels, key=lambda x: (x["relationship"], x["source_entity"], x["target_entity"])):
        keys = tuple((k["source_column"], k["target_column"]) for k in x["join_keys"])
        out.append(Relationship(x["relationship"], x["source_entity"], x["source_property"], x["source_table"],
                                x["source_column"], x["target_entity"], x["target_property"], x["target_table"],
                                x["target_column"], keys))
    return Mapping(entities, tuple(out))


def load_mapping(docs: DataFrame, domain: str, version: int, table_order: Sequence[str] = ()) -> Mapping:
    """The mapping of one domain and version, assembled on the driver.

    Raises :class:`MappingError` naming the entity when a table binds no key or
    several keys, or a property to several columns.
    """
    bindings, rels = mapping_rows(docs, domain, version)
    return mapping_from_rows(bindings, rels, table_order)


def _join_keys_of_normalized():
    from graphloom.functions.json_docs import join_keys
    return join_keys(F.col("condition_text"), F.col("source_table"))


def flatten_entity_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity documents as flat binding rows tagged with their document."""
    return mg.flatten_entity_docs(_docs(spark, data_dir))


_FENCE = r"(?s)^\s*```[A-Za-z0-9_-]*\s*\n?(.*?)\n?\s*```\s*$"
_TEXT = f"CASE WHEN regexp_matches(body, '{_FENCE}') THEN regexp_extract(body, '{_FENCE}', 1) ELSE body END"
_ENTITY_SHAPE = ('{"entities":[{"entity":"VARCHAR","properties":[{"property":"VARCHAR",'
                 '"is_key_property":"BOOLEAN","mapping_table":"VARCHAR","mapping_column":"VARCHAR"}]}]}')
_READABLE_ENTITY_DOCS = f"""
SELECT doc_id, domain, version, json_transform(t, '{_ENTITY_SHAPE}') AS j
FROM (SELECT *, {_TEXT} AS t FROM mapping_docs WHERE kind = 'entities' AND body IS NOT NULL)
WHERE json_valid(t) AND json_type(t, '$.entities') = 'ARRAY'
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(t, '$.entities[*]')) AS e)
                  WHERE json_type(e, '$.entity') IS DISTINCT FROM 'VARCHAR'
                     OR json_type(e, '$.properties') IS DISTINCT FROM 'ARRAY'
                     OR EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(e, '$.properties[*]')) AS p)
                                WHERE json_type(p, '$.property') IS DISTINCT FROM 'VARCHAR'
                                   OR json_type(p, '$.is_key_property') IS DISTINCT FROM 'BOOLEAN'
                                   OR json_type(p, '$.mapping_table') IS DISTINCT FROM 'VARCHAR'
                                   OR json_type(p, '$.mapping_column') IS DISTINCT FROM 'VARCHAR'))
"""
_FLAT_BINDINGS = f"""
SELECT doc_id, domain, version, e.entity AS entity, p.property AS property, p.is_key_property AS is_key,
       p.mapping_table AS source_table, p.mapping_column AS source_column
FROM (SELECT doc_id, domain, version, unnest(j.entities) AS e FROM ({_READABLE_ENTITY_DOCS})),
     LATERAL (SELECT unnest(e.properties) AS p)
"""
FLATTEN_ENTITY_DOCS_SQL = _FLAT_BINDINGS


def flatten_relationship_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship documents as flat rows with the join condition parsed into column pairs."""
    return mg.flatten_relationship_docs(_docs(spark, data_dir)).drop("join_condition")


def unreadable_mapping_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cannot be read, with the reason; written to a quarantine table."""
    bad = mg.unreadable_docs(_docs(spark, data_dir))
    run = new_run_dir(spark, "quarantine")
    w = SnapshotWriter(spark, run)
    w.write_table("mapping_docs", bad)
    w.commit()
    return StoredGraph(spark, run).table("mapping_docs")


UNREADABLE_MAPPING_DOCS_SQL = f"""
SELECT doc_id, domain, kind, version,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid({_TEXT}) THEN 'invalid_json'
       ELSE 'bad_shape' END AS reason
FROM mapping_docs
WHERE body IS NULL OR NOT json_valid({_TEXT})
   OR (kind = 'entities' AND doc_id NOT IN (SELECT doc_id FROM ({_READABLE_ENTITY_DOCS})))
   OR (kind = 'relationships' AND json_type({_TEXT}, '$.relationships') IS DISTINCT FROM 'ARRAY')
"""


def _has_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.merge_bindings(mg.flatten_entity_docs(_docs(spark, data_dir)))


def metagraph_has_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable entity documents merged additively into ENTITY, PROPERTY and HAS_PROPERTY."""
    hp = _has_property(spark, data_dir)
    tables = mg.metagraph_tables(hp, mg.relationship_rows(mg.flatten_relationship_docs(_docs(spark, data_dir)))
                                 .limit(0))
    run = new_run_dir(spark, "metagraph")
    w = SnapshotWriter(spark, run)
    for name in ("ENTITY", "PROPERTY", "HAS_PROPERTY"):
        w.write_table(name, tables[name])
    w.commit()
    return StoredGraph(spark, run).table("HAS_PROPERTY")


METAGRAPH_HAS_PROPERTY_SQL = f"""
SELECT DISTINCT domain, entity, property, is_key, source_table, source_column FROM ({_FLAT_BINDINGS})
"""


def _store(spark: SparkSession, docs: DataFrame) -> tuple[str, DataFrame]:
    """Merge every readable document into the six metagraph tables under a new folder."""
    hp = mg.merge_bindings(mg.flatten_entity_docs(docs))
    kept, left_out = mg.merge_relationships(mg.flatten_relationship_docs(docs), hp.select("domain", "entity"))
    tables = mg.metagraph_tables(hp, kept)
    run = new_run_dir(spark, "metagraph")
    w = SnapshotWriter(spark, run)
    for name, df in tables.items():
        w.write_table(name, df)
    w.write_table("left_out_relationships", left_out)
    w.write_table("skipped_documents", mg.unreadable_docs(docs))
    w.commit()
    return run, left_out


def metagraph_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship rows merged into the metagraph; those naming an unknown entity are reported aside."""
    run, _ = _store(spark, _docs(spark, data_dir))
    g = StoredGraph(spark, run)
    rel = g.table("RELATIONSHIP")
    f = g.table("CONNECTS_FROM").select("id", F.col("entity").alias("source_entity"),
                                        F.col("property").alias("source_property"), "source_table", "source_column")
    t = g.table("CONNECTS_TO").select("id", F.col("entity").alias("target_entity"),
                                      F.col("property").alias("target_property"), "target_table", "target_column")
    return rel.join(f, "id").join(t, "id").select(
        "domain", F.col("name").alias("relationship"), "source_entity", "source_property", "source_table",
        "source_column", "target_entity", "target_property", "target_table", "target_column", "join_condition")


def store_metagraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of metagraph elements per domain after merging every readable document."""
    run, _ = _store(spark, _docs(spark, data_dir))
    g = StoredGraph(spark, run)
    frames = [g.table(name).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
              .select("domain", F.lit(name).alias("element_type"), "n")
              for name in ("ENTITY", "PROPERTY", "HAS_PROPERTY", "RELATIONSHIP", "CONNECTS_FROM", "CONNECTS_TO")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def entity_bindings_for_table(spark: SparkSession, data_dir: str, table: str = "patient_visits") -> DataFrame:
    """Entities, properties and key flags bound to one source table, read from the metagraph."""
    return mg.entity_bindings_for_table(_has_property(spark, data_dir), table)


ENTITY_BINDINGS_FOR_TABLE_SQL = f"""
SELECT DISTINCT entity, property, is_key, source_column FROM ({_FLAT_BINDINGS})
WHERE source_table = 'patient_visits'
"""


def entity_config_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-to-column map and key property per (table, entity) of the version-1 documents.

    Fails naming the entity when a table binds two key properties or one
    property to two columns.
    """
    b = mg.flatten_entity_docs(_docs(spark, data_dir)).where(F.col("version") == 1)
    bad = mg.entity_config_violations(b.select(*mg.BINDING_COLUMNS).distinct()).collect()
    if bad:
        x = bad[0]
        raise MappingError(f"entity {x['entity']!r} in table {x['source_table']!r}: {x['problem']}")
    return mg.entity_config(b).select("source_table", "entity", "properties", "key_property")


ENTITY_CONFIG_PER_TABLE_SQL = f"""
SELECT source_table, entity, map_from_entries(list((property, source_column))) AS properties,
       max(property) FILTER (WHERE is_key) AS key_property
FROM (SELECT DISTINCT entity, property, is_key, source_table, source_column FROM ({_FLAT_BINDINGS})
      WHERE version = 1)
GROUP BY source_table, entity
"""


def relationship_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-1 relationships of both domains stored in a metagraph and read back as ten columns."""
    docs = _docs(spark, data_dir).where(F.col("version") == 1)
    run, _ = _store(spark, docs)
    g = StoredGraph(spark, run)
    return mg.relationship_config(g.table("RELATIONSHIP"), g.table("CONNECTS_FROM"), g.table("CONNECTS_TO"))


def mapping_version_diff(spark: SparkSession, data_dir: str, domain: str = "hospital",
                         old_version: int = 1, new_version: int = 2) -> DataFrame:
    """Entity bindings added or removed between two versions of a domain's mapping."""
    b = mg.flatten_entity_docs(_docs(spark, data_dir)).where(F.col("domain") == domain)
    old = b.where(F.col("version") == old_version).select(*mg.BINDING_COLUMNS).distinct()
    new = b.where(F.col("version") == new_version).select(*mg.BINDING_COLUMNS).distinct()
    added = new.join(old, list(mg.BINDING_COLUMNS), "left_anti").withColumn("change", F.lit("added"))
    removed = old.join(new, list(mg.BINDING_COLUMNS), "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("change", *mg.BINDING_COLUMNS)


MAPPING_VERSION_DIFF_SQL = f"""
WITH b AS (SELECT DISTINCT version, entity, property, is_key, source_table, source_column
           FROM ({_FLAT_BINDINGS}) WHERE domain = 'hospital'),
o AS (SELECT entity, property, is_key, source_table, source_column FROM b WHERE version = 1),
n AS (SELECT entity, property, is_key, source_table, source_column FROM b WHERE version = 2)
SELECT 'added' AS change, * FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""


def catalog_frame(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame(catalog_table_schemas(tables),
                                 "table_name string, ordinal int, column_name string, data_type string")


def validated_mapping(spark: SparkSession, data_dir: str, domain: str, version: int,
                      tables: dict[str, DataFrame]) -> Mapping:
    """Validate one version of a domain's documents against the tables' catalog, then load it.

    The documents are parsed once; validation runs over the collected
    (catalog-sized) rows, and a blocking violation raises before any data job.
    """
    return checked_mapping(spark, *mapping_rows(_docs(spark, data_dir), domain, version), tables)


def checked_mapping(spark: SparkSession, bindings: list, rels: list, tables: dict[str, DataFrame]) -> Mapping:
    """The mapping of collected rows; a blocking fault against the tables' catalog raises ``MappingError``."""
    blocking = (validate_structure(bindings_frame(spark, bindings), relationships_frame(spark, rels),
                                   catalog_frame(spark, tables))
                .where(F.col("severity") == "blocking").collect())
    if blocking:
        raise MappingError("; ".join(f"{r['rule']} on {r['subject']} ({r['n_violations']})" for r in blocking))
    return mapping_from_rows(bindings, rels, tuple(tables))


def stored_mapping(metagraph: StoredGraph, domain: str, tables: dict[str, DataFrame]) -> Mapping:
    """The mapping that a stored metagraph holds for a domain, checked against the tables it is to be built from."""
    bindings = metagraph.table("HAS_PROPERTY").where(F.col("domain") == domain).select(*mg.BINDING_COLUMNS)
    rels = (mg.stored_relationships(metagraph).where(F.col("domain") == domain)
            .withColumn("join_keys", _join_keys_of_normalized()))
    return checked_mapping(metagraph.spark, bindings.collect(), rels.collect(), tables)


def validate_mapping_structure(spark: SparkSession, data_dir: str, domain: str = "hospital") -> DataFrame:
    """Rule violations of a domain's merged mapping (all versions) against the catalog.

    Documents are parsed once and their catalog-sized rows collected; the rules
    run over those rows.
    """
    bindings, rels = mapping_rows(_docs(spark, data_dir), domain)
    catalog = catalog_frame(spark, read_tables(spark, data_dir, HOSPITAL_TABLES if domain == "hospital"
                                               else ("professor_records", "course_records")))
    return validate_structure(bindings_frame(spark, bindings), relationships_frame(spark, rels), catalog)


def validate_mapping_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-1 hospital mapping against the data: null keys, undetermined properties, unresolved pairs."""
    tables = read_tables(spark, data_dir, HOSPITAL_TABLES)
    mapping = load_mapping(_docs(spark, data_dir), "hospital", 1, tuple(HOSPITAL_TABLES))
    return validate_data(tables, mapping)


def _null_key_sql(entity: str, table: str, key: str) -> str:
    return (f"SELECT 'null_key' AS rule, '{entity}' AS subject, '{table}' AS detail, count(*) AS n_violations "
            f"FROM (SELECT DISTINCT extract_file, line_no FROM {table} WHERE {key} IS NULL)")


def _undetermined_sql(entity: str, table: str, key: str, prop: str, column: str) -> str:
    return (f"SELECT 'not_determined', '{entity}', '{prop}', count(*) FILTER (WHERE n > 1) FROM "
            f"(SELECT {key}, count(DISTINCT coalesce({column}, chr(0) || 'null')) AS n FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY {key})")


def _unresolved_sql(rel: str, cand: str, src: str, dst: str) -> str:
    return (f"SELECT 'unresolved_pair', '{rel}', '', count(*) FILTER (WHERE src IS NULL OR dst IS NULL "
            f"OR src NOT IN ({src}) OR dst NOT IN ({dst})) FROM ({cand})")


_PV = "SELECT patient_id FROM patient_visits WHERE patient_id IS NOT NULL"
_AP = "SELECT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL"
_DR = "SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL"
_RX = "SELECT prescription_id FROM prescription_record WHERE prescription_id IS NOT NULL"

VALIDATE_MAPPING_DATA_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _null_key_sql("Patient", "patient_visits", "patient_id"),
    _null_key_sql("Appointment", "patient_visits", "appointment_id"),
    _null_key_sql("Doctor", "doctors_record", "doctor_id"),
    _null_key_sql("Prescription", "prescription_record", "prescription_id"),
    _undetermined_sql("Patient", "patient_visits", "patient_id", "Patient_Name", "patient_name"),
    _undetermined_sql("Patient", "patient_visits", "patient_id", "Patient_Age", "patient_age"),
    _undetermined_sql("Appointment", "patient_visits", "appointment_id", "Appointment_Date", "appointment_date"),
    _undetermined_sql("Doctor", "doctors_record", "doctor_id", "Doctor_Name", "doctor_name"),
    _undetermined_sql("Doctor", "doctors_record", "doctor_id", "Specialization", "specialization"),
    _undetermined_sql("Prescription", "prescription_record", "prescription_id", "Diagnosis", "diagnosis"),
    _undetermined_sql("Prescription", "prescription_record", "prescription_id", "Treatment", "treatment"),
    _unresolved_sql("Attends", "SELECT DISTINCT patient_id AS src, appointment_id AS dst FROM patient_visits",
                    _PV, _AP),
    _unresolved_sql("Handles", "SELECT DISTINCT doctor_id AS src, appointment_id AS dst FROM patient_visits",
                    _DR, _AP),
    _unresolved_sql("Yields", "SELECT DISTINCT appointment_id AS src, prescription_id AS dst "
                    "FROM prescription_record", _AP, _RX),
    _unresolved_sql("Writes", "SELECT DISTINCT v.doctor_id AS src, p.prescription_id AS dst FROM patient_visits v "
                    "JOIN prescription_record p ON v.appointment_id = p.appointment_id", _DR, _RX),
]) + ") AS t(rule, subject, detail, n_violations) WHERE n_violations > 0"


_REL_FIELDS = ("relationship", "source_entity", "source_property", "source_mapping_table", "source_mapping_column",
               "target_entity", "target_property", "target_mapping_table", "target_mapping_column")
_REL_SHAPE = '{"relationships":[{' + ",".join(f'"{f}":"VARCHAR"' for f in (*_REL_FIELDS, "joining_condition")) + "}]}"
_READABLE_REL_DOCS = f"""
SELECT doc_id, domain, version, json_transform(t, '{_REL_SHAPE}') AS j
FROM (SELECT *, {_TEXT} AS t FROM mapping_docs WHERE kind = 'relationships' AND body IS NOT NULL)
WHERE json_valid(t) AND json_type(t, '$.relationships') = 'ARRAY'
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(t, '$.relationships[*]')) AS r)
                  WHERE {" OR ".join(f"json_type(r, '$.{f}') IS DISTINCT FROM 'VARCHAR'" for f in _REL_FIELDS)})
"""
_NO_JOIN = "(c IS NULL OR trim(c) = '' OR trim(c) = 'None')"
_FLAT_RELS = f"""
SELECT doc_id, domain, version, r.relationship, r.source_entity, r.source_property,
       r.source_mapping_table AS source_table, r.source_mapping_column AS source_column, r.target_entity,
       r.target_property, r.target_mapping_table AS target_table, r.target_mapping_column AS target_column,
       r.joining_condition AS c
FROM (SELECT doc_id, domain, version, unnest(j.relationships) AS r FROM ({_READABLE_REL_DOCS}))
"""
_REL_ROWS = f"""
SELECT DISTINCT domain, relationship, source_entity, source_property, source_table, source_column, target_entity,
       target_property, target_table, target_column,
       CASE WHEN {_NO_JOIN} THEN NULL
            ELSE regexp_replace(regexp_replace(c, '\\s+', '', 'g'), '([^=!<>])=([^=])', '\\1==\\2', 'g')
       END AS join_condition,
       CASE WHEN {_NO_JOIN} THEN NULL ELSE c END AS condition_text
FROM ({_FLAT_RELS})
"""
_ENTITIES = f"SELECT DISTINCT domain, entity FROM ({_FLAT_BINDINGS})"
_KEPT_RELS = f"""
SELECT * FROM ({_REL_ROWS}) r
WHERE (domain, source_entity) IN (SELECT domain, entity FROM ({_ENTITIES}))
  AND (domain, target_entity) IN (SELECT domain, entity FROM ({_ENTITIES}))
"""

METAGRAPH_RELATIONSHIPS_SQL = f"""
SELECT DISTINCT domain, relationship, source_entity, source_property, source_table, source_column, target_entity,
       target_property, target_table, target_column, join_condition FROM ({_KEPT_RELS})
"""

RELATIONSHIP_CONFIG_SQL = f"""
SELECT DISTINCT relationship, source_entity, source_property, source_table, source_column, target_entity,
       target_property, target_table, target_column, condition_text AS joining_condition
FROM ({_KEPT_RELS.replace("FROM mapping_docs WHERE", "FROM mapping_docs WHERE version = 1 AND")})
"""

STORE_METAGRAPH_SQL = f"""
WITH b AS (SELECT DISTINCT domain, entity, property, is_key, source_table, source_column FROM ({_FLAT_BINDINGS})),
k AS (SELECT DISTINCT domain, relationship, source_entity, source_property, source_table, source_column,
             target_entity, target_property, target_table, target_column, join_condition FROM ({_KEPT_RELS}))
SELECT domain, 'ENTITY' AS element_type, count(DISTINCT entity) AS n FROM b GROUP BY domain
UNION ALL SELECT domain, 'PROPERTY', count(DISTINCT property) FROM b GROUP BY domain
UNION ALL SELECT domain, 'HAS_PROPERTY', count(*) FROM b GROUP BY domain
UNION ALL SELECT domain, 'RELATIONSHIP', count(*) FROM k GROUP BY domain
UNION ALL SELECT domain, 'CONNECTS_FROM', count(*) FROM k GROUP BY domain
UNION ALL SELECT domain, 'CONNECTS_TO', count(*) FROM k GROUP BY domain
"""


_GENERIC = ", ".join(f"'{n}'" for n in ("related_to", "has", "is", "linked_to", "connected_to"))
VALIDATE_MAPPING_STRUCTURE_SQL = f"""
WITH b AS (SELECT DISTINCT entity, property, is_key, source_table AS t, source_column AS c
           FROM ({_FLAT_BINDINGS}) WHERE domain = 'hospital'),
r AS (SELECT DISTINCT relationship, source_entity, source_property, source_table, source_column, target_entity,
             target_property, target_table, target_column, join_condition
      FROM ({_REL_ROWS}) WHERE domain = 'hospital'),
ends AS (SELECT relationship, source_entity AS entity, source_property AS property, source_table AS t,
                source_column AS c FROM r
         UNION ALL SELECT relationship, target_entity, target_property, target_table, target_column FROM r),
cat AS (SELECT table_name AS t, column_name AS c FROM information_schema.columns
        WHERE table_name IN ('patient_visits', 'prescription_record', 'doctors_record')),
v AS (
  SELECT 'missing_column' AS rule, entity AS subject, 1 AS w FROM b WHERE (t, c) NOT IN (SELECT t, c FROM cat)
  UNION ALL SELECT 'missing_column', relationship, 1 FROM ends WHERE (t, c) NOT IN (SELECT t, c FROM cat)
  UNION ALL SELECT 'key_count', entity, 1 FROM b GROUP BY entity, t
            HAVING count(DISTINCT property) FILTER (WHERE is_key) <> 1
  UNION ALL SELECT 'conflicting_binding', entity, count(DISTINCT c) - 1 FROM b GROUP BY entity, property, t
            HAVING count(DISTINCT c) > 1
  UNION ALL SELECT 'unknown_entity', relationship, 1 FROM ends WHERE entity NOT IN (SELECT entity FROM b)
  UNION ALL SELECT 'endpoint_not_key', relationship, 1 FROM ends
            WHERE (entity, property) NOT IN (SELECT entity, property FROM b WHERE is_key)
  UNION ALL SELECT DISTINCT 'generic_name', relationship, 1 FROM r
            WHERE lower(relationship) IN ({_GENERIC})
               OR EXISTS (SELECT 1 FROM b WHERE contains('_' || lower(relationship) || '_', '_' || lower(entity) || '_')))
SELECT rule, subject,
       CASE WHEN rule IN ('missing_column', 'key_count', 'conflicting_binding') THEN 'blocking' ELSE 'warning' END
         AS severity,
       sum(w) AS n_violations
FROM v GROUP BY rule, subject HAVING sum(w) > 0
"""


def candidate_counts(tables: dict[str, DataFrame], mapping: Mapping) -> DataFrame:
    """(relationship, source_table, target_table, needs_join, candidate_pairs) of a mapping, without forming a pair.

    A joined relationship counts the lines of each join value on both sides and sums their products, so a hot value
    costs one row, not the square of its lines.
    """
    frames = []
    for r in mapping.relationships:
        def lines(table: str, keys: list[str]) -> DataFrame:
            return distinct_lines(tables[table].select("extract_file", "line_no", *[
                F.col(f"`{c}`").cast("string").alias(f"_{i}") for i, c in enumerate(keys)]))

        if r.is_join:
            names = [f"_{i}" for i in range(len(r.join_keys))]
            left = lines(r.source_table, [s for s, _ in r.join_keys]).dropna(subset=names)
            right = lines(r.target_table, [t for _, t in r.join_keys]).dropna(subset=names)
            pairs = (left.groupBy(names).agg(F.count("*").alias("n")).join(
                right.groupBy(names).agg(F.count("*").alias("m")), names)
                .agg(F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).alias("candidate_pairs")))
        else:
            pairs = lines(r.source_table, []).agg(F.count("*").alias("candidate_pairs"))
        frames.append(pairs.select(
            F.lit(r.name).alias("relationship"), F.lit(r.source_table).alias("source_table"),
            F.lit(r.target_table).alias("target_table"), F.lit(r.is_join).alias("needs_join"), "candidate_pairs"))
    return reduce(DataFrame.unionByName, frames)


def mapping_build_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidate pairs each relationship of both version-1 mappings would give; writes no node or edge."""
    frames = []
    for domain, names in (("hospital", HOSPITAL_TABLES), ("university", UNIVERSITY_TABLES)):
        tables = read_tables(spark, data_dir, names)
        counts = candidate_counts(tables, validated_mapping(spark, data_dir, domain, 1, tables))
        frames.append(counts.select(F.lit(domain).alias("domain"), "*"))
    return reduce(DataFrame.unionByName, frames)


_LINES = "(SELECT DISTINCT ON (extract_file, line_no) * FROM {})"


def _candidates_sql(domain: str, relationship: str, source: str, target: str, key: str | None = None) -> str:
    pairs = _LINES.format(source) + (f" s JOIN {_LINES.format(target)} t ON s.{key} = t.{key}" if key else "")
    return (f"SELECT '{domain}' AS domain, '{relationship}' AS relationship, '{source}' AS source_table, "
            f"'{target}' AS target_table, {key is not None} AS needs_join, count(*) AS candidate_pairs FROM {pairs}")


MAPPING_BUILD_DRY_RUN_SQL = "\nUNION ALL\n".join([
    _candidates_sql("hospital", "Attends", "patient_visits", "patient_visits"),
    _candidates_sql("hospital", "Handles", "patient_visits", "patient_visits"),
    _candidates_sql("hospital", "Yields", "prescription_record", "prescription_record"),
    _candidates_sql("hospital", "Writes", "patient_visits", "prescription_record", "appointment_id"),
    _candidates_sql("university", "Member_Of", "professor_records", "professor_records"),
    _candidates_sql("university", "Lectures", "course_records", "course_records"),
    _candidates_sql("university", "Runs_In", "course_records", "course_records"),
    _candidates_sql("university", "Hosted_By", "course_records", "professor_records", "professor_id"),
])

"""Keep a stored hospital graph right: prune stale edges, apply late doctors, merge variant keys, erase old patients.

Every job reads one snapshot and writes another, so a failed run never harms the graph in use.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.ordering import LINE_ORDER
from graphloom.mapping import Mapping
from graphloom.operators.edges import KEPT, candidate_pairs
from graphloom.operators.nodes import entity_nodes
from graphloom.plans.build import build_graph, classified_edges
from graphloom.plans.hospital_model import DOCTOR, HOSPITAL_GRAPH, before, hospital_tables
from graphloom.session import materialize, new_run_dir
from graphloom.sources.extracts import read_table
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph

UNSUPPORTED = "unsupported"
KEY_COLUMNS = ("patient_id", "appointment_id", "doctor_id", "prescription_id")


def _edge_rows(pairs: DataFrame, rel_type: str) -> DataFrame:
    return pairs.select(F.lit(rel_type).alias("rel_type"), F.col("src").alias("src_key"), F.col("dst").alias("dst_key"))


def latest_lines(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each non-null key with some other columns of its latest line."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*[c for c in columns if c != key]), F.struct(*LINE_ORDER)).alias("line"))
            .select(key, "line.*"))


def linked_columns(mapping: Mapping, table: str) -> list[str]:
    """The columns of a table from which relationships are made."""
    found = {c for r in mapping.relationships for t, end, side in (
        (r.source_table, r.source_column, 0), (r.target_table, r.target_column, 1))
        if t == table for c in (end, *[keys[side] for keys in r.join_keys])}
    return sorted(found)


def prune_edges(spark: SparkSession, stored_snapshot: str, current: dict[str, DataFrame], mapping: Mapping,
                snapshot: str) -> StoredGraph:
    """Copy a stored graph without the edges that the ``current`` rows do not give.

    Nodes stay as they are.  The removed edges are kept in the new snapshot as pairs
    with the status ``unsupported``.
    """
    old = StoredGraph(spark, stored_snapshot)
    w = SnapshotWriter(spark, snapshot)
    for e in mapping.entities:
        w.write_nodes(e.name, e.key_property, old.nodes(e.name))
    for r in mapping.relationships:
        ends = (r.source_entity, r.name, r.target_entity)
        supported = (classified_edges(candidate_pairs(current, r), r, mapping, old)
                     .where(F.col("status") == KEPT).select("src", "dst", "status"))
        w.write_classified_pairs(*ends, old.edges(*ends).join(supported, ["src", "dst"], "left")
                                 .select("src", "dst", F.coalesce("status", F.lit(UNSUPPORTED)).alias("status")))
    w.commit()
    return StoredGraph(spark, snapshot)


def prune_stale_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges that later corrections of an appointment or prescription no longer support; removed from a new snapshot."""
    tables = hospital_tables(spark, data_dir)
    stored = new_run_dir(spark, "graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, stored)
    current = tables | {name: materialize(latest_lines(tables[name], key, linked_columns(HOSPITAL_GRAPH, name)),
                                          "current-lines")
                        for name, key in (("patient_visits", "appointment_id"), ("prescription_record", "prescription_id"))}
    pruned = prune_edges(spark, stored, current, HOSPITAL_GRAPH, new_run_dir(spark, "graph"))
    return reduce(DataFrame.unionByName, [
        _edge_rows(pruned.dropped_pairs(r.source_entity, r.name, r.target_entity), r.name)
        for r in HOSPITAL_GRAPH.relationships])


_CURRENT = ("SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
            "(PARTITION BY {key} ORDER BY extract_ts DESC, extract_file DESC, line_no DESC) = 1")


def _edges_sql(visits: str, prescriptions: str) -> str:
    """The hospital graph's edges from the given visit and prescription lines; nodes come from all lines."""
    return f"""
SELECT 'Attends' AS rel_type, patient_id AS src_key, appointment_id AS dst_key FROM ({visits})
WHERE patient_id IS NOT NULL AND appointment_id IS NOT NULL
UNION SELECT 'Handles', doctor_id, appointment_id FROM ({visits})
WHERE appointment_id IS NOT NULL AND doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)
UNION SELECT 'Yields', appointment_id, prescription_id FROM ({prescriptions})
WHERE prescription_id IS NOT NULL
  AND appointment_id IN (SELECT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL)
UNION SELECT 'Writes', v.doctor_id, p.prescription_id
FROM ({visits}) v JOIN ({prescriptions}) p ON v.appointment_id = p.appointment_id
WHERE p.prescription_id IS NOT NULL
  AND v.doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)"""


PRUNE_STALE_EDGES_SQL = f"""
({_edges_sql("SELECT * FROM patient_visits", "SELECT * FROM prescription_record")})
EXCEPT ({_edges_sql(_CURRENT.format(table="patient_visits", key="appointment_id"),
                    _CURRENT.format(table="prescription_record", key="prescription_id"))})
"""


def apply_late_doctor_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges that were dropped for want of a doctor and that later lines of the register recover.

    The new snapshot holds the Doctor nodes of all register lines, the latest winning, and
    the recovered edges; pairs whose doctor is still unknown stay in it for the next run.
    """
    tables = hospital_tables(spark, data_dir)
    late = read_table(spark, data_dir, "late_doctors_record")
    stored = new_run_dir(spark, "graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, stored)
    old = StoredGraph(spark, stored)
    w = SnapshotWriter(spark, new_run_dir(spark, "graph"))
    register = {"doctors_record": tables["doctors_record"].unionByName(late)}
    for e in HOSPITAL_GRAPH.entities:
        w.write_nodes(e.name, e.key_property, entity_nodes(register, e) if e == DOCTOR else old.nodes(e.name))
    doctors = StoredGraph(spark, w.snapshot).nodes("Doctor").select(F.col("Doctor_ID").alias("src"))
    recovered = []
    for r in HOSPITAL_GRAPH.relationships:
        ends = (r.source_entity, r.name, r.target_entity)
        edges, dropped = old.edges(*ends), old.dropped_pairs(*ends).select("src", "dst", "status")
        if r.source_entity == DOCTOR.name:
            # Targets of these relationships are read from the columns that define them: a non-null one is a node.
            waiting = dropped.where((F.col("status") == "unknown_source") & F.col("dst").isNotNull())
            found = waiting.join(doctors, "src", "left_semi").select("src", "dst")
            recovered.append(_edge_rows(found, r.name))
            edges = edges.unionByName(found)
            dropped = dropped.join(found, ["src", "dst"], "left_anti")
        w.write_classified_pairs(*ends, edges.withColumn("status", F.lit(KEPT)).unionByName(dropped))
    w.commit()
    return reduce(DataFrame.unionByName, recovered)


APPLY_LATE_DOCTOR_REGISTER_SQL = """
WITH late AS (SELECT doctor_id FROM late_doctors_record WHERE doctor_id IS NOT NULL
              EXCEPT SELECT doctor_id FROM doctors_record)
SELECT DISTINCT 'Handles' AS rel_type, doctor_id AS src_key, appointment_id AS dst_key FROM patient_visits
WHERE appointment_id IS NOT NULL AND doctor_id IN (SELECT doctor_id FROM late)
UNION ALL
SELECT DISTINCT 'Writes', v.doctor_id, p.prescription_id
FROM patient_visits v JOIN prescription_record p ON v.appointment_id = p.appointment_id
WHERE p.prescription_id IS NOT NULL AND v.doctor_id IN (SELECT doctor_id FROM late)
"""


def canonical_key(key: Column) -> Column:
    """A key without outer white space and in upper case."""
    return F.upper(F.regexp_replace(key, r"^\s+|\s+$", ""))


def merge_variant_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the hospital graph once keys that differ by case or outer white space are one node.

    Also writes a table from raw to canonical keys, for those who hold old keys.
    """
    raw = hospital_tables(spark, data_dir)
    tables = {name: df.withColumns({c: canonical_key(F.col(c)) for c in KEY_COLUMNS if c in df.columns})
              for name, df in raw.items()}
    merged = new_run_dir(spark, "graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, merged)
    keys = [raw[b.table].select(F.lit(e.name).alias("label"), F.col(b.key_column).alias("raw_key"))
            for e in HOSPITAL_GRAPH.entities for b in e.bindings]
    w = SnapshotWriter(spark, new_run_dir(spark, "key-variants"))
    w.write_table("canonical_keys", reduce(DataFrame.unionByName, keys).where(F.col("raw_key").isNotNull()).distinct()
                  .withColumn("canonical_key", canonical_key(F.col("raw_key"))))
    w.commit()
    return StoredGraph(spark, merged).all_edges().select("rel_type", "src_key", "dst_key")


def _canonical_sql(table: str, keys: tuple[str, ...]) -> str:
    replaced = ", ".join(f"upper(regexp_replace({k}, '^\\s+|\\s+$', '', 'g')) AS {k}" for k in keys)
    return f"SELECT * REPLACE ({replaced}) FROM {table}"


MERGE_VARIANT_NODES_SQL = f"""
WITH visits AS ({_canonical_sql("patient_visits", ("patient_id", "appointment_id", "doctor_id"))}),
prescriptions AS ({_canonical_sql("prescription_record", ("appointment_id", "prescription_id"))}),
doctors AS ({_canonical_sql("doctors_record", ("doctor_id",))})
{_edges_sql("SELECT * FROM visits", "SELECT * FROM prescriptions")
 .replace("FROM doctors_record", "FROM doctors").replace("FROM patient_visits", "FROM visits")}
"""


def erase_nodes(spark: SparkSession, stored_snapshot: str, gone: dict[str, DataFrame], snapshot: str) -> StoredGraph:
    """Copy a stored graph without some nodes, given as one ``node_key`` column for each label.

    Every edge that one of them ends goes too, and so does every dropped pair that names one: the new snapshot holds
    nothing about them.  The old one is left for the caller to delete.
    """
    old = StoredGraph(spark, stored_snapshot)
    w = SnapshotWriter(spark, snapshot)

    def without(rows: DataFrame, label: str, column: str) -> DataFrame:
        return rows.join(gone[label].withColumnRenamed("node_key", column), column, "left_anti") if label in gone else rows

    for label, key in old.labels().items():
        w.write_nodes(label, key, without(old.nodes(label), label, key))
    for src, rel_type, dst in old.edge_types():
        w.write_classified_pairs(src, rel_type, dst, without(without(old.pairs(src, rel_type, dst), src, "src"), dst, "dst"))
    w.commit()
    return StoredGraph(spark, snapshot)


def _ended_only_by(edges: DataFrame, gone: DataFrame) -> DataFrame:
    """Targets whose edges all come from nodes that go."""
    return (edges.join(gone.select(F.col("node_key").alias("src"), F.lit(True).alias("goes")), "src", "left")
            .groupBy(F.col("dst").alias("node_key")).agg(F.bool_and(F.col("goes").isNotNull()).alias("all_go"))
            .where("all_go").select("node_key"))


def expired_nodes(graph: StoredGraph, visits: DataFrame, cutoff: datetime) -> dict[str, DataFrame]:
    """Nodes to erase, by label: patients whose visit lines are all older than ``cutoff``, and what is theirs alone.

    That is appointments that only such patients attend, and prescriptions that only such appointments yield.
    """
    old = visits.groupBy(F.col("patient_id").alias("node_key")).agg(F.max("extract_ts").alias("extract_ts")).where(before(cutoff))
    gone = {"Patient": materialize(graph.nodes("Patient").select(F.col("Patient_ID").alias("node_key"))
                                   .join(old, "node_key", "left_semi"), "expired")}
    for source, rel_type, target in (("Patient", "Attends", "Appointment"), ("Appointment", "Yields", "Prescription")):
        gone[target] = materialize(_ended_only_by(graph.edges(source, rel_type, target), gone[source]), "expired")
    return gone


def expire_patients(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)
                    ) -> DataFrame:
    """Nodes erased because their patients were last seen before a date, with the number of edges each had."""
    tables = hospital_tables(spark, data_dir)
    stored = new_run_dir(spark, "graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, stored)
    graph = StoredGraph(spark, stored)
    gone = expired_nodes(graph, tables["patient_visits"], cutoff)
    erase_nodes(spark, stored, gone, new_run_dir(spark, "graph"))
    ends = reduce(DataFrame.union, [
        graph.edges(*ends).select(F.lit(label).alias("label"), F.col(column).alias("node_key"))
        for ends in graph.edge_types() for label, column in ((ends[0], "src"), (ends[2], "dst")) if label in gone])
    erased = reduce(DataFrame.union, [keys.select(F.lit(label).alias("label"), "node_key") for label, keys in gone.items()])
    return (erased.join(ends.groupBy("label", "node_key").agg(F.count("*").alias("n_edges")), ["label", "node_key"], "left")
            .select("label", "node_key", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")))


EXPIRE_PATIENTS_SQL = f"""
WITH e AS ({_edges_sql("SELECT * FROM patient_visits", "SELECT * FROM prescription_record")}),
p AS (SELECT patient_id AS k FROM patient_visits WHERE patient_id IS NOT NULL GROUP BY ALL
      HAVING max(extract_ts) < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
a AS (SELECT dst_key AS k FROM e WHERE rel_type = 'Attends'
      EXCEPT SELECT dst_key FROM e WHERE rel_type = 'Attends' AND src_key NOT IN (SELECT k FROM p)),
r AS (SELECT dst_key AS k FROM e WHERE rel_type = 'Yields'
      EXCEPT SELECT dst_key FROM e WHERE rel_type = 'Yields' AND src_key NOT IN (SELECT k FROM a))
SELECT 'Patient' AS label, k AS node_key, (SELECT count(*) FROM e WHERE rel_type = 'Attends' AND src_key = k) AS n_edges FROM p
UNION ALL
SELECT 'Appointment', k, (SELECT count(*) FROM e WHERE rel_type IN ('Attends', 'Handles') AND dst_key = k
                          OR rel_type = 'Yields' AND src_key = k) FROM a
UNION ALL
SELECT 'Prescription', k, (SELECT count(*) FROM e WHERE rel_type IN ('Yields', 'Writes') AND dst_key = k) FROM r
"""

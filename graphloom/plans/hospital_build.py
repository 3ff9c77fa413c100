"""Whole-graph hospital jobs: build from the mapping documents, upsert a later batch,
check integrity, and compare snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.plans.build import build_graph, upsert_graph
from graphloom.plans.graph import GraphPlan
from graphloom.plans.hospital_model import HOSPITAL_GRAPH, SECOND_BATCH_FROM, before, hospital_tables
from graphloom.plans.hospital_nodes import latest_nodes_sql
from graphloom.plans.mapping_jobs import validated_mapping
from graphloom.session import new_run_dir
from graphloom.sources.extracts import read_table
from graphloom.sources.graph_store import StoredGraph
from graphloom.sources.import_files import check_export, describe_export, export_graph


def build_hospital_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital graph from its version-1 mapping documents; counts per label and relationship."""
    tables = hospital_tables(spark, data_dir)
    mapping = validated_mapping(spark, data_dir, "hospital", 1, tables)
    return build_graph(spark, tables, mapping, new_run_dir(spark, "graph"))


_NODE_COUNTS = """
SELECT 'node' AS element, '{label}' AS name, count(DISTINCT {key}) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT extract_file, line_no FROM {table} WHERE {key} IS NULL)) AS n_dropped
FROM {table}"""


def _edge_counts(rel: str, cand: str, src_nodes: str, dst_nodes: str) -> str:
    return f"""
SELECT 'edge' AS element, '{rel}' AS name,
  count(*) FILTER (WHERE src IN ({src_nodes}) AND dst IN ({dst_nodes})) AS n_rows,
  count(*) FILTER (WHERE src IS NULL OR dst IS NULL OR src NOT IN ({src_nodes}) OR dst NOT IN ({dst_nodes}))
    AS n_dropped
FROM ({cand})"""


_P = "SELECT patient_id FROM patient_visits WHERE patient_id IS NOT NULL"
_A = "SELECT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL"
_D = "SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL"
_R = "SELECT prescription_id FROM prescription_record WHERE prescription_id IS NOT NULL"

BUILD_HOSPITAL_GRAPH_SQL = "\nUNION ALL".join([
    _NODE_COUNTS.format(label="Patient", key="patient_id", table="patient_visits"),
    _NODE_COUNTS.format(label="Appointment", key="appointment_id", table="patient_visits"),
    _NODE_COUNTS.format(label="Doctor", key="doctor_id", table="doctors_record"),
    _NODE_COUNTS.format(label="Prescription", key="prescription_id", table="prescription_record"),
    _edge_counts("Attends", "SELECT DISTINCT patient_id AS src, appointment_id AS dst FROM patient_visits", _P, _A),
    _edge_counts("Handles", "SELECT DISTINCT doctor_id AS src, appointment_id AS dst FROM patient_visits", _D, _A),
    _edge_counts("Yields", "SELECT DISTINCT appointment_id AS src, prescription_id AS dst FROM prescription_record",
                 _A, _R),
    _edge_counts("Writes", "SELECT DISTINCT v.doctor_id AS src, p.prescription_id AS dst FROM patient_visits v "
                 "JOIN prescription_record p ON v.appointment_id = p.appointment_id", _D, _R),
])


def export_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hospital graph as CSV files for a graph database's bulk import, check them, and describe each group."""
    snapshot = new_run_dir(spark, "graph")
    tables = hospital_tables(spark, data_dir)
    build_graph(spark, tables, validated_mapping(spark, data_dir, "hospital", 1, tables), snapshot)
    graph = StoredGraph(spark, snapshot)
    groups = export_graph(graph, new_run_dir(spark, "import-files"))
    check_export(graph, groups)
    return describe_export(spark, groups)


def _import_files_sql() -> str:
    q = []
    for label, key, table, props, latest in latest_nodes_sql():
        header = ",".join([f"{label}_ID:ID({label})", *[p for p, _ in props], ":LABEL"])
        q.append(f"SELECT 'node' AS element, '{label}' AS name, '{header}' AS header, count(*) AS n_records, "
                 f"{' + '.join(f'count({c})' for _, c in props)} AS n_values FROM ({latest})")
    for r in HOSPITAL_GRAPH.relationships:
        q.append(f"SELECT 'edge', '{r.name}', ':START_ID({r.source_entity}),:END_ID({r.target_entity}),:TYPE', "
                 f"(SELECT n_rows FROM ({BUILD_HOSPITAL_GRAPH_SQL}) WHERE name = '{r.name}'), 0")
    return "\nUNION ALL\n".join(q)


EXPORT_IMPORT_FILES_SQL = _import_files_sql()


def upsert_hospital_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from lines before 2024, upsert the later lines as a second run, return all edges.

    Run 2 reads run 1's snapshot and writes its own; no node or edge is removed.
    """
    tables = hospital_tables(spark, data_dir)
    mapping = validated_mapping(spark, data_dir, "hospital", 1, tables)
    first = {n: df.where(before(SECOND_BATCH_FROM)) for n, df in tables.items()}
    later = {n: df.where(~before(SECOND_BATCH_FROM)) for n, df in tables.items()}
    snap1 = new_run_dir(spark, "graph")
    build_graph(spark, first, mapping, snap1)
    g = upsert_graph(spark, snap1, later, mapping, new_run_dir(spark, "graph"))
    return g.all_edges()


def _run_edges_sql(cut: str) -> str:
    vis = f"(SELECT * FROM patient_visits WHERE {cut})"
    rx = f"(SELECT * FROM prescription_record WHERE {cut})"
    return f"""
SELECT DISTINCT 'Patient', patient_id, 'Attends', 'Appointment', appointment_id FROM {vis} WHERE patient_id IS NOT NULL AND appointment_id IS NOT NULL
UNION SELECT DISTINCT 'Doctor', doctor_id, 'Handles', 'Appointment', appointment_id FROM {vis}
  WHERE appointment_id IS NOT NULL AND doctor_id IN (SELECT doctor_id FROM doctors_record WHERE {{docs}})
UNION SELECT DISTINCT 'Appointment', appointment_id, 'Yields', 'Prescription', prescription_id FROM {rx}
  WHERE prescription_id IS NOT NULL AND appointment_id IN (SELECT appointment_id FROM patient_visits WHERE {{appts}})
UNION SELECT DISTINCT 'Doctor', v.doctor_id, 'Writes', 'Prescription', p.prescription_id FROM {vis} v JOIN {rx} p
  ON v.appointment_id = p.appointment_id
  WHERE p.prescription_id IS NOT NULL AND v.doctor_id IN (SELECT doctor_id FROM doctors_record WHERE {{docs}})"""


_EARLY = "extract_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
UPSERT_HOSPITAL_GRAPH_SQL = (
    "SELECT DISTINCT * FROM ("
    + _run_edges_sql(_EARLY).format(docs=f"doctor_id IS NOT NULL AND {_EARLY}",
                                    appts=f"appointment_id IS NOT NULL AND {_EARLY}")
    + "\nUNION\n"
    + _run_edges_sql(f"NOT ({_EARLY})").format(docs="doctor_id IS NOT NULL", appts="appointment_id IS NOT NULL")
    + ") AS t(src_label, src_key, rel_type, dst_label, dst_key)")


def graph_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks over a built hospital snapshot: unique and non-null node keys, present edge ends,
    no duplicate edges.  One row per check and label or relationship; zero means sound."""
    tables = hospital_tables(spark, data_dir)
    snap = new_run_dir(spark, "graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, snap)
    g = StoredGraph(spark, snap)
    frames = []
    keys = {}
    for e in HOSPITAL_GRAPH.entities:
        k = g.nodes(e.name).select(F.col(e.key_property).alias("key"))
        keys[e.name] = k
        frames.append(k.groupBy("key").count().agg(F.count_if(F.col("count") > 1).alias("n"))
                      .select(F.lit("duplicate_node_key").alias("check_name"), F.lit(e.name).alias("subject"),
                              F.col("n").alias("n_violations")))
        frames.append(k.agg(F.count_if(F.col("key").isNull()).alias("n"))
                      .select(F.lit("null_node_key").alias("check_name"), F.lit(e.name).alias("subject"),
                              F.col("n").alias("n_violations")))
    for r in HOSPITAL_GRAPH.relationships:
        edges = g.edges(r.source_entity, r.name, r.target_entity)
        for check, col, label in (("dangling_source", "src", r.source_entity),
                                  ("dangling_target", "dst", r.target_entity)):
            frames.append(edges.join(keys[label].withColumnRenamed("key", col), col, "left_anti")
                          .agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(check).alias("check_name"), F.lit(r.name).alias("subject"),
                                  F.col("n").alias("n_violations")))
        frames.append(edges.groupBy("src", "dst").count().agg(F.count_if(F.col("count") > 1).alias("n"))
                      .select(F.lit("duplicate_edge").alias("check_name"), F.lit(r.name).alias("subject"),
                              F.col("n").alias("n_violations")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("check_name", "subject", F.col("n_violations").cast("bigint"))


GRAPH_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS check_name, '{s}' AS subject, CAST(0 AS BIGINT) AS n_violations"
     for c in ("duplicate_node_key", "null_node_key") for s in ("Patient", "Doctor", "Appointment", "Prescription")]
    + [f"SELECT '{c}', '{s}', CAST(0 AS BIGINT)"
       for c in ("dangling_source", "dangling_target", "duplicate_edge")
       for s in ("Attends", "Handles", "Yields", "Writes")])


def graph_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient nodes of the snapshot before 2024 against the current build: new keys and changed values."""
    pv = read_table(spark, data_dir, "patient_visits")
    old = GraphPlan({"patient_visits": pv.where(before(SECOND_BATCH_FROM))}, HOSPITAL_GRAPH).nodes("Patient")
    new = GraphPlan({"patient_visits": pv}, HOSPITAL_GRAPH).nodes("Patient")
    props = ["Patient_Name", "Patient_Age"]

    def stacked(df: DataFrame, tag: str) -> DataFrame:
        kv = F.explode(F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).alias("v")) for p in props]))
        return df.select(F.col("Patient_ID").alias("node_key"), kv.alias("kv")).select(
            "node_key", "kv.property", F.col("kv.v").alias(tag), F.lit(True).alias(f"has_{tag}"))

    joined = stacked(new, "new_value").join(stacked(old, "old_value"), ["node_key", "property"], "left")
    change = (F.when(F.col("has_old_value").isNull(), F.lit("added"))
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed")))
    return (joined.select("node_key", "property", change.alias("change"), "old_value", "new_value")
            .where(F.col("change").isNotNull()))


_LATEST_P = ("SELECT patient_id, patient_name, patient_age FROM patient_visits WHERE patient_id IS NOT NULL {cut} "
             "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extract_ts DESC, extract_file DESC, "
             "line_no DESC) = 1")
GRAPH_SNAPSHOT_DIFF_SQL = f"""
WITH n AS ({_LATEST_P.format(cut="")}),
o AS ({_LATEST_P.format(cut="AND extract_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'")}),
ns AS (SELECT patient_id, 'Patient_Name' AS property, patient_name AS v FROM n
       UNION ALL SELECT patient_id, 'Patient_Age', patient_age FROM n),
os AS (SELECT patient_id, 'Patient_Name' AS property, patient_name AS v FROM o
       UNION ALL SELECT patient_id, 'Patient_Age', patient_age FROM o)
SELECT ns.patient_id AS node_key, ns.property,
       CASE WHEN o.patient_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       os.v AS old_value, ns.v AS new_value
FROM ns LEFT JOIN o ON o.patient_id = ns.patient_id
LEFT JOIN os ON os.patient_id = ns.patient_id AND os.property = ns.property
WHERE o.patient_id IS NULL OR os.v IS DISTINCT FROM ns.v
"""

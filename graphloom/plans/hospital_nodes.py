"""Hospital node jobs: projections, latest-line nodes, multi-table nodes, upserts, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Entity, TableBinding
from graphloom.operators.nodes import NodeInput, build_nodes, node_project, node_upsert, null_key_lines
from graphloom.plans.graph import GraphPlan
from graphloom.plans.hospital_model import (APPOINTMENT, DOCTOR, HOSPITAL_GRAPH, PATIENT, PRESCRIPTION,
                                            SECOND_BATCH_FROM, before, hospital_tables)
from graphloom.session import new_run_dir
from graphloom.sources.extracts import read_table
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph, content_digest

# Latest line per key, shared by the oracles below.
_LATEST = """row_number() OVER (PARTITION BY {key} ORDER BY extract_ts DESC, extract_file DESC, line_no DESC) = 1"""


def project_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit row projected onto the Patient properties, nothing deduplicated."""
    pv = read_table(spark, data_dir, "patient_visits")
    return node_project(pv, (("Patient_ID", "patient_id"), ("Patient_Name", "patient_name"),
                             ("Patient_Age", "patient_age")))


PROJECT_PATIENT_ROWS_SQL = """
SELECT patient_id AS Patient_ID, patient_name AS Patient_Name, patient_age AS Patient_Age
FROM patient_visits
"""


def patient_nodes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Patient node per key; properties from the key's latest visit line, nulls included.

    The nodes are written to a new snapshot together with the visit lines dropped
    for a null key (one row per distinct line), and read back.
    """
    pv = read_table(spark, data_dir, "patient_visits")
    run = new_run_dir(spark, "patient_nodes")
    w = SnapshotWriter(spark, run)
    w.write_nodes("Patient", "Patient_ID", GraphPlan({"patient_visits": pv}, HOSPITAL_GRAPH).nodes("Patient"))
    w.write_table("dropped_lines~Patient", null_key_lines(pv, "patient_id"))
    w.commit()
    return StoredGraph(spark, run).nodes("Patient")


PATIENT_NODES_LATEST_SQL = f"""
SELECT patient_id AS Patient_ID, patient_name AS Patient_Name, patient_age AS Patient_Age
FROM patient_visits WHERE patient_id IS NOT NULL
QUALIFY {_LATEST.format(key="patient_id")}
"""


def visit_entity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient and Appointment keys of the visits extract in one scan, as (label, node_key)."""
    pv = read_table(spark, data_dir, "patient_visits")
    both = F.explode(F.array(
        F.struct(F.lit("Patient").alias("label"), F.col("patient_id").alias("node_key")),
        F.struct(F.lit("Appointment").alias("label"), F.col("appointment_id").alias("node_key"))))
    return (pv.select(both.alias("n")).select("n.label", "n.node_key")
            .where(F.col("node_key").isNotNull()).distinct())


VISIT_ENTITY_SPLIT_SQL = """
SELECT DISTINCT 'Patient' AS label, patient_id AS node_key FROM patient_visits WHERE patient_id IS NOT NULL
UNION
SELECT DISTINCT 'Appointment', appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL
"""

APPOINTMENT_TWO_TABLES = Entity("Appointment", "Appointment_ID", (
    TableBinding("patient_visits", "appointment_id", (("Appointment_Date", "appointment_date"),)),
    TableBinding("prescription_record", "appointment_id", ()),
))


def appointment_nodes_two_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment keys united over visits and prescriptions; the date only from visits."""
    tables = hospital_tables(spark, data_dir)
    from graphloom.operators.nodes import entity_nodes
    return entity_nodes(tables, APPOINTMENT_TWO_TABLES)


APPOINTMENT_NODES_TWO_TABLES_SQL = f"""
WITH keys AS (
  SELECT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL
  UNION SELECT appointment_id FROM prescription_record WHERE appointment_id IS NOT NULL),
latest AS (
  SELECT appointment_id, appointment_date FROM patient_visits WHERE appointment_id IS NOT NULL
  QUALIFY {_LATEST.format(key="appointment_id")})
SELECT k.appointment_id AS Appointment_ID, l.appointment_date AS Appointment_Date
FROM keys k LEFT JOIN latest l USING (appointment_id)
"""


def doctor_nodes_from_two_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor nodes from the register and from doctor keys referenced by visits.

    Referenced-only doctors get null properties and ``is_registered = false``.
    """
    tables = hospital_tables(spark, data_dir)
    reg = tables["doctors_record"].withColumn("__registered", F.lit(True))
    nodes = build_nodes([
        NodeInput(reg, "doctor_id", (("Doctor_Name", "doctor_name"), ("Specialization", "specialization"),
                                     ("is_registered", "__registered"))),
        NodeInput(tables["patient_visits"], "doctor_id", ()),
    ], "Doctor_ID")
    return nodes.withColumn("is_registered", F.coalesce("is_registered", F.lit(False)))


DOCTOR_NODES_FROM_TWO_TABLES_SQL = f"""
WITH keys AS (
  SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL
  UNION SELECT doctor_id FROM patient_visits WHERE doctor_id IS NOT NULL),
latest AS (
  SELECT doctor_id, doctor_name, specialization FROM doctors_record WHERE doctor_id IS NOT NULL
  QUALIFY {_LATEST.format(key="doctor_id")})
SELECT k.doctor_id AS Doctor_ID, l.doctor_name AS Doctor_Name, l.specialization AS Specialization,
       l.doctor_id IS NOT NULL AS is_registered
FROM keys k LEFT JOIN latest l USING (doctor_id)
"""


def patient_nodes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later visit batch that maps only the patient name into stored Patient nodes.

    The stored nodes (lines extracted before 2024) are written as a snapshot
    first; the upsert reads that snapshot and writes a new one.  Ages stay as
    stored because the batch does not map them.
    """
    pv = read_table(spark, data_dir, "patient_visits")
    stored_dir = new_run_dir(spark, "patient_nodes")
    w1 = SnapshotWriter(spark, stored_dir)
    plan = GraphPlan({"patient_visits": pv.where(before(SECOND_BATCH_FROM))}, HOSPITAL_GRAPH)
    w1.write_nodes("Patient", "Patient_ID", plan.nodes("Patient"))
    w1.commit()
    stored = StoredGraph(spark, stored_dir).nodes("Patient")
    batch = pv.where(~before(SECOND_BATCH_FROM))
    result = node_upsert(stored, batch, PATIENT, (("Patient_Name", "patient_name"),))
    out_dir = new_run_dir(spark, "patient_nodes")
    w2 = SnapshotWriter(spark, out_dir)
    w2.write_nodes("Patient", "Patient_ID", result)
    w2.commit()
    return StoredGraph(spark, out_dir).nodes("Patient")


PATIENT_NODES_UPSERT_SQL = f"""
WITH stored AS (
  SELECT patient_id, patient_name, patient_age FROM patient_visits
  WHERE patient_id IS NOT NULL AND extract_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  QUALIFY {_LATEST.format(key="patient_id")}),
batch AS (
  SELECT patient_id, patient_name FROM patient_visits
  WHERE patient_id IS NOT NULL AND NOT (extract_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00')
  QUALIFY {_LATEST.format(key="patient_id")})
SELECT coalesce(b.patient_id, s.patient_id) AS Patient_ID,
       CASE WHEN b.patient_id IS NOT NULL THEN b.patient_name ELSE s.patient_name END AS Patient_Name,
       s.patient_age AS Patient_Age
FROM stored s FULL OUTER JOIN batch b USING (patient_id)
"""

# (label, key column, table, [(property, column)]) of the version-1 hospital graph.
_HOSPITAL_PROPERTIES = [
    (e.name, e.bindings[0].key_column, e.bindings[0].table, e.bindings[0].properties)
    for e in (PATIENT, APPOINTMENT, DOCTOR, PRESCRIPTION)
]


def _stacked_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """(label, node_key, property, value, ord) for every mapped property of every line."""
    frames = []
    for label, key_col, table, props in _HOSPITAL_PROPERTIES:
        df = tables[table]
        kv = F.explode(F.array(*[F.struct(F.lit(p).alias("property"), F.col(c).alias("value"))
                                 for p, c in props]))
        frames.append(df.where(F.col(key_col).isNotNull()).select(
            F.lit(label).alias("label"), F.col(key_col).alias("node_key"), kv.alias("kv"),
            F.struct("extract_ts", "extract_file", "line_no").alias("ord"))
            .select("label", "node_key", "kv.property", "kv.value", "ord"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def node_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose lines disagree on a mapped property, with the value last-line-wins kept.

    Values are first reduced to distinct (node, property, value) with their latest
    line, so a key with thousands of identical lines shuffles one row per task.
    """
    stacked = _stacked_lines(hospital_tables(spark, data_dir))
    per_value = stacked.groupBy("label", "node_key", "property", "value").agg(F.max("ord").alias("ord"))
    return (per_value.groupBy("label", "node_key", "property")
            .agg(F.count(F.lit(1)).alias("n_values"), F.max_by("value", "ord").alias("final_value"))
            .where(F.col("n_values") >= 2))


def _stacked_sql() -> str:
    parts = []
    for label, key_col, table, props in _HOSPITAL_PROPERTIES:
        for p, c in props:
            parts.append(f"SELECT '{label}' AS label, {key_col} AS node_key, '{p}' AS property, "
                         f"{c} AS value, extract_ts, extract_file, line_no FROM {table} "
                         f"WHERE {key_col} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


NODE_PROPERTY_CONFLICTS_SQL = f"""
WITH s AS ({_stacked_sql()}),
counts AS (SELECT label, node_key, property, count(DISTINCT coalesce(value, chr(0) || 'null')) AS n_values
           FROM s GROUP BY ALL),
fin AS (SELECT label, node_key, property, value AS final_value FROM s
        QUALIFY row_number() OVER (PARTITION BY label, node_key, property
                                   ORDER BY extract_ts DESC, extract_file DESC, line_no DESC) = 1)
SELECT c.label, c.node_key, c.property, c.n_values, f.final_value
FROM counts c JOIN fin f USING (label, node_key, property) WHERE c.n_values >= 2
"""


def _hospital_node_frames(tables: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    plan = GraphPlan(tables, HOSPITAL_GRAPH)
    return [(e.name, e.key_property, plan.nodes(e.name)) for e in (PATIENT, APPOINTMENT, DOCTOR, PRESCRIPTION)]


def node_property_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and property: nodes, nodes holding null, distinct non-null values; zeros for a label without nodes."""
    return property_census(spark, _hospital_node_frames(hospital_tables(spark, data_dir)))


def property_census(spark: SparkSession, labels: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``node_property_census`` of any labels, given as (label, key property, nodes)."""
    frames, every = [], []
    for label, key, nodes in labels:
        props = [c for c in nodes.columns if c != key]
        every += [(label, p) for p in props]
        kv = F.explode(F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).cast("string").alias("value"))
                                 for p in props]))
        frames.append(nodes.select(F.lit(label).alias("label"), kv.alias("kv"))
                      .select("label", "kv.property", "kv.value"))
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    counts = stacked.groupBy("label", "property").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"))
    return (spark.createDataFrame(every, "label string, property string")
            .join(counts, ["label", "property"], "left").fillna(0))


def latest_nodes_sql() -> list[tuple]:
    """(label, key column, table, properties, SQL of the latest line of each key) of every hospital label."""
    parts = []
    for label, key_col, table, props in _HOSPITAL_PROPERTIES:
        cols = ", ".join(c for _, c in props)
        parts.append((label, key_col, table, props,
                      f"SELECT {key_col}, {cols} FROM {table} WHERE {key_col} IS NOT NULL "
                      f"QUALIFY {_LATEST.format(key=key_col)}"))
    return parts


def _census_sql() -> str:
    q = []
    for label, key_col, table, props, latest in latest_nodes_sql():
        for p, c in props:
            q.append(f"SELECT '{label}' AS label, '{p}' AS property, count(*) AS n_nodes, "
                     f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM ({latest})")
    return "\nUNION ALL\n".join(q)


NODE_PROPERTY_CENSUS_SQL = _census_sql()


def export_graph_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uniform node, property and edge views, read them back and check them.

    Returns the node-property view as read from storage; fails when the stored
    views differ from what was computed.
    """
    tables = hospital_tables(spark, data_dir)
    plan = GraphPlan(tables, HOSPITAL_GRAPH)
    snap = new_run_dir(spark, "graph")
    w = SnapshotWriter(spark, snap)
    for label, key, nodes in _hospital_node_frames(tables):
        w.write_nodes(label, key, nodes)
    for r in HOSPITAL_GRAPH.relationships:
        w.write_edges(r.source_entity, r.name, r.target_entity, plan.edges(r.name))
    w.commit()
    g = StoredGraph(spark, snap)
    views = {"all_nodes": g.all_nodes(), "all_properties": g.all_properties(), "all_edges": g.all_edges()}
    out_dir = new_run_dir(spark, "views")
    vw = SnapshotWriter(spark, out_dir)
    for name, df in views.items():
        vw.write_table(name, df)
    vw.commit()
    back = StoredGraph(spark, out_dir)
    for name, df in views.items():
        if content_digest(back.table(name)) != content_digest(df):
            raise RuntimeError(f"view {name} read back differs from what was written")
    return back.table("all_properties")


def _export_sql() -> str:
    q = []
    for label, key_col, table, props, latest in latest_nodes_sql():
        for p, c in props:
            q.append(f"SELECT '{label}' AS label, {key_col} AS node_key, '{p}' AS property, {c} AS value "
                     f"FROM ({latest}) WHERE {c} IS NOT NULL")
    return "\nUNION ALL\n".join(q)


EXPORT_GRAPH_VIEWS_SQL = _export_sql()

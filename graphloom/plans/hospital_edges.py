"""Hospital edge jobs: kept edges, endpoint checks, dropped pairs, batched upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.edges import KEPT, edge_upsert, match_by_property
from graphloom.plans.graph import GraphPlan
from graphloom.plans.hospital_model import (DOCTOR_BACKFILL_FROM, HOSPITAL_GRAPH, SECOND_BATCH_FROM,
                                            before, hospital_tables)
from graphloom.session import new_run_dir
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph


def _plan(spark: SparkSession, data_dir: str) -> GraphPlan:
    return GraphPlan(hospital_tables(spark, data_dir), HOSPITAL_GRAPH)


def _registered(doctors: DataFrame) -> DataFrame:
    """Doctor keys for semi- and anti-joins, repeats included: a ``distinct`` would keep a hot doctor from being split."""
    return doctors.where(F.col("doctor_id").isNotNull()).select(F.col("doctor_id").alias("src"))


def attends_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient -Attends-> Appointment from both ends of each visit row."""
    return _plan(spark, data_dir).edges("Attends")


ATTENDS_EDGES_SQL = """
SELECT DISTINCT patient_id AS src, appointment_id AS dst FROM patient_visits
WHERE patient_id IS NOT NULL AND appointment_id IS NOT NULL
"""


def writes_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor -Writes-> Prescription over visits joined to prescriptions on the appointment."""
    return _plan(spark, data_dir).edges("Writes")


WRITES_EDGES_SQL = """
SELECT DISTINCT v.doctor_id AS src, p.prescription_id AS dst
FROM patient_visits v JOIN prescription_record p ON v.appointment_id = p.appointment_id
WHERE v.doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)
  AND p.prescription_id IS NOT NULL
"""


def yields_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment -Yields-> Prescription within prescription rows, existing appointments only."""
    return _plan(spark, data_dir).edges("Yields")


YIELDS_EDGES_SQL = """
SELECT DISTINCT appointment_id AS src, prescription_id AS dst FROM prescription_record
WHERE prescription_id IS NOT NULL
  AND appointment_id IN (SELECT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL)
"""


def handles_endpoint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct candidate Handles pair with ``kept`` or the reason it is no edge."""
    return _plan(spark, data_dir).classified("Handles")


HANDLES_ENDPOINT_CHECK_SQL = """
WITH c AS (SELECT DISTINCT doctor_id AS src, appointment_id AS dst FROM patient_visits),
d AS (SELECT DISTINCT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL),
a AS (SELECT DISTINCT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL)
SELECT src, dst, CASE
  WHEN src IS NULL THEN 'null_source'
  WHEN src NOT IN (SELECT doctor_id FROM d) THEN 'unknown_source'
  WHEN dst IS NULL THEN 'null_target'
  WHEN dst NOT IN (SELECT appointment_id FROM a) THEN 'unknown_target'
  ELSE 'kept' END AS status
FROM c
"""


def attends_by_patient_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attends resolved on the patient's name: every Patient node carrying the row's name."""
    plan = _plan(spark, data_dir)
    pv = plan.tables["patient_visits"]
    pairs = (pv.where(F.col("patient_name").isNotNull() & F.col("appointment_id").isNotNull())
             .select(F.col("patient_name").alias("src"), F.col("appointment_id").alias("dst")))
    return match_by_property(pairs, plan.nodes("Patient"), "Patient_Name", "Patient_ID")


ATTENDS_BY_PATIENT_NAME_SQL = """
WITH p AS (SELECT patient_id, patient_name FROM patient_visits WHERE patient_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY patient_id
                   ORDER BY extract_ts DESC, extract_file DESC, line_no DESC) = 1)
SELECT DISTINCT p.patient_id AS src, v.appointment_id AS dst
FROM patient_visits v JOIN p ON p.patient_name = v.patient_name
WHERE v.appointment_id IS NOT NULL
"""


def handles_edges_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles edges of a first run (lines before 2024), then a later batch added to them.

    Each run writes its own edge snapshot; the second reads the first and writes
    the union as a new snapshot.  Nothing is removed.
    """
    tables = hospital_tables(spark, data_dir)
    pv = tables["patient_visits"]
    doctors = _registered(tables["doctors_record"])

    def run_edges(rows: DataFrame) -> DataFrame:
        pairs = (rows.where(F.col("doctor_id").isNotNull() & F.col("appointment_id").isNotNull())
                 .select(F.col("doctor_id").alias("src"), F.col("appointment_id").alias("dst")).distinct())
        return pairs.join(doctors, "src", "left_semi")

    first = new_run_dir(spark, "graph")
    w1 = SnapshotWriter(spark, first)
    w1.write_edges("Doctor", "Handles", "Appointment", run_edges(pv.where(before(SECOND_BATCH_FROM))))
    w1.commit()
    stored = StoredGraph(spark, first).edges("Doctor", "Handles", "Appointment")
    merged = edge_upsert(stored, run_edges(pv.where(~before(SECOND_BATCH_FROM))))
    second = new_run_dir(spark, "graph")
    w2 = SnapshotWriter(spark, second)
    w2.write_edges("Doctor", "Handles", "Appointment", merged)
    w2.commit()
    return StoredGraph(spark, second).edges("Doctor", "Handles", "Appointment")


HANDLES_EDGES_UPSERT_SQL = """
SELECT DISTINCT doctor_id AS src, appointment_id AS dst FROM patient_visits
WHERE appointment_id IS NOT NULL
  AND doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)
"""


def dropped_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate pairs per relationship that are no edge, counted by first failing reason."""
    plan = _plan(spark, data_dir)
    frames = [plan.classified(r.name).where(F.col("status") != KEPT)
              .groupBy("status").agg(F.count(F.lit(1)).alias("n_pairs"))
              .select(F.lit(r.name).alias("relationship"), F.col("status").alias("reason"), "n_pairs")
              for r in HOSPITAL_GRAPH.relationships]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _classify_sql(rel: str, cand: str, src_nodes: str, dst_nodes: str) -> str:
    return f"""SELECT '{rel}' AS relationship, reason, count(*) AS n_pairs FROM (
  SELECT CASE WHEN src IS NULL THEN 'null_source'
              WHEN src NOT IN ({src_nodes}) THEN 'unknown_source'
              WHEN dst IS NULL THEN 'null_target'
              WHEN dst NOT IN ({dst_nodes}) THEN 'unknown_target' END AS reason
  FROM ({cand})) WHERE reason IS NOT NULL GROUP BY reason"""


_PATIENTS = "SELECT patient_id FROM patient_visits WHERE patient_id IS NOT NULL"
_APPTS = "SELECT appointment_id FROM patient_visits WHERE appointment_id IS NOT NULL"
_DOCTORS = "SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL"
_RXS = "SELECT prescription_id FROM prescription_record WHERE prescription_id IS NOT NULL"

DROPPED_PAIRS_REPORT_SQL = "\nUNION ALL\n".join([
    _classify_sql("Attends", "SELECT DISTINCT patient_id AS src, appointment_id AS dst FROM patient_visits",
                  _PATIENTS, _APPTS),
    _classify_sql("Handles", "SELECT DISTINCT doctor_id AS src, appointment_id AS dst FROM patient_visits",
                  _DOCTORS, _APPTS),
    _classify_sql("Yields", "SELECT DISTINCT appointment_id AS src, prescription_id AS dst FROM prescription_record",
                  _APPTS, _RXS),
    _classify_sql("Writes", "SELECT DISTINCT v.doctor_id AS src, p.prescription_id AS dst FROM patient_visits v "
                  "JOIN prescription_record p ON v.appointment_id = p.appointment_id", _DOCTORS, _RXS),
])


def rematch_dropped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles pairs dropped by an early build (doctor not yet registered) that resolve now.

    The early build knows doctors extracted before 2023.  Pairs it dropped are
    matched again against all doctors; those still unresolved are written aside
    for the next run, and the newly resolved edges are returned.
    """
    tables = hospital_tables(spark, data_dir)
    doctors = tables["doctors_record"]
    early = _registered(doctors.where(before(DOCTOR_BACKFILL_FROM)))
    now = _registered(doctors)
    pairs = (tables["patient_visits"]
             .where(F.col("doctor_id").isNotNull() & F.col("appointment_id").isNotNull())
             .select(F.col("doctor_id").alias("src"), F.col("appointment_id").alias("dst")).distinct())
    dropped = pairs.join(early, "src", "left_anti")
    run = new_run_dir(spark, "rematch")
    w = SnapshotWriter(spark, run)
    w.write_table("resolved", dropped.join(now, "src", "left_semi"))
    w.write_table("unresolved", dropped.join(now, "src", "left_anti"))
    w.commit()
    return StoredGraph(spark, run).table("resolved")


REMATCH_DROPPED_PAIRS_SQL = """
SELECT DISTINCT doctor_id AS src, appointment_id AS dst FROM patient_visits
WHERE doctor_id IS NOT NULL AND appointment_id IS NOT NULL
  AND doctor_id NOT IN (SELECT doctor_id FROM doctors_record
                        WHERE doctor_id IS NOT NULL AND extract_ts < TIMESTAMPTZ '2023-01-01 00:00:00+00')
  AND doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)
"""


def same_day_doctor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors who saw the same patient on the same day (raw date text), both registered.

    Rows are reduced to distinct (patient, day, doctor) and restricted to
    registered doctors before the self-join, so the join sees each triple once.
    """
    tables = hospital_tables(spark, data_dir)
    doctors = _registered(tables["doctors_record"]).withColumnRenamed("src", "doctor_id")
    visits = (tables["patient_visits"]
              .where(F.col("patient_id").isNotNull() & F.col("appointment_date").isNotNull())
              .select("patient_id", "appointment_date", "doctor_id").distinct()
              .join(doctors, "doctor_id", "left_semi"))
    left = visits.withColumnRenamed("doctor_id", "src")
    right = visits.withColumnRenamed("doctor_id", "dst")
    return left.join(right, ["patient_id", "appointment_date"]).select("src", "dst").distinct()


SAME_DAY_DOCTOR_PAIRS_SQL = """
SELECT DISTINCT a.doctor_id AS src, b.doctor_id AS dst
FROM patient_visits a JOIN patient_visits b
  ON a.patient_id = b.patient_id AND a.appointment_date = b.appointment_date
WHERE a.doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)
  AND b.doctor_id IN (SELECT doctor_id FROM doctors_record WHERE doctor_id IS NOT NULL)
"""

"""Store the history of a graph once and read the graph as it stood at any time."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Mapping
from graphloom.operators.history import edge_history, first_seen, property_history
from graphloom.plans.hospital_model import hospital_tables
from graphloom.plans.hospital_nodes import latest_nodes_sql
from graphloom.plans.mapping_jobs import validated_mapping
from graphloom.session import new_run_dir
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph


def write_history(spark: SparkSession, tables: dict[str, DataFrame], mapping: Mapping, folder: str) -> StoredGraph:
    """Write a mapped graph's history: the tables ``nodes``, ``properties`` and ``edges``, each with its times."""
    w = SnapshotWriter(spark, folder)
    w.write_table("nodes", reduce(DataFrame.union, [
        first_seen(tables, e).select(F.lit(e.name).alias("label"), "node_key", "valid_from") for e in mapping.entities]))
    history = StoredGraph(spark, folder)
    nodes = {e.name: history.table("nodes").where(F.col("label") == e.name) for e in mapping.entities}
    none = spark.createDataFrame([], "label string, node_key string, property string, value string, "
                                     "valid_from timestamp, valid_to timestamp")
    w.write_table("properties", reduce(DataFrame.union, [
        property_history(tables, e).select(F.lit(e.name).alias("label"), "*") for e in mapping.entities if e.properties], none))
    w.write_table("edges", reduce(DataFrame.union, [
        edge_history(tables, mapping, r, nodes).select(F.lit(r.name).alias("rel_type"), "*") for r in mapping.relationships],
        spark.createDataFrame([], "rel_type string, src string, dst string, valid_from timestamp")))
    w.commit()
    return history


def graph_at(history: StoredGraph, at: datetime) -> dict[str, DataFrame]:
    """The tables of a stored history as they stood at a time, without the times."""
    moment = F.timestamp_micros(F.lit(int(at.timestamp()) * 1_000_000 + at.microsecond))
    begun = {name: history.table(name).where(F.col("valid_from") <= moment) for name in ("nodes", "properties", "edges")}
    begun["properties"] = begun["properties"].where(F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return {name: df.drop("valid_from", "valid_to") for name, df in begun.items()}


def graph_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hospital graph's history: spans of time of every property value, and the start of every edge."""
    tables = hospital_tables(spark, data_dir)
    history = write_history(spark, tables, validated_mapping(spark, data_dir, "hospital", 1, tables),
                            new_run_dir(spark, "history"))
    none = F.lit(None)
    return history.table("properties").select(
        F.lit("property").alias("element"), F.col("label").alias("name"), "node_key", F.col("property").alias("other"),
        "value", "valid_from", "valid_to").union(history.table("edges").select(
            F.lit("edge"), "rel_type", "src", "dst", none.cast("string"), "valid_from", none.cast("timestamp")))


def _history_sql() -> str:
    parts = []
    for label, key, table, props, _ in latest_nodes_sql():
        for prop, column in props:
            parts.append(f"""
SELECT 'property' AS element, '{label}' AS name, k AS node_key, '{prop}' AS other, v AS value, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
FROM (SELECT *, lag(ts) OVER w IS NULL OR v IS DISTINCT FROM lag(v) OVER w AS changed
      FROM (SELECT {key} AS k, extract_ts AS ts, arg_max(struct_pack(v := {column}), (extract_file, line_no)).v AS v
            FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
      WINDOW w AS (PARTITION BY k ORDER BY ts)) WHERE changed""")
    doctors = "(SELECT doctor_id, min(extract_ts) AS ts FROM doctors_record GROUP BY ALL)"
    appointments = "(SELECT appointment_id, min(extract_ts) AS ts FROM patient_visits GROUP BY ALL)"
    for rel, src, dst, ts, rows in (
            ("Attends", "v.patient_id", "v.appointment_id", "v.extract_ts", "patient_visits v"),
            ("Handles", "doctor_id", "v.appointment_id", "greatest(v.extract_ts, d.ts)",
             f"patient_visits v JOIN {doctors} d USING (doctor_id)"),
            ("Yields", "appointment_id", "p.prescription_id", "greatest(p.extract_ts, a.ts)",
             f"prescription_record p JOIN {appointments} a USING (appointment_id)"),
            ("Writes", "doctor_id", "p.prescription_id", "greatest(v.extract_ts, p.extract_ts, d.ts)",
             f"patient_visits v JOIN {doctors} d USING (doctor_id) "
             "JOIN prescription_record p ON v.appointment_id = p.appointment_id")):
        parts.append(f"SELECT 'edge', '{rel}', {src}, {dst}, NULL, min({ts}), NULL FROM {rows} "
                     f"WHERE {src} IS NOT NULL AND {dst} IS NOT NULL GROUP BY {src}, {dst}")
    return "\nUNION ALL\n".join(parts)


GRAPH_HISTORY_SQL = _history_sql()

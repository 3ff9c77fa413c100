"""A whole graph from a small made-up clinic: counts, answers, reruns, and plan shape."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from graphloom.mapping import MappingError
from graphloom.operators.traverse import collect_sorted, two_hop
from graphloom.plans.build import build_graph, upsert_graph
from graphloom.plans.graph import GraphPlan
from graphloom.plans.hospital_model import HOSPITAL_GRAPH
from graphloom.session import new_run_dir
from graphloom.sources.graph_store import StoredGraph

TS = datetime(2024, 3, 1)


def _clinic(spark):
    # Rows made up for the tests.  B03 is resent with another doctor, B04 has none, B05 names a doctor who is not
    # registered, M3 has no visits, and R4 belongs to no known visit.
    visits = [("B01", "2023-05-02", "K7", "Ida Holm", "61", "M2", None),
              ("B02", "2023-05-02", "K8", "Jon Park", "19", "M1", "walk-in"),
              ("B03", "2023-06-11", "K7", "Ida Holm", "61", "M1", None),
              ("B03", "2023-06-11", "K7", "Ida Holm", "61", "M2", "other doctor"),
              ("B04", "2023-07-30", "K9", None, None, None, None),
              ("B05", "2023-08-09", "K8", "Jon Park", "20", "M9", None)]
    doctors = [("M1", "Dr. Quist", "Surgery"), ("M2", "Dr. Rand", None), ("M3", "Dr. Sol", "Surgery")]
    rx = [("R1", "Sprain", "Splint", "B01"), ("R2", "Burn", "Ointment", "B03"), ("R3", "Sprain", "Splint", "B03"),
          ("R4", "Burn", "Ointment", "B99")]
    prov = "extract_file string, line_no long, extract_ts timestamp"
    return {
        "patient_visits": spark.createDataFrame(
            [(*r, "v.csv", i + 2, TS) for i, r in enumerate(visits)],
            "appointment_id string, appointment_date string, patient_id string, patient_name string, "
            f"patient_age string, doctor_id string, comments string, {prov}"),
        "doctors_record": spark.createDataFrame(
            [(*r, "d.csv", i + 2, TS) for i, r in enumerate(doctors)],
            f"doctor_id string, doctor_name string, specialization string, {prov}"),
        "prescription_record": spark.createDataFrame(
            [(*r, "p.csv", i + 2, TS) for i, r in enumerate(rx)],
            f"prescription_id string, diagnosis string, treatment string, appointment_id string, {prov}"),
    }


def test_clinic_graph_counts(spark):
    tables = _clinic(spark)
    snap = new_run_dir(spark, "test-graph")
    report = {(r["element"], r["name"]): (r["n_rows"], r["n_dropped"])
              for r in build_graph(spark, tables, HOSPITAL_GRAPH, snap).collect()}
    assert sum(v[0] for (e, _), v in report.items() if e == "node") == 15
    assert sum(v[0] for (e, _), v in report.items() if e == "edge") == 17
    g = StoredGraph(spark, snap)
    assert g.all_nodes().count() == 15 and g.all_edges().count() == 17
    assert g.all_properties().where(F.col("label") == "Patient").count() == 4  # K9 has neither


def test_clinic_questions(spark):
    plan = GraphPlan(_clinic(spark), HOSPITAL_GRAPH)
    att, yld, han = plan.edges("Attends"), plan.edges("Yields"), plan.edges("Handles")
    p1 = F.col("start") == "K7"
    assert sorted(r["dst"] for r in att.where(F.col("src") == "K7").collect()) == ["B01", "B03"]
    assert sorted(r["end"] for r in two_hop(att, yld).where(p1).collect()) == ["R1", "R2", "R3"]
    assert {r["end"] for r in two_hop(att, han, second_backwards=True).where(p1).collect()} == {"M1", "M2"}
    writes = plan.edges("Writes")
    assert [r["src"] for r in writes.where(F.col("dst") == "R1").collect()] == ["M2"]
    rx = plan.nodes("Prescription").select(F.col("Prescription_ID").alias("end"), "Treatment")
    treat = collect_sorted(two_hop(att, yld).join(rx, "end"), "start", "Treatment", "t").where(p1).collect()
    assert treat[0]["t"] == ["Ointment", "Splint"]


def test_rebuild_and_reapplied_batch_change_nothing(spark):
    tables = _clinic(spark)
    a, b = new_run_dir(spark, "test-graph"), new_run_dir(spark, "test-graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, a)
    build_graph(spark, tables, HOSPITAL_GRAPH, b)
    ga, gb = StoredGraph(spark, a), StoredGraph(spark, b)
    assert ga.all_edges().exceptAll(gb.all_edges()).count() == 0
    assert ga.all_properties().exceptAll(gb.all_properties()).count() == 0
    again = upsert_graph(spark, a, tables, HOSPITAL_GRAPH, new_run_dir(spark, "test-graph"))
    assert sorted(again.all_edges().collect()) == sorted(ga.all_edges().collect())
    assert sorted(again.all_properties().collect()) == sorted(ga.all_properties().collect())


def test_upsert_keeps_old_edge_when_a_foreign_key_changes(spark):
    tables = _clinic(spark)
    first = new_run_dir(spark, "test-graph")
    build_graph(spark, tables, HOSPITAL_GRAPH, first)
    resent = tables["patient_visits"].where(F.col("appointment_id") == "B01").withColumn(
        "doctor_id", F.lit("M3")).withColumn("extract_ts", F.lit(datetime(2024, 4, 1)))
    later = dict(tables, patient_visits=resent)
    g = upsert_graph(spark, first, later, HOSPITAL_GRAPH, new_run_dir(spark, "test-graph"))
    handles = {(r["src"], r["dst"]) for r in g.edges("Doctor", "Handles", "Appointment").collect()}
    assert {("M2", "B01"), ("M3", "B01")} <= handles


def test_missing_column_stops_the_build_before_any_job(spark):
    tables = _clinic(spark)
    tables["doctors_record"] = tables["doctors_record"].drop("specialization")
    with pytest.raises(MappingError, match="specialization"):
        build_graph(spark, tables, HOSPITAL_GRAPH, new_run_dir(spark, "test-graph"))


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("part", ["edges", "classified"])
def test_busiest_doctor_is_split_over_tasks(spark, part):
    tables = _clinic(spark)
    visits = spark.range(60000).select(
        F.format_string("V%d", "id").alias("appointment_id"), F.lit("K1").alias("patient_id"),
        F.when(F.col("id") % 3 > 0, "M1").otherwise(F.format_string("N%d", "id")).alias("doctor_id"))
    for name, value in SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    try:
        df = getattr(GraphPlan(dict(tables, patient_visits=visits), HOSPITAL_GRAPH), part)("Handles")
        rows = df.collect()
        assert sum(r["src"] == "M1" for r in rows) == 40000
        assert "skew=true" in _plan_text(df)
    finally:
        for name in SMALL_PARTITIONS:
            spark.conf.unset(name)


def test_ends_that_define_their_nodes_are_not_checked(spark):
    text = _plan_text(GraphPlan(_clinic(spark), HOSPITAL_GRAPH).edges("Attends"))
    assert "Join" not in text


def test_endpoint_on_an_unknown_property_stops_the_build(spark):
    wrong = replace(HOSPITAL_GRAPH.relationships[0], source_property="Nickname")
    with pytest.raises(MappingError, match="Nickname"):
        build_graph(spark, _clinic(spark), replace(HOSPITAL_GRAPH, relationships=(wrong,)),
                    new_run_dir(spark, "test-graph"))


def test_relationship_on_a_non_key_property_links_every_carrier(spark):
    from graphloom.mapping import Mapping, Relationship
    from graphloom.plans.hospital_model import APPOINTMENT, PATIENT
    tables = _clinic(spark)
    by_name = Relationship("Attends_By_Name", "Patient", "Patient_Name", "patient_visits", "patient_name",
                           "Appointment", "Appointment_ID", "patient_visits", "appointment_id")
    snap = new_run_dir(spark, "test-graph")
    build_graph(spark, tables, Mapping((PATIENT, APPOINTMENT), (by_name,)), snap)
    edges = {tuple(r) for r in StoredGraph(spark, snap).edges("Patient", "Attends_By_Name", "Appointment").collect()}
    assert edges == {("K7", "B01"), ("K7", "B03"), ("K8", "B02"), ("K8", "B05")}


def test_strict_keys_fail_on_a_null_key(spark):
    tables = _clinic(spark)
    tables["doctors_record"] = tables["doctors_record"].unionByName(spark.createDataFrame(
        [(None, "Dr. Nobody", None, "d.csv", 9, TS)], tables["doctors_record"].schema))
    with pytest.raises(MappingError, match="Doctor"):
        build_graph(spark, tables, HOSPITAL_GRAPH, new_run_dir(spark, "test-graph"), strict_keys=True)
    report = {r["name"]: r["n_dropped"] for r in
              build_graph(spark, tables, HOSPITAL_GRAPH, new_run_dir(spark, "test-graph")).collect()}
    assert report["Doctor"] == 1

"""Streaming jobs: out-of-order files, late doctors and prescriptions, restarts from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from graphloom.sources.extracts import declared_schema
from graphloom.streaming.common import batch_path, latest_batch_folder
from graphloom.streaming.edges import current_edges, run_handles_stream, run_writes_stream
from graphloom.streaming.visit_nodes import CHANGE_SCHEMA, compact, current_nodes, dropped_lines, run_visit_node_stream

T1, T2 = datetime(2024, 1, 1), datetime(2024, 2, 1)


def _visits(spark, rows):
    return spark.createDataFrame(rows, declared_schema("patient_visits"))


def _write(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_nodes_keep_latest_line_whatever_the_arrival_order(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    land, state = f"{root}/landing", f"{root}/state"
    late_file = _visits(spark, [("A1", "2024-02-01", "P1", "New Name", None, "D1", None, "f2.csv", 2, T2)])
    early_file = _visits(spark, [("A1", "2024-01-01", "P1", "Old Name", "40", "D1", None, "f1.csv", 2, T1),
                                 (None, "2024-01-02", None, "Nobody", "1", "D1", None, "f1.csv", 3, T1)])
    _write(late_file, land)
    _write(late_file, land)  # the same file delivered twice
    run_visit_node_stream(spark, land, state, files_per_batch=1)
    _write(early_file, land)  # older file arrives after a stop; the job restarts from its checkpoint
    run_visit_node_stream(spark, land, state, files_per_batch=1)
    got = {(r["label"], r["node_key"], r["property"]): r["value"] for r in current_nodes(spark, state).collect()}
    assert got == {("Patient", "P1", "Patient_Name"): "New Name",
                   ("Appointment", "A1", "Appointment_Date"): "2024-02-01"}
    assert dropped_lines(spark, state).count() == 2


def test_handles_waits_for_late_doctors(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    visits, doctors, state = f"{root}/v", f"{root}/d", f"{root}/state"
    _write(_visits(spark, [("A1", "x", "P1", "n", "1", "D9", None, "v1.csv", 2, T1),
                           ("A2", "x", "P1", "n", "1", "D1", None, "v1.csv", 3, T1)]), visits)
    doc_schema = declared_schema("doctors_record")
    _write(spark.createDataFrame([("D1", "Dr. A", "ENT", "d1.csv", 2, T1)], doc_schema), doctors)
    run_handles_stream(spark, visits, doctors, state)
    assert {tuple(r) for r in current_edges(spark, state).collect()} == {("D1", "A2")}
    _write(spark.createDataFrame([("D9", "Dr. Z", None, "d2.csv", 2, T2), ("D1", "Dr. A", "ENT", "d2.csv", 3, T2)],
                                 doc_schema), doctors)
    run_handles_stream(spark, visits, doctors, state)
    edges = [tuple(r) for r in current_edges(spark, state).collect()]
    assert sorted(edges) == [("D1", "A2"), ("D9", "A1")]


def test_handles_keeps_only_pairs_that_wait_for_a_doctor(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    visits, doctors, state = f"{root}/v", f"{root}/d", f"{root}/state"
    doc_schema = declared_schema("doctors_record")
    register = spark.createDataFrame([("D1", "Dr. A", "ENT", "d1.csv", 2, T1)], doc_schema)
    _write(register, doctors)
    _write(_visits(spark, [("A1", "x", "P1", "n", "1", "D1", None, "v1.csv", 2, T1),
                           ("A1", "x", "P1", "n", "1", "D1", None, "v1.csv", 3, T1),
                           ("A2", "x", "P1", "n", "1", "D9", None, "v1.csv", 4, T1)]), visits)
    run_handles_stream(spark, visits, doctors, state)
    assert [tuple(r) for r in spark.read.parquet(f"{state}/waiting").select("src", "dst").collect()] == [("D9", "A2")]
    assert not os.path.exists(f"{state}/checkpoint/state")
    _write(register, doctors)  # a repeated register line brings in nothing
    run_handles_stream(spark, visits, doctors, state)
    assert [tuple(r) for r in spark.read.parquet(f"{state}/edges").select("src", "dst").collect()] == [("D1", "A1")]


def test_writes_joins_however_late_either_side_arrives(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    visits, rx, state = f"{root}/v", f"{root}/rx", f"{root}/state"
    rx_schema = declared_schema("prescription_record")
    doctors = spark.createDataFrame([("D1", "Dr. A", "ENT", "d.csv", 2, T1)], declared_schema("doctors_record"))
    _write(spark.createDataFrame([("RX1", "c", "t", "A1", "p.csv", 2, T1)], rx_schema), rx)
    spark.createDataFrame([], declared_schema("patient_visits")).write.mode("append").parquet(visits)
    run_writes_stream(spark, visits, rx, state)
    assert current_edges(spark, state, doctors.select("doctor_id")).count() == 0
    _write(_visits(spark, [("A1", "x", "P1", "n", "1", "D1", None, "v.csv", 2, T2),
                           ("A2", "x", "P1", "n", "1", "D7", None, "v.csv", 3, T2)]), visits)
    run_writes_stream(spark, visits, rx, state)
    _write(spark.createDataFrame([("RX2", "c", "t", "A2", "p2.csv", 2, T2)], rx_schema), rx)
    run_writes_stream(spark, visits, rx, state)
    assert [tuple(r) for r in current_edges(spark, state, doctors.select("doctor_id")).collect()] == [("D1", "RX1")]
    later = spark.createDataFrame([("D1",), ("D7",)], "doctor_id string")  # D7 registers after its visit
    assert {tuple(r) for r in current_edges(spark, state, later).collect()} == {("D1", "RX1"), ("D7", "RX2")}


def test_writes_batches_add_only_what_is_new(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    visits, rx, state = f"{root}/v", f"{root}/rx", f"{root}/state"
    rx_schema = declared_schema("prescription_record")
    _write(_visits(spark, [("A1", "x", "P1", "n", "1", "D1", None, "v.csv", 2, T1),
                           ("A1", "x", "P1", "n", "1", "D1", None, "v.csv", 3, T1),
                           (None, "x", "P1", "n", "1", "D1", None, "v.csv", 4, T1)]), visits)
    _write(spark.createDataFrame([("RX1", "c", "t", "A1", "p.csv", 2, T1), (None, "c", "t", "A1", "p.csv", 3, T1),
                                  ("RX0", "c", "t", None, "p.csv", 4, T1)], rx_schema), rx)
    run_writes_stream(spark, visits, rx, state)
    _write(spark.createDataFrame([("RX2", "c", "t", "A1", "p2.csv", 2, T2)], rx_schema), rx)
    run_writes_stream(spark, visits, rx, state)
    batches = spark.read.parquet(f"{state}/edges").select("src", "dst", "batch_id").collect()
    assert sorted(tuple(r) for r in batches) == [("D1", "RX1", 0), ("D1", "RX2", 1)]
    assert not os.path.exists(f"{state}/checkpoint/state")  # lines wait in a log, not in the memory of tasks


def test_compaction_keeps_the_same_nodes(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    land, state = f"{root}/landing", f"{root}/state"
    for i in range(5):
        ts = datetime(2024, 1, 1 + i)
        _write(_visits(spark, [(f"A{i % 2}", f"2024-01-0{i + 1}", "P1", f"Name {i}", str(40 + i), "D1", None,
                                f"f{i}.csv", 2, ts)]), land)
    run_visit_node_stream(spark, land, state, files_per_batch=1, compact_every=2)
    got = {(r["label"], r["node_key"], r["property"]): r["value"] for r in current_nodes(spark, state).collect()}
    assert got == {("Patient", "P1", "Patient_Name"): "Name 4", ("Patient", "P1", "Patient_Age"): "44",
                   ("Appointment", "A0", "Appointment_Date"): "2024-01-05",
                   ("Appointment", "A1", "Appointment_Date"): "2024-01-04"}
    assert spark.read.parquet(f"{state}/compacted").select("batch_id").distinct().count() == 2
    # A replayed compaction must not need the folder that it overwrites.
    compacted = f"{state}/compacted"
    last = latest_batch_folder(spark, compacted)
    rows = spark.read.parquet(batch_path(compacted, last)).count()
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("overwrite").parquet(batch_path(compacted, last))
    compact(spark, state, last)
    assert spark.read.parquet(batch_path(compacted, last)).count() == rows > 0

"""Profiling and discovery: estimates within their promised error, discovery on a small hospital."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from graphloom.operators import profile as pf
from graphloom.plans import discovery_jobs as dj
from graphloom.sources.extracts import SOURCE_TABLES, read_tables


def test_distinct_estimates_are_close_and_exact_when_small(spark, sf01):
    tables = read_tables(spark, sf01, SOURCE_TABLES)
    est = {(r["table_name"], r["column_name"]): r["distinct_estimate"]
           for r in pf.profile_columns_approx(tables).collect()}
    for name, df in tables.items():
        for c in pf.data_columns(df):
            exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
            got = est[(name, c)]
            assert (got == exact) if exact <= 100 else abs(got - exact) <= 0.05 * exact, (name, c, got, exact)


def test_hot_keys_cover_every_value_over_one_percent(spark, sf01):
    tables = read_tables(spark, sf01, SOURCE_TABLES)
    got = {(r["table_name"], r["column_name"], r["value"]) for r in dj.hot_key_scan(spark, sf01).collect()}
    for name, df in tables.items():
        n = df.count()
        for c in pf.identifier_columns(df):
            for r in df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") >= 0.01 * n).collect():
                assert (name, c, r[c]) in got
    assert ("patient_visits", "doctor_id", "D0000000001") in got


def _visits(spark):
    # Rows made up for the tests; each line is delivered twice.
    rows = [("V30", "2022-01-05", "C4", "Lea Roth", "33", "T8"), ("V31", "2022-01-19", "C4", "Lea Roth", "33", "T9"),
            ("V32", "2022-02-02", "C5", "Max Stein", "70", "T9"), ("V33", "2022-02-02", "C6", "Nia Voss", "8", "T8"),
            ("V34", "2022-03-21", "C5", "Max Stein", "70", "T8"), ("V35", "2022-04-04", "C6", "Nia Voss", "8", "T9")]
    ts = datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(a, d, p, n, g, doc, "f1", i + 2, ts) for i, (a, d, p, n, g, doc) in enumerate(rows)] * 2,
        "appointment_id string, appointment_date string, patient_id string, patient_name string, "
        "patient_age string, doctor_id string, extract_file string, line_no long, extract_ts timestamp")


def test_empty_tables_and_empty_text_are_profiled(spark):
    tables = {"full": spark.createDataFrame([("",), ("a",), (None,), ("a",)], "x string"),
              "none": spark.createDataFrame([], "y string, z string")}
    assert {tuple(r) for r in pf.profile_columns_approx(tables).collect()} == {
        ("full", "x", 4, 1, 2.0), ("none", "y", 0, 0, 0.0), ("none", "z", 0, 0, 0.0)}
    assert {(r["column_name"], r["n_lines"], r["n_distinct"]) for r in pf.profile_columns(tables).collect()} == {
        ("x", 4, 2), ("y", 0, 0), ("z", 0, 0)}


def test_whole_discovery_proposes_every_identifier_pair(spark, sf01):
    pairs = {frozenset((r["source_entity"].removesuffix("_id"), r["target_entity"].removesuffix("_id")))
             for r in dj.discover_graph_schema(spark, sf01).collect()}
    assert pairs == {frozenset(p.split()) for p in (
        "patient appointment", "doctor appointment", "patient doctor", "appointment prescription",
        "doctor prescription", "patient prescription", "professor department", "professor course",
        "course department")}

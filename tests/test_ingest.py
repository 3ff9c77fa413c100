"""Ingest laws: line counts add up, reruns load nothing, bad files are skipped not fatal."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from graphloom.plans import ingest
from graphloom.operators.profile import monthly_profiles
from graphloom.plans.ingest import update_profiles
from graphloom.sources.ledger import load_new_extracts, read_staging


def test_counts_add_up(spark, sf001):
    for r in ingest.ingest_extracts(spark, sf001).collect():
        assert r["n_loaded"] + r["n_null_key"] == r["n_lines"]
        assert r["n_rows_read"] == r["n_lines"] + r["n_redelivered"]


def _doctors(spark, rows):
    return spark.createDataFrame(rows, "doctor_id string, doctor_name string, specialization string, "
                                       "extract_file string, line_no long, extract_ts timestamp")


def test_rerun_loads_nothing_and_restart_is_exact(spark):
    root = tempfile.mkdtemp(prefix="ledger-test-")
    ts = datetime(2024, 1, 1)
    day1 = _doctors(spark, [("D1", "Dr. A", "ENT", "d1.csv", 2, ts), (None, "x", None, "d1.csv", 3, ts),
                            ("D1", "Dr. A", "ENT", "d1.csv", 2, ts)])
    day2 = _doctors(spark, [("D2", "Dr. B", None, "d2.csv", 2, ts)])
    first = load_new_extracts(spark, {"doctors_record": day1}, f"{root}/ledger", f"{root}/staging")
    assert [(r["extract_file"], r["n_lines"], r["n_null_key"]) for r in first.collect()] == [("d1.csv", 2, 1)]
    both = day1.unionByName(day2)
    second = load_new_extracts(spark, {"doctors_record": both}, f"{root}/ledger", f"{root}/staging")
    assert [r["extract_file"] for r in second.collect()] == ["d2.csv"]
    third = load_new_extracts(spark, {"doctors_record": both}, f"{root}/ledger", f"{root}/staging")
    assert third.count() == 0
    staged = read_staging(spark, f"{root}/ledger", f"{root}/staging", "doctors_record")
    assert staged.count() == 3


def test_file_with_wrong_columns_is_rejected_not_fatal(spark):
    root = tempfile.mkdtemp(prefix="ledger-test-")
    ts = datetime(2024, 1, 1)
    bad = _doctors(spark, [("D1", "Dr. A", "ENT", "d1.csv", 2, ts)]).drop("specialization")
    good = spark.createDataFrame([("C1", "Law", "3", "PF1", "Fall 2023", None, "c1.csv", 2, ts)],
                                 "course_id string, course_name string, credit string, professor_id string, "
                                 "semester string, comments string, extract_file string, line_no long, "
                                 "extract_ts timestamp")
    out = load_new_extracts(spark, {"doctors_record": bad, "course_records": good}, f"{root}/ledger",
                            f"{root}/staging")
    assert [r["source_table"] for r in out.collect()] == ["course_records"]
    ledger = spark.read.parquet(f"{root}/ledger")
    assert ledger.where(F.col("status") == "rejected_schema").count() == 1


def test_a_bad_delivery_fails_alone_and_loads_once_corrected(spark, sf001, tmp_path):
    good = spark.read.parquet(f"{sf001}/doctors_record.parquet")
    files = [r[0] for r in good.select("extract_file").distinct().orderBy("extract_file").limit(3).collect()]
    part = [good.where(F.col("extract_file") == f) for f in files]
    ledger, staging = str(tmp_path / "ledger"), str(tmp_path / "staging")
    load = lambda *found: {r["extract_file"] for r in load_new_extracts(
        spark, {"doctors_record": list(found)}, ledger, staging).collect()}
    assert load(part[0]) == {files[0]}
    assert load(part[0], part[1].drop("doctor_name"), part[2]) == {files[2]}
    assert load(*part) == {files[1]}
    assert read_staging(spark, ledger, staging, "doctors_record").select("extract_file").distinct().count() == 3


def test_files_are_recorded_once(spark, tmp_path):
    """Lines made up for the test: one file comes twice in a run, one lacks its time until it is corrected."""
    ts = datetime(2024, 5, 1)
    one = _doctors(spark, [("D1", "Dr. A", "ENT", "d1.csv", 2, ts)])
    two = _doctors(spark, [("D2", "Dr. B", "ENT", "d2.csv", 2, ts)])
    ledger, staging = str(tmp_path / "ledger"), str(tmp_path / "staging")

    def load(*found):
        rows = load_new_extracts(spark, {"doctors_record": list(found)}, ledger, staging).collect()
        return [r["extract_file"] for r in rows]

    assert load(two.drop("extract_ts"), one, one) == ["d1.csv"]
    assert load(two.drop("extract_ts"), one) == []
    assert spark.read.parquet(ledger).groupBy("extract_file").count().where("count > 1").isEmpty()
    assert load(two.drop("extract_ts"), two) == ["d2.csv"]
    assert read_staging(spark, ledger, staging, "doctors_record").count() == 2


def test_profiles_grow_by_month_and_read_each_file_once(spark, sf001, tmp_path):
    tables = {"patient_visits": spark.read.parquet(f"{sf001}/patient_visits.parquet")}
    store = str(tmp_path / "profiles")
    early = F.col("extract_ts") < F.lit("2023-02-10").cast("timestamp")
    first = update_profiles(spark, {t: df.where(early) for t, df in tables.items()}, store).count()
    stored = update_profiles(spark, tables, store)
    n = stored.count()
    assert 0 < first < n == stored.select("column_name", "extract_file").distinct().count()
    again = {t: df.union(df.limit(50)) for t, df in tables.items()}
    assert update_profiles(spark, again, store).count() == n
    found = {(r["column_name"], r["month"]): r for r in monthly_profiles(stored).collect()}
    lines = tables["patient_visits"].dropDuplicates(["extract_file", "line_no"]).toPandas()
    months = lines["extract_ts"].dt.strftime("%Y-%m")
    assert {m for _, m in found} == set(months)
    for (column, month), row in found.items():
        values = lines[column][months <= month]
        exact = values.dropna().nunique()
        assert (row["n_lines"], row["n_null"]) == (len(values), values.isna().sum())
        assert row["distinct_estimate"] == exact if exact <= 100 else abs(row["distinct_estimate"] - exact) <= 0.05 * exact

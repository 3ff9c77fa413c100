"""Ingest jobs: load extracts as text into staging, quarantine keyless lines, load incrementally,
and trace how re-sent lines changed."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators.profile import FILE_PROFILE, monthly_profiles, profile_new_files
from graphloom.plans.hospital_model import SECOND_BATCH_FROM, before
from graphloom.session import new_run_dir
from graphloom.sources.extracts import (SOURCE_TABLES, check_columns, declared_schema, distinct_lines,
                                        read_table, read_tables)
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph
from graphloom.sources.ledger import load_new_extracts, path_exists


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five extracts (one row per line), quarantine lines without a key, report counts.

    Fails when an extract lacks a declared column.  Data columns stay text exactly
    as given; provenance stays on every staged row.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    for name, df in tables.items():
        check_columns(name, df)
    run = new_run_dir(spark, "staging")
    w = SnapshotWriter(spark, run)
    frames = []
    for name, df in tables.items():
        key = SOURCE_TABLES[name][0]
        lines = distinct_lines(df).persist(StorageLevel.MEMORY_AND_DISK)
        w.write_table(f"staging~{name}", lines.where(F.col(key).isNotNull()))
        w.write_table(f"quarantine~{name}", lines.where(F.col(key).isNull()).select(
            F.lit(name).alias("source_table"), F.lit("null_key").alias("reason"), *lines.columns))
        lines.unpersist()
        frames.append(df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("source_table"), F.lit("read").alias("what"), "n"))
    w.commit()
    g = StoredGraph(spark, run)
    for name in tables:
        for what in ("staging", "quarantine"):
            frames.append(g.table(f"{what}~{name}").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("source_table"), F.lit(what).alias("what"), "n"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    pivot = out.groupBy("source_table").agg(
        *[F.sum(F.when(F.col("what") == w_, F.col("n"))).cast("bigint").alias(w_)
          for w_ in ("read", "staging", "quarantine")])
    return pivot.select("source_table", F.col("read").alias("n_rows_read"),
                        (F.col("staging") + F.col("quarantine")).alias("n_lines"),
                        (F.col("read") - F.col("staging") - F.col("quarantine")).alias("n_redelivered"),
                        F.col("quarantine").alias("n_null_key"), F.col("staging").alias("n_loaded"))


INGEST_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, (SELECT count(*) FROM {t}) AS n_rows_read, count(*) AS n_lines,
       (SELECT count(*) FROM {t}) - count(*) AS n_redelivered, count(*) - count({cols[0]}) AS n_null_key,
       count({cols[0]}) AS n_loaded
FROM (SELECT DISTINCT ON (extract_file, line_no) * FROM {t})"""
    for t, cols in SOURCE_TABLES.items())


def scan_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits extract read with its declared text schema, one row per extract line."""
    path = os.path.join(data_dir, "patient_visits.parquet")
    return distinct_lines(spark.read.schema(declared_schema("patient_visits")).parquet(path))


SCAN_VISIT_LINES_SQL = "SELECT DISTINCT ON (extract_file, line_no) * FROM patient_visits"


def incremental_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only extract files not loaded before; the files extracted before 2024 count as loaded.

    The first run records the earlier files in a new ledger; the second run is
    given every file and loads the rest.  Returns the files the second run loaded.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    run = new_run_dir(spark, "incremental")
    ledger, staging = f"{run}/ledger", f"{run}/staging"
    load_new_extracts(spark, {n: df.where(before(SECOND_BATCH_FROM)) for n, df in tables.items()}, ledger, staging)
    return load_new_extracts(spark, tables, ledger, staging)


INCREMENTAL_EXTRACT_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, extract_file, max(extract_ts) AS extract_ts, count(*) AS n_lines,
       count(*) - count({cols[0]}) AS n_null_key
FROM (SELECT DISTINCT ON (extract_file, line_no) * FROM {t})
WHERE extract_file NOT IN (SELECT extract_file FROM {t} WHERE extract_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00')
GROUP BY extract_file"""
    for t, cols in SOURCE_TABLES.items())

def update_profiles(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Add the profiles of extract files that ``store`` lacks to it, and return all that it holds then."""
    known = spark.read.schema(FILE_PROFILE).parquet(store) if path_exists(spark, store) else spark.createDataFrame(
        [], FILE_PROFILE)
    profile_new_files(tables, known).write.mode("append").parquet(store)
    return spark.read.schema(FILE_PROFILE).parquet(store)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every column of the five extracts has grown from month to month, from one stored profile for each file.

    The first run profiles the files extracted before 2024; the second is given every file and reads the new ones.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    store = f"{new_run_dir(spark, 'profiles')}/files"
    update_profiles(spark, {n: df.where(before(SECOND_BATCH_FROM)) for n, df in tables.items()}, store)
    return monthly_profiles(update_profiles(spark, tables, store))


VISIT_DATA_COLUMNS = ("appointment_date", "patient_id", "patient_name", "patient_age", "doctor_id", "comments")


def appointment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every re-sent appointment, which data columns changed from one version to the next.

    Versions of a key are its distinct lines in (extract_ts, extract_file, line_no)
    order.  The window is partitioned by appointment, a key with a handful of
    versions, so no partition holds more than one appointment's history.
    """
    pv = distinct_lines(read_table(spark, data_dir, "patient_visits")).where(F.col("appointment_id").isNotNull())
    w = Window.partitionBy("appointment_id").orderBy("extract_ts", "extract_file", "line_no")
    with_prev = pv.select("appointment_id", "extract_file", F.row_number().over(w).alias("version"),
                          *[F.col(c) for c in VISIT_DATA_COLUMNS],
                          *[F.lag(c).over(w).alias(f"prev_{c}") for c in VISIT_DATA_COLUMNS])
    changed = F.array_sort(F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in VISIT_DATA_COLUMNS]),
        lambda x: x.isNotNull()))
    return with_prev.where(F.col("version") >= 2).select(
        "appointment_id", F.col("version").cast("int"), "extract_file", changed.alias("changed_columns"))


APPOINTMENT_VERSIONS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER w AS version,
    {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in VISIT_DATA_COLUMNS)}
  FROM (SELECT DISTINCT ON (extract_file, line_no) * FROM patient_visits WHERE appointment_id IS NOT NULL)
  WINDOW w AS (PARTITION BY appointment_id ORDER BY extract_ts, extract_file, line_no))
SELECT appointment_id, CAST(version AS INTEGER) AS version, extract_file,
  list_sort(list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in VISIT_DATA_COLUMNS)}],
                        lambda x: x IS NOT NULL)) AS changed_columns
FROM v WHERE version >= 2
"""

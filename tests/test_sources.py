"""Sources: CSV folders, table discovery by extension, and jobs over a folder the test writes."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from graphloom.plans import hospital_edges
from graphloom.sources.extracts import declared_schema, list_tables, scan_csv_tables
from graphloom.sources.graph_store import SnapshotWriter, StoredGraph
from graphloom.sources.import_files import check_export, describe_export, export_graph, read_group


def test_csv_tables_load_as_text_and_tables_are_found_by_extension(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, text in (("a.v1.csv", "id,v\n007,x\n,y\n"), ("b.csv", "k\n1\n"), ("notcsv", "z\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    assert [t for t, _ in list_tables(spark, folder, "csv")] == ["a.v1", "b"]
    a = scan_csv_tables(spark, folder, ["a.v1"])["a.v1"]
    assert [f.dataType.simpleString() for f in a.schema.fields] == ["string", "string"]
    assert [tuple(r) for r in a.collect()] == [("007", "x"), (None, "y")]


def test_rematch_resolves_pairs_once_the_doctor_is_registered(spark):
    data = tempfile.mkdtemp(prefix="tables-test-")
    early, late = datetime(2022, 6, 1), datetime(2023, 6, 1)
    spark.createDataFrame([("D1", "Dr. A", "ENT", "d1.csv", 2, early), ("D2", "Dr. B", None, "d2.csv", 2, late)],
                          declared_schema("doctors_record")).write.parquet(f"{data}/doctors_record.parquet")
    spark.createDataFrame([("A1", "x", "P1", "n", "1", "D1", None, "v.csv", 2, early),
                           ("A2", "x", "P1", "n", "1", "D2", None, "v.csv", 3, early),
                           ("A3", "x", "P2", "n", "1", "D3", None, "v.csv", 4, early)],
                          declared_schema("patient_visits")).write.parquet(f"{data}/patient_visits.parquet")
    spark.createDataFrame([], declared_schema("prescription_record")).write.parquet(
        f"{data}/prescription_record.parquet")
    got = [tuple(r) for r in hospital_edges.rematch_dropped_pairs(spark, data).collect()]
    assert got == [("D2", "A2")]


def test_folder_catalog_reads_headers_only(spark):
    from graphloom.sources.extracts import catalog_folder
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, text in (("visits.csv", "Appointment_ID,Patient_ID\nA1,P1\n"), ("doctors.csv", "Doctor_ID\n"),
                       ("readme.txt", "x\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = [tuple(r) for r in catalog_folder(spark, folder).collect()]
    assert got == [("doctors", 1, "Doctor_ID", "string"), ("visits", 1, "Appointment_ID", "string"),
                   ("visits", 2, "Patient_ID", "string")]


def test_import_files_keep_every_value(spark, tmp_path):
    """Names made up for the test, with all that CSV files tend to lose."""
    names = [None, "", " ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", " lead", "tail\t", "\\", "null", "é;ß", "''"]
    writer = SnapshotWriter(spark, str(tmp_path / "graph"))
    writer.write_nodes("Ward, old", "Ward", spark.createDataFrame([(f"k,{i}", n, i) for i, n in enumerate(names)],
                                                                  "Ward string, `Full name` string, Beds int"))
    writer.write_edges("Ward, old", "Next_To", "Ward, old", spark.createDataFrame([("k,1", "k,2")], "src string, dst string"))
    writer.commit()
    graph = StoredGraph(spark, str(tmp_path / "graph"))
    groups = export_graph(graph, str(tmp_path / "files"))
    check_export(graph, groups)
    assert {r["Full name"] for r in read_group(spark, groups[0]).collect()} == set(names)
    rows = {r["name"]: r for r in describe_export(spark, groups).collect()}
    assert rows["Ward, old"]["header"] == '"Ward:ID(Ward, old)",Full name,Beds,:LABEL'
    assert (rows["Ward, old"]["n_records"], rows["Ward, old"]["n_values"]) == (len(names), 2 * len(names) - 1)
    assert (rows["Next_To"]["n_records"], rows["Next_To"]["n_values"]) == (1, 0)
    lines = "\n".join(p.read_text() for p in (tmp_path / "files").glob("nodes/*/data/*.txt"))
    assert '"k,0",,0,"Ward, old"' in lines and '"k,1","",1,"Ward, old"' in lines
    other = groups[0]._replace(columns=("Ward", "Beds", "Full name"))
    with pytest.raises(RuntimeError):
        check_export(graph, [other, groups[1]])

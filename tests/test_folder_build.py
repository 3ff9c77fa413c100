"""A graph from files and a mapping file: odd text survives, and both formats give the same graph."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from graphloom.mapping import MappingError
from graphloom.plans.folder_build import build_from_folder, mapping_file
from graphloom.session import new_run_dir
from graphloom.sources.graph_store import StoredGraph

# Ships and ports made up for the test.
SHIPS = 'ship,name,port\nS1,"Gull, the ""old"" one",P1\nS2," two\nlines ",P2\nS3,"",P9\n,Nameless,P1\n'
PORTS = "port,city\nP1,Aarhus\nP2,\n"


def _mapping(port_column: str = "port") -> dict:
    def prop(name, key, table):
        return {"property": name, "is_key_property": key, "mapping_table": table, "mapping_column": name}
    return {"entities": [{"entity": "Ship", "properties": [prop("ship", True, "ships"), prop("name", False, "ships")]},
                         {"entity": "Port", "properties": [prop("port", True, "ports"), prop("city", False, "ports")]}],
            "relationships": [{
                "relationship": "Berths_At", "source_entity": "Ship", "source_property": "ship",
                "source_mapping_table": "ships", "source_mapping_column": "ship", "target_entity": "Port",
                "target_property": "port", "target_mapping_table": "ships", "target_mapping_column": port_column,
                "joining_condition": None}]}


@pytest.fixture()
def folder():
    path = tempfile.mkdtemp(prefix="folder-build-")
    for name, text in (("ships.csv", SHIPS), ("ports.csv", PORTS), ("mapping.json", json.dumps(_mapping())),
                       ("wrong.json", json.dumps(_mapping("harbour")))):
        with open(os.path.join(path, name), "w", newline="") as f:
            f.write(text)
    return path


def test_csv_and_parquet_give_the_same_graph(spark, folder):
    docs = mapping_file(spark, f"{folder}/mapping.json")
    snapshot = new_run_dir(spark, "test-graph")
    got = sorted(tuple(r) for r in build_from_folder(spark, folder, "csv", docs, snapshot=snapshot).collect())
    assert got == [("edge", "Berths_At", 2, 2, 0), ("node", "Port", 2, 0, 1), ("node", "Ship", 3, 1, 2)]
    names = {r["ship"]: r["name"] for r in StoredGraph(spark, snapshot).nodes("Ship").collect()}
    assert names == {"S1": 'Gull, the "old" one', "S2": " two\nlines ", "S3": None}
    stored = tempfile.mkdtemp(prefix="folder-build-")
    for name in ("ships", "ports"):
        spark.read.csv(f"{folder}/{name}.csv", header=True, multiLine=True, escape='"').write.parquet(
            f"{stored}/{name}.parquet")
    assert sorted(tuple(r) for r in build_from_folder(spark, stored, "parquet", docs).collect()) == got


def test_mapping_that_names_a_missing_column_stops_the_build(spark, folder):
    with pytest.raises(MappingError, match="missing_column on Berths_At"):
        build_from_folder(spark, folder, "csv", mapping_file(spark, f"{folder}/wrong.json"))

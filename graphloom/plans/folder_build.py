"""Build the graph of any mapping document from a folder of CSV or Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.plans.build import build_graph
from graphloom.plans.mapping_jobs import checked_mapping, mapping_rows
from graphloom.session import new_run_dir
from graphloom.sources.extracts import read_text_tables
from graphloom.sources.graph_store import StoredGraph


def mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """A JSON file with the lists ``entities`` and ``relationships``, as version 1 of the domain ``file``."""
    body = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    kinds = F.explode(F.array(F.lit("entities"), F.lit("relationships"))).alias("kind")
    return body.select(F.lit(0).cast("long").alias("doc_id"), F.lit("file").alias("domain"), kinds,
                       F.lit(1).alias("version"), "body")


def build_from_folder(spark: SparkSession, folder: str, file_format: str, docs: DataFrame, domain: str = "file",
                      version: int = 1, snapshot: str | None = None) -> DataFrame:
    """Build a domain's mapping over ``<folder>/<table>.<file_format>`` and report what was built.

    ``docs`` holds mapping documents.  The mapping is checked against the tables' columns
    first, and a blocking fault raises ``MappingError``.  Every value is read as text.
    Nodes and edges go into ``snapshot``, a new folder.  One row for each label and
    relationship: ``n_rows`` nodes or edges, ``n_dropped`` rows without a key or pairs that
    are no edge, and ``n_values`` non-null property values (keys not counted; 0 for edges).
    """
    bindings, rels = mapping_rows(docs, domain, version)
    names = sorted({b["source_table"] for b in bindings} | {r[c] for r in rels for c in ("source_table", "target_table")})
    tables = read_text_tables(spark, folder, names, file_format)
    mapping = checked_mapping(spark, bindings, rels, tables)
    snapshot = snapshot or new_run_dir(spark, "graph")
    report = build_graph(spark, tables, mapping, snapshot)
    graph = StoredGraph(spark, snapshot)
    values = reduce(DataFrame.unionByName, [
        graph.nodes(e.name).agg(reduce(lambda a, b: a + b, [F.count(f"`{p}`") for p in e.properties], F.lit(0))
                                .cast("bigint").alias("n_values"))
        .select(F.lit("node").alias("element"), F.lit(e.name).alias("name"), "n_values") for e in mapping.entities])
    return report.join(values, ["element", "name"], "left").na.fill(0, ["n_values"])

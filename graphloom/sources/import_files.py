"""A stored graph as CSV files for the bulk import of a graph database.

Every label and every relationship has a folder of its own, with the header line in ``header/`` and the records in
``data/``, in as many files as there are tasks::

    <folder>/nodes/Patient/header/part-*.txt     Patient_ID:ID(Patient),Patient_Name,:LABEL
    <folder>/nodes/Patient/data/part-*.txt       P1,"Roth, Lea",Patient
    <folder>/edges/Patient~Attends~Appointment/  :START_ID(Patient),:END_ID(Appointment),:TYPE

Null is an empty field and empty text a quoted one, so that both survive.  Text is quoted where it has a comma, a quote,
a line break or outer white space, with quotes inside doubled; nothing else is changed.
"""

from __future__ import annotations

import csv
import io
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.graph_store import StoredGraph, content_digest, edge_path, node_path

# Stands for null while files are read back, which keeps empty text apart; no text that was written may equal it.
_NULL = "\x00null\x00"
# The line separator is given, as the reader would else take the first line break of a file for it, also inside quotes.
_READ = {"header": "false", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": _NULL,
         "emptyValue": "", "maxCharsPerColumn": "-1", "mode": "FAILFAST"}
RECORDS_PER_FILE = 1_000_000


class FileGroup(NamedTuple):
    """The files of one label or relationship, and the columns that its records hold."""

    element: str
    name: str
    path: str
    columns: tuple[str, ...]


def _field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(value.isNull(), F.lit("")).when((value == "") | value.rlike(r'[,"\r\n]|^\s|\s$'), quoted)
            .otherwise(value))


def _write_group(records: DataFrame, header: list[str], path: str) -> None:
    """Write text records (all columns) and their header line to a new folder."""
    line = io.StringIO()
    csv.writer(line, lineterminator="").writerow(header)
    spark = records.sparkSession
    spark.createDataFrame([(line.getvalue(),)], "value string").coalesce(1).write.text(f"{path}/header")
    fields = [_field(F.col(f"`{c}`").cast("string")) for c in records.columns]
    (records.select(F.concat_ws(",", *fields).alias("value")).write
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(f"{path}/data"))


def read_group(spark: SparkSession, group: FileGroup) -> DataFrame:
    """The records of a group as they were written, without the constant last column."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in (*group.columns, "_kind"))
    return spark.read.options(**_READ).schema(schema).csv(f"{group.path}/data").drop("_kind")


def export_graph(graph: StoredGraph, folder: str) -> list[FileGroup]:
    """Write every label and relationship of a stored graph into the new folder ``folder``."""
    groups = []
    for label, key in graph.labels().items():
        nodes = graph.nodes(label)
        others = [c for c in nodes.columns if c != key]
        group = FileGroup("node", label, node_path(folder, label), (key, *others))
        _write_group(nodes.select(f"`{key}`", *[f"`{c}`" for c in others], F.lit(label).alias("_kind")),
                     [f"{key}:ID({label})", *others, ":LABEL"], group.path)
        groups.append(group)
    for source, name, target in graph.edge_types():
        group = FileGroup("edge", name, edge_path(folder, source, name, target), ("src", "dst"))
        _write_group(graph.edges(source, name, target).withColumn("_kind", F.lit(name)),
                     [f":START_ID({source})", f":END_ID({target})", ":TYPE"], group.path)
        groups.append(group)
    return groups


def check_export(graph: StoredGraph, groups: list[FileGroup]) -> None:
    """Read every group back and fail where a node, value or edge differs from the stored graph."""
    stored = [graph.nodes(label) for label in graph.labels()] + [graph.edges(*ends) for ends in graph.edge_types()]
    for group, table in zip(groups, stored, strict=True):
        table = table.select(*[f"`{c}`" for c in group.columns])
        if content_digest(read_group(graph.spark, group)) != content_digest(table):
            raise RuntimeError(f"the files of {group.element} {group.name!r} read back differently")


def describe_export(spark: SparkSession, groups: list[FileGroup]) -> DataFrame:
    """(element, name, header, n_records, n_values) of each group, from reading its files."""
    frames = []
    for group in groups:
        values = [F.col(f"`{c}`").isNotNull().cast("long") for c in group.columns[1:]] if group.element == "node" else []
        counts = read_group(spark, group).agg(
            F.count(F.lit(1)).alias("n_records"),
            F.coalesce(F.sum(reduce(Column.__add__, values, F.lit(0).cast("long"))), F.lit(0)).alias("n_values"))
        frames.append(counts.join(spark.read.text(f"{group.path}/header")).select(
            F.lit(group.element).alias("element"), F.lit(group.name).alias("name"), F.col("value").alias("header"),
            "n_records", "n_values"))
    return reduce(DataFrame.unionByName, frames)

"""Graph snapshots on storage.

A snapshot is a folder holding one Parquet table per node label and per edge type,
plus a small manifest that lists them::

    <snapshot>/nodes/<label>/                 key property, other properties
    <snapshot>/edges/<src>~<type>~<dst>/      src, dst
    <snapshot>/_manifest/                     one row per stored table

Parquet has no in-place upsert, and overwriting a path that the same plan reads
empties it, so every run writes a *new* snapshot folder and reads older ones.
One folder per label or edge type lets a reader touch only what it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

MANIFEST_SCHEMA = ("kind string, label string, rel_type string, dst_label string, "
                   "key_property string, path string")
# Keys are mostly digits, which take about a third less space with zstd than with the default codec of Spark.
FILE_OPTIONS = {"compression": "zstd"}


def _part(name: str) -> str:
    return quote(name, safe="")


def node_path(snapshot: str, label: str) -> str:
    return f"{snapshot}/nodes/{_part(label)}"


def edge_path(snapshot: str, src_label: str, rel_type: str, dst_label: str) -> str:
    return f"{snapshot}/edges/{_part(src_label)}~{_part(rel_type)}~{_part(dst_label)}"


def pairs_path(snapshot: str, src_label: str, rel_type: str, dst_label: str) -> str:
    return f"{snapshot}/pairs/{_part(src_label)}~{_part(rel_type)}~{_part(dst_label)}"


@dataclass
class SnapshotWriter:
    """Writes tables into one new snapshot folder and records them in its manifest."""

    spark: SparkSession
    snapshot: str

    def __post_init__(self):
        self._entries: list[tuple] = []

    def write_nodes(self, label: str, key_property: str, nodes: DataFrame) -> str:
        path = node_path(self.snapshot, label)
        nodes.write.options(**FILE_OPTIONS).mode("errorifexists").parquet(path)
        self._entries.append(("node", label, None, None, key_property, path))
        return path

    def write_edges(self, src_label: str, rel_type: str, dst_label: str, edges: DataFrame) -> str:
        path = edge_path(self.snapshot, src_label, rel_type, dst_label)
        edges.select("src", "dst").write.options(**FILE_OPTIONS).mode("errorifexists").parquet(path)
        self._entries.append(("edge", src_label, rel_type, dst_label, None, path))
        return path

    def write_classified_pairs(self, src_label: str, rel_type: str, dst_label: str, pairs: DataFrame) -> str:
        """Write every candidate pair once, partitioned by ``status``.

        The ``status=kept`` partition is the edge table; the other partitions are
        the dropped pairs with their reason.  One job, no cached intermediate.
        """
        path = pairs_path(self.snapshot, src_label, rel_type, dst_label)
        (pairs.select(F.lit(rel_type).alias("relationship"), "src", "dst", "status")
         .write.options(**FILE_OPTIONS).mode("errorifexists").partitionBy("status").parquet(path))
        self._entries.append(("pairs", src_label, rel_type, dst_label, None, path))
        return path

    def write_table(self, name: str, df: DataFrame) -> str:
        path = f"{self.snapshot}/{_part(name)}"
        df.write.options(**FILE_OPTIONS).mode("errorifexists").parquet(path)
        self._entries.append(("table", name, None, None, None, path))
        return path

    def commit(self) -> None:
        """Write the manifest last: a snapshot without one is incomplete."""
        self.spark.createDataFrame(self._entries, MANIFEST_SCHEMA).coalesce(1).write.mode(
            "errorifexists").parquet(f"{self.snapshot}/_manifest")


@dataclass
class StoredGraph:
    """A committed snapshot read back as DataFrames."""

    spark: SparkSession
    snapshot: str

    def manifest(self) -> list:
        if not hasattr(self, "_manifest"):
            self._manifest = self.spark.read.parquet(f"{self.snapshot}/_manifest").collect()
        return self._manifest

    def nodes(self, label: str) -> DataFrame:
        return self.spark.read.parquet(node_path(self.snapshot, label))

    def _entry(self, kind: str, src_label: str, rel_type: str, dst_label: str):
        for r in self.manifest():
            if r["kind"] == kind and (r["label"], r["rel_type"], r["dst_label"]) == (src_label, rel_type, dst_label):
                return r
        return None

    def _pairs(self, path: str) -> DataFrame:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # No candidate pair at all: the folder holds no data file to read a schema from.
            return self.spark.createDataFrame([], "relationship string, src string, dst string, status string")

    def edges(self, src_label: str, rel_type: str, dst_label: str) -> DataFrame:
        plain = self._entry("edge", src_label, rel_type, dst_label)
        if plain is not None:
            return self.spark.read.parquet(plain["path"]).select("src", "dst")
        pairs = self._entry("pairs", src_label, rel_type, dst_label)
        if pairs is None:
            raise KeyError((src_label, rel_type, dst_label))
        return self._pairs(pairs["path"]).where(F.col("status") == "kept").select("src", "dst")

    def dropped_pairs(self, src_label: str, rel_type: str, dst_label: str) -> DataFrame:
        """(relationship, src, dst, status) of the candidate pairs that are no edge."""
        path = pairs_path(self.snapshot, src_label, rel_type, dst_label)
        return self._pairs(path).where(F.col("status") != "kept")

    def pairs(self, src_label: str, rel_type: str, dst_label: str) -> DataFrame:
        """(src, dst, status) of all pairs that the snapshot holds: the edges, and dropped pairs if it keeps them."""
        edges = self.edges(src_label, rel_type, dst_label).withColumn("status", F.lit("kept"))
        if self._entry("pairs", src_label, rel_type, dst_label) is None:
            return edges
        return edges.unionByName(self.dropped_pairs(src_label, rel_type, dst_label).select("src", "dst", "status"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.snapshot}/{_part(name)}")

    def labels(self) -> dict[str, str]:
        return {r["label"]: r["key_property"] for r in self.manifest() if r["kind"] == "node"}

    def edge_types(self) -> list[tuple[str, str, str]]:
        return [(r["label"], r["rel_type"], r["dst_label"]) for r in self.manifest()
                if r["kind"] in ("edge", "pairs")]

    def all_nodes(self) -> DataFrame:
        from graphloom.operators.nodes import uniform_nodes
        frames = [uniform_nodes(lbl, self.nodes(lbl), key) for lbl, key in self.labels().items()]
        return _union(self.spark, frames, "label string, node_key string")

    def all_properties(self) -> DataFrame:
        from graphloom.operators.nodes import uniform_properties
        frames = [uniform_properties(lbl, self.nodes(lbl), key) for lbl, key in self.labels().items()]
        return _union(self.spark, frames, "label string, node_key string, property string, value string")

    def all_edges(self) -> DataFrame:
        frames = [self.edges(s, r, d).select(
            F.lit(s).alias("src_label"), F.col("src").cast("string").alias("src_key"),
            F.lit(r).alias("rel_type"), F.lit(d).alias("dst_label"),
            F.col("dst").cast("string").alias("dst_key")) for s, r, d in self.edge_types()]
        return _union(self.spark, frames,
                      "src_label string, src_key string, rel_type string, dst_label string, dst_key string")


def content_digest(df: DataFrame) -> tuple:
    """The number of rows and two sums over their hashes: equal for tables with the same rows in any order.

    One scan without a shuffle; null and empty text count as different.  Tables that differ have equal digests with a
    chance of about 2^-64.
    """
    values = [F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit("-")) for c in df.columns]
    return tuple(df.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)"))
                                             for i in (0, 1)]).first())


def _union(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

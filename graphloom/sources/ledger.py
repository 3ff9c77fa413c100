"""Incremental loading of extract files with a ledger of loaded files.

Each run loads only the extract files the ledger does not list.  A run writes
its lines into its own staging folder ``<staging>/<table>/run_id=<run>``; the
ledger rows, appended last, are the commit point.  Readers only see staging
folders of runs the ledger names, so a run that stopped before its ledger rows
were written leaves nothing visible and the rerun loads those files again,
once.  A file whose columns differ from the declared schema is recorded as
rejected and skipped; the run goes on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import materialize
from graphloom.sources.extracts import SOURCE_TABLES, declared_schema, distinct_lines

LEDGER_SCHEMA = ("source_table string, extract_file string, extract_ts timestamp, n_lines bigint, "
                 "n_null_key bigint, status string, run_id string")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    if path_exists(spark, ledger_path):
        return spark.read.parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def schema_matches(name: str, df: DataFrame) -> bool:
    """True when ``df`` has exactly the declared columns of extract ``name``."""
    return set(df.columns) == set(declared_schema(name).fieldNames())


def load_new_extracts(spark: SparkSession, sources: dict[str, DataFrame | list[DataFrame]], ledger_path: str,
                      staging_root: str) -> DataFrame:
    """Load the extract files of ``sources`` that the ledger does not list yet.

    Returns one row per newly loaded file: (source_table, extract_file, extract_ts,
    n_lines, n_null_key), read back from the ledger.  A source may be a list of deliveries,
    each with columns of its own; a file that comes in several is loaded from the first.  Files of a
    delivery with other columns than declared are entered once as rejected, with null for provenance
    that they lack, and load once they arrive corrected.
    """
    run_id = uuid.uuid4().hex
    ledger = read_ledger(spark, ledger_path)
    seen = {name: {status: ledger.where((F.col("source_table") == name) & (F.col("status") == status))
                   .select("extract_file") for status in ("loaded", "rejected_schema")} for name in sources}
    frames = []
    deliveries = [(name, i, df) for name, found in sources.items()
                  for i, df in enumerate(found if isinstance(found, list) else [found])]
    # Sound deliveries come first, so that a file delivered both sound and broken is loaded and nothing else.
    for name, i, df in sorted(deliveries, key=lambda d: not schema_matches(d[0], d[2])):
        key, done = SOURCE_TABLES[name][0], seen[name]
        if not schema_matches(name, df):
            given = [c if c in df.columns else F.lit(None).cast(kind).alias(c)
                     for c, kind in (("extract_file", "string"), ("extract_ts", "timestamp"))]
            files = materialize(df.select(*given).groupBy("extract_file").agg(F.max("extract_ts").alias("extract_ts"))
                                .join(done["loaded"].union(done["rejected_schema"]), "extract_file", "left_anti"),
                                "rejected-files")
            done["rejected_schema"] = done["rejected_schema"].union(files.select("extract_file"))
            frames.append(files.select(F.lit(name).alias("source_table"), "extract_file", "extract_ts",
                                       F.lit(0).cast("bigint").alias("n_lines"),
                                       F.lit(0).cast("bigint").alias("n_null_key"),
                                       F.lit("rejected_schema").alias("status"), F.lit(run_id).alias("run_id")))
            continue
        staged = f"{staging_root}/{name}/run_id={run_id}/delivery={i}"
        distinct_lines(df.join(done["loaded"], "extract_file", "left_anti")).write.mode("errorifexists").parquet(staged)
        fresh = spark.read.schema(declared_schema(name)).parquet(staged)
        per_file = fresh.groupBy("extract_file").agg(
            F.max("extract_ts").alias("extract_ts"), F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col(key).isNull()).alias("n_null_key"))
        done["loaded"] = done["loaded"].union(fresh.select("extract_file").distinct())
        frames.append(per_file.select(F.lit(name).alias("source_table"), "extract_file", "extract_ts", "n_lines",
                                      "n_null_key", F.lit("loaded").alias("status"), F.lit(run_id).alias("run_id")))
    if frames:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        out.write.mode("append").parquet(ledger_path)
    return (read_ledger(spark, ledger_path)
            .where((F.col("run_id") == run_id) & (F.col("status") == "loaded"))
            .select("source_table", "extract_file", "extract_ts", "n_lines", "n_null_key"))


def read_staging(spark: SparkSession, ledger_path: str, staging_root: str, name: str) -> DataFrame:
    """Committed staged lines of one extract: only runs that the ledger names."""
    runs = (read_ledger(spark, ledger_path).where((F.col("source_table") == name) & (F.col("status") == "loaded"))
            .select("run_id").distinct())
    return spark.read.parquet(f"{staging_root}/{name}").join(runs, "run_id", "left_semi").drop("delivery")

"""Shared pieces of the streaming jobs: batch-folder logs and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """A stream over the Parquet extract files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_path(log_dir: str, batch_id: int) -> str:
    return f"{log_dir}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder (replacing a partial earlier attempt)."""
    df.write.mode("overwrite").parquet(batch_path(log_dir, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, log_dir: str, schema: str, before_batch: int | None = None,
             after_batch: int | None = None) -> DataFrame:
    """All rows of a batch log, optionally only batches in ``(after_batch, before_batch)``."""
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch_id long").parquet(log_dir)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    if after_batch is not None:
        df = df.where(F.col("batch_id") > after_batch)
    return df.drop("batch_id")


def latest_batch_folder(spark: SparkSession, log_dir: str, before_batch: int | None = None) -> int | None:
    """Largest batch id with a folder in ``log_dir`` (below ``before_batch`` if given), or None."""
    if not path_exists(spark, log_dir):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    if before_batch is not None:
        ids = [i for i in ids if i < before_batch]
    return max(ids) if ids else None


def run_available(query_builder, state_partitions: int | None = None) -> None:
    """Start a query that processes every file available now, and wait for it to finish.

    ``state_partitions`` sets the number of state partitions when the checkpoint is
    new (Spark keeps the number recorded in an existing checkpoint); by default the
    session's shuffle partitions are used.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions") if state_partitions else None
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = query_builder.trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()

"""Session helpers and the shared work folder for snapshots and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on.  Adaptive execution re-plans
# joins from runtime sizes (broadcasting a side only once it is measured small)
# and splits skewed shuffle partitions, which matters for the hot doctor and
# patient keys of the visit extracts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "graphloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for graph builds."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach.  Only when it is unset (a laptop or a test) a fresh local folder is
    created and registered, so ``DataFrame.checkpoint`` works everywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="graphloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write snapshots, staging tables and stream state.

    ``spark.graphloom.work.dir`` wins when set; otherwise a ``graphloom`` folder
    beside the checkpoints is used.
    """
    configured = spark.conf.get("spark.graphloom.work.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/graphloom"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder name no earlier run has used: ``<work>/<kind>/<utc time>-<random>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/{kind}/{stamp}-{uuid.uuid4().hex[:8]}"



def materialize(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage like a checkpoint, but the write is a single columnar
    job (a reliable RDD checkpoint recomputes its input unless cached) and the
    read-back gets Parquet statistics, pruning and pushdown.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"staged/{kind}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

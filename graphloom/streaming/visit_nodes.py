"""Patient and Appointment nodes maintained from a stream of visit extract files.

Each micro-batch reduces its lines to the latest line per node (by extract
time, file and line number) and appends those node changes, with their line
order, to a change log: an upsert by log.  Reading the nodes takes, per node,
the change with the latest line order, so a line that arrives after a later
one changes nothing and the result does not depend on arrival order or batch
size.  Lines without a key are written to a dropped-lines log.

Every ``compact_every`` batches the log is folded into a compacted node table
(``compacted/batch_id=N`` holds the latest change per node up to batch N), so
reads cost the compacted table plus the changes after it, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.extracts import declared_schema
from graphloom.streaming.common import (batch_path, file_stream, latest_batch_folder, read_log, run_available,
                                       write_batch)

# (label, key column, [(property, column)]) of the two entities the visits extract holds.
VISIT_ENTITIES = (
    ("Patient", "patient_id", (("Patient_Name", "patient_name"), ("Patient_Age", "patient_age"))),
    ("Appointment", "appointment_id", (("Appointment_Date", "appointment_date"),)),
)
CHANGE_SCHEMA = ("label string, node_key string, "
                 "ord struct<extract_ts: timestamp, extract_file: string, line_no: bigint>, "
                 "props array<struct<property: string, value: string>>")
DROPPED_SCHEMA = "label string, extract_file string, line_no bigint"


def node_changes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest change per node in these lines, lines dropped for a null key)."""
    ord_ = F.struct("extract_ts", "extract_file", "line_no")
    per_entity = F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(key).alias("node_key"),
                 F.array(*[F.struct(F.lit(p).alias("property"), F.col(c).alias("value")) for p, c in props])
                 .alias("props"))
        for label, key, props in VISIT_ENTITIES]))
    rows = lines.select(per_entity.alias("n"), ord_.alias("ord"), "extract_file", "line_no")
    keyed = rows.where(F.col("n.node_key").isNotNull())
    changes = (keyed.groupBy(F.col("n.label").alias("label"), F.col("n.node_key").alias("node_key"))
               .agg(F.max_by(F.col("n.props"), F.col("ord")).alias("props"), F.max("ord").alias("ord")))
    dropped = (rows.where(F.col("n.node_key").isNull())
               .select(F.col("n.label").alias("label"), "extract_file", "line_no").distinct())
    return changes.select("label", "node_key", "ord", "props"), dropped


def run_visit_node_stream(spark: SparkSession, source_dir: str, state_dir: str,
                          files_per_batch: int | None = None, compact_every: int = 8) -> None:
    """Process every visit file available in ``source_dir``; resumes from ``state_dir``."""
    stream = file_stream(spark, source_dir, declared_schema("patient_visits"), files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changes, dropped = node_changes(batch)
        write_batch(changes, f"{state_dir}/changes", batch_id)
        write_batch(dropped, f"{state_dir}/dropped", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, state_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(upsert)
                  .option("checkpointLocation", f"{state_dir}/checkpoint"))


def _latest_changes(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """Latest change per node over the newest compaction and the changes after it, up to batch ``upto`` if given.

    A compaction of ``upto`` itself is not read: a replayed batch is about to overwrite it.
    """
    base = latest_batch_folder(spark, f"{state_dir}/compacted", upto)
    changes = read_log(spark, f"{state_dir}/changes", CHANGE_SCHEMA,
                       before_batch=None if upto is None else upto + 1, after_batch=base)
    if base is not None:
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(batch_path(f"{state_dir}/compacted", base)).unionByName(
            changes)
    return changes.groupBy("label", "node_key").agg(F.max_by("props", "ord").alias("props"),
                                                    F.max("ord").alias("ord"))


def compact(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Fold every change up to ``batch_id`` into ``compacted/batch_id=<batch_id>``."""
    write_batch(_latest_changes(spark, state_dir, batch_id).select("label", "node_key", "ord", "props"),
                f"{state_dir}/compacted", batch_id)


def current_nodes(spark: SparkSession, state_dir: str) -> DataFrame:
    """(label, node_key, property, value) for every node property that is not null."""
    latest = _latest_changes(spark, state_dir)
    return (latest.select("label", "node_key", F.explode("props").alias("p"))
            .select("label", "node_key", "p.property", "p.value").where(F.col("value").isNotNull()))


def dropped_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_log(spark, f"{state_dir}/dropped", DROPPED_SCHEMA).distinct()

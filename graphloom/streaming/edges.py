"""Edges maintained from streams.

Handles edges need only know which doctors are registered.  Each micro-batch writes the edges of registered doctors and
logs the other pairs as waiting; a doctor's first register line later brings in that doctor's waiting pairs.  So the
state is the register's keys and the waiting pairs, in files, and not every visit ever seen.

Writes edges join visit lines to prescription lines on the appointment.  A match must be found however late either side
arrives, so the lines of both sides stay in a log.  Each micro-batch joins only its own lines to that log and appends what
it finds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.extracts import declared_schema
from graphloom.streaming.common import batch_path, file_stream, read_log, run_available, write_batch

EDGE_SCHEMA = "src string, dst string"
LINE_SCHEMA = "appointment string, src string, dst string"


def _ends(lines: DataFrame, end: str) -> DataFrame:
    """Distinct (appointment, end) of the lines that have this end; one shuffle serves this step and a join."""
    return lines.where(F.col(end).isNotNull()).select("appointment", end).repartition("appointment").distinct()


def run_handles_stream(spark: SparkSession, visits_dir: str, doctors_dir: str, state_dir: str,
                       files_per_batch: int | None = None, state_partitions: int | None = None) -> None:
    """Doctor -Handles-> Appointment from visit and doctor streams; resumes from ``state_dir``.

    ``state_partitions`` sets the shuffle partitions of each micro-batch; by default those of the session.
    """
    visits = (file_stream(spark, visits_dir, declared_schema("patient_visits"), files_per_batch)
              .where(F.col("doctor_id").isNotNull() & F.col("appointment_id").isNotNull())
              .select(F.col("doctor_id").alias("src"), F.col("appointment_id").alias("dst")))
    doctors = (file_stream(spark, doctors_dir, declared_schema("doctors_record"), files_per_batch)
               .where(F.col("doctor_id").isNotNull())
               .select(F.col("doctor_id").alias("src"), F.lit(None).cast("string").alias("dst")))

    def resolve(batch: DataFrame, batch_id: int) -> None:
        """Read only logs of earlier batches, so that a replayed batch writes the same rows again."""
        earlier = read_log(spark, f"{state_dir}/doctors", "src string", before_batch=batch_id)
        write_batch(batch.where("dst is null").select("src").distinct().join(earlier, "src", "left_anti"),
                    f"{state_dir}/doctors", batch_id)
        arrived = spark.read.schema("src string").parquet(batch_path(f"{state_dir}/doctors", batch_id))
        registered = earlier.union(arrived)
        pairs = batch.where("dst is not null").distinct().persist()
        try:
            write_batch(pairs.join(registered, "src", "left_anti"), f"{state_dir}/waiting", batch_id)
            waiting = read_log(spark, f"{state_dir}/waiting", EDGE_SCHEMA, before_batch=batch_id)
            found = pairs.join(registered, "src", "left_semi").union(waiting.join(arrived, "src", "left_semi"))
            write_batch(found, f"{state_dir}/edges", batch_id)
        finally:
            pairs.unpersist()

    run_available(visits.union(doctors).writeStream.foreachBatch(resolve)
                  .option("checkpointLocation", f"{state_dir}/checkpoint"), state_partitions)


def run_writes_stream(spark: SparkSession, visits_dir: str, prescriptions_dir: str, state_dir: str,
                      files_per_batch: int | None = None, state_partitions: int | None = None) -> None:
    """Doctor -Writes-> Prescription from visit and prescription streams joined on the appointment.

    The log keeps the pairs of every doctor.  Give ``current_edges`` the doctor register
    to read those that are edges; a doctor registered later brings in earlier pairs.
    ``state_partitions`` sets the shuffle partitions of the stream itself; the joins take those of the session.
    """
    nothing = F.lit(None).cast("string")
    visits = (file_stream(spark, visits_dir, declared_schema("patient_visits"), files_per_batch)
              .where(F.col("appointment_id").isNotNull() & F.col("doctor_id").isNotNull())
              .select(F.col("appointment_id").alias("appointment"), F.col("doctor_id").alias("src"), nothing.alias("dst")))
    rx = (file_stream(spark, prescriptions_dir, declared_schema("prescription_record"), files_per_batch)
          .where(F.col("appointment_id").isNotNull() & F.col("prescription_id").isNotNull())
          .select(F.col("appointment_id").alias("appointment"), nothing.alias("src"), F.col("prescription_id").alias("dst")))

    def match(batch: DataFrame, batch_id: int) -> None:
        """Read only lines of this batch and earlier ones, so that a replayed batch writes the same rows again."""
        log = f"{state_dir}/lines"
        write_batch(batch, log, batch_id)
        arrived = spark.read.schema(LINE_SCHEMA).parquet(batch_path(log, batch_id))
        earlier = read_log(spark, log, LINE_SCHEMA, before_batch=batch_id)
        found = []
        if not arrived.where("src is not null").isEmpty():
            found.append(_ends(arrived, "src").join(_ends(earlier.union(arrived), "dst"), "appointment"))
        if not arrived.where("dst is not null").isEmpty():
            found.append(_ends(earlier, "src").join(_ends(arrived, "dst"), "appointment"))
        write_batch(reduce(DataFrame.union, found or [arrived]).select("src", "dst"), f"{state_dir}/edges", batch_id)

    run_available(visits.union(rx).writeStream.foreachBatch(match)
                  .option("checkpointLocation", f"{state_dir}/checkpoint"), state_partitions)


def current_edges(spark: SparkSession, state_dir: str, sources: DataFrame | None = None) -> DataFrame:
    """Distinct edges found so far; with ``sources``, a one-column table of keys, only those that start at one of them."""
    edges = read_log(spark, f"{state_dir}/edges", EDGE_SCHEMA)
    if sources is not None:
        edges = edges.join(sources.select(F.col(sources.columns[0]).alias("src")), "src", "left_semi")
    return edges.distinct()

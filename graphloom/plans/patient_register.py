"""People in the front-desk register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.ordering import LINE_ORDER
from graphloom.operators.components import component_members
from graphloom.operators.similar_text import one_edit_pairs
from graphloom.session import materialize, new_run_dir
from graphloom.sources.extracts import read_table
from graphloom.sources.graph_store import SnapshotWriter

UNKNOWN_BIRTH_DATE = "1900-01-01"


def _stripped(text: Column) -> Column:
    """Text without outer white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit(""))


def duplicate_people(register: DataFrame, review_dir: str) -> DataFrame:
    """Ids that seem to be one person: (patient_id, person_id, group_size), for groups of two or more.

    The latest line of an id counts.  Two ids match if their known birth dates are equal and their names are, or are one
    typing error apart, whatever their case and outer white space; ids linked by matches are one group, named after its
    smallest id.

    The matches are written to ``review_dir`` as the table ``matching_pairs``, with the names as typed.  Ids with the same
    name and birth date are each paired with the smallest of them, which stands for all in the other pairs, so a name
    that is registered many times makes as many rows and not their square.
    """
    spark = register.sparkSession
    latest = (register.where("patient_id is not null").groupBy("patient_id")
              .agg(F.max_by(F.struct("patient_name", "birth_date"), F.struct(*LINE_ORDER)).alias("line")))
    entries = materialize(latest.select(
        "patient_id", F.col("line.patient_name").alias("typed"), F.lower(_stripped(F.col("line.patient_name"))).alias("name"),
        F.nullif(_stripped(F.col("line.birth_date")), F.lit(UNKNOWN_BIRTH_DATE)).alias("birth"))
        .where("name is not null and birth is not null"), "register")
    people = materialize(entries.groupBy("birth", "name").agg(
        F.min(F.struct("patient_id", "typed")).alias("first")), "people")
    same = (entries.join(people, ["birth", "name"]).where("patient_id <> first.patient_id")
            .select("first", F.struct("patient_id", "typed").alias("other")))
    similar = (one_edit_pairs(people.select("birth", "name"), "birth", "name")
               .join(people.select("birth", F.col("name").alias("a"), "first"), ["birth", "a"])
               .join(people.select("birth", F.col("name").alias("b"), F.col("first").alias("other")), ["birth", "b"])
               .select("first", "other"))
    review = SnapshotWriter(spark, review_dir)
    pairs = spark.read.parquet(review.write_table("matching_pairs", same.union(similar).select(
        "first.patient_id", F.col("first.typed").alias("patient_name"),
        F.col("other.patient_id").alias("other_id"), F.col("other.typed").alias("other_name"))))
    review.commit()
    return component_members(pairs.select(F.col("patient_id").alias("a"), F.col("other_id").alias("b"))).select(
        F.col("node").alias("patient_id"), F.col("root").alias("person_id"), F.col("size").alias("group_size"))


def find_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """People registered under several ids because their name was typed differently; merges nothing."""
    return duplicate_people(read_table(spark, data_dir, "patient_register"), new_run_dir(spark, "duplicate-patients"))

"""Prepare a training corpus from a table of documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  Between stages the documents are written as Parquet
and read again, so a lost executor costs the work of one stage at most.  All stages but the last keep the columns of
``documents``; ``data_dir`` holds the tables ``labels`` and ``benchmark`` that two stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm.decontamination import drop_contaminated
from graphloom.llm.mixing import repeat_to_mixture
from graphloom.llm.quality import drop_low_quality
from graphloom.llm.sharding import shard_column
from graphloom.llm.simhash import drop_near_duplicates
from graphloom.session import materialize

SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives the words of its target."""
    return repeat_to_mixture(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard``; shards have nearly equal bytes."""
    return docs.withColumn("shard", shard_column(docs, SHARDS))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

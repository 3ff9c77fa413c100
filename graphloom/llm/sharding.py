"""Shards of like size for a table of documents, with equal texts kept together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.session import materialize

ATOM_BITS = 16
ROW_OVERHEAD = 16
_ROWS_PER_BLOCK = 1_000_000
_BLOCKS_PER_SHARD = 64


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity at which ``sizes``, kept in order, fit into so many shards.

    Binary search over capacities; each one is checked greedily, filling a shard as far as it goes.
    """
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def partition_contiguously(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard after the first, so that the largest shard is as small as possible.

    Among the cuts that keep to the smallest capacity, each shard ends where it comes nearest to an equal share of
    what is left, as long as the rest still fits.  Shards at the end stay empty if there are fewer groups.
    """
    capacity, ends, cuts, at = smallest_capacity(sizes, shards), [0, *accumulate(sizes)], [], 0
    # latest[k]: the earliest place from which the rest fits into k shards
    earliest = [len(sizes)]
    for _ in range(shards):
        start = max(0, ends[earliest[-1]] - capacity)
        earliest.append(bisect_right(ends, start - 1) if start else 0)
    for left in range(shards, 1, -1):
        aim = ends[at] + (ends[-1] - ends[at]) / left
        end = bisect_right(ends, aim) - 1
        if end < len(sizes) and ends[end + 1] - aim < aim - ends[end]:
            end += 1
        last = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(end, earliest[left - 1], at), last)
        cuts.append(at)
    return cuts


def _atom(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - ATOM_BITS)


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text, none for null, plus a fixed overhead for each row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def shard_column(docs: DataFrame, shards: int) -> Column:
    """An expression of ``text`` that gives each document of ``docs`` its shard, 0 to ``shards`` - 1.

    Texts are grouped by the upper bits of a hash, at most 65,536 groups however large the table, so only that many
    sums reach the driver.  Groups at least as large as an equal share of what is left, such as thousands of copies
    of one text, take a shard each; the others, in order of hash, are cut into contiguous runs.
    """
    text = F.coalesce("text", F.lit(""))
    sums = docs.groupBy(_atom(text).alias("atom")).agg(F.sum(text_size("text")).alias("size")).collect()
    groups = sorted(((r["size"], r["atom"]) for r in sums), reverse=True)
    rest, alone = sum(size for size, _ in groups), []
    while len(alone) < min(shards - 1, len(groups)) and groups[len(alone)][0] * (shards - len(alone)) >= rest:
        rest -= groups[len(alone)][0]
        alone.append(groups[len(alone)][1])
    others = sorted((atom, size) for size, atom in groups[len(alone):])
    cuts = partition_contiguously([size for _, size in others], shards - len(alone))
    bounds = [others[c][0] if c < len(others) else 1 << ATOM_BITS for c in cuts]
    atom = _atom(text)
    shard = F.lit(len(alone))
    for bound in bounds:
        shard = shard + (atom >= bound).cast("int")
    for i, own in enumerate(alone):
        shard = F.when(atom == own, i).otherwise(shard)
    return shard.cast("int")


def add_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps in a new column ``slot``.

    Each shard is cut into blocks by a hash of all columns; rows are numbered inside their block and start after
    the rows of the blocks before it, so no task sorts a whole shard.
    """
    rows = materialize(rows, "shards")
    blocks = max(_BLOCKS_PER_SHARD, rows.count() // (shards * _ROWS_PER_BLOCK))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)))
    in_shard = Window.partitionBy("shard").orderBy("_block")
    starts = rows.groupBy("shard", "_block").agg(F.count("*").alias("_n")).withColumn(
        "_start", F.sum("_n").over(in_shard) - F.col("_n")).drop("_n")
    in_block = Window.partitionBy("shard", "_block").orderBy(*[c for c in rows.columns if c not in ("shard", "_block")])
    return (rows.withColumn("_at", F.row_number().over(in_block) - 1).join(F.broadcast(starts), ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_at")).drop("_block", "_at", "_start"))


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place documents into shards of nearly equal bytes, equal texts together.

    Returns ``doc_id``, ``size`` (bytes and overhead), ``text_crc32``, ``law`` (``bytes``: sizes near equal),
    ``shard``, ``slot`` (gapless from 0 in its shard) and ``grown_shard`` (null: this law moves rows when shards are
    added), one row for each row of ``docs``.  Null texts go with empty ones.  Repeated rows get slots of their own.
    """
    placed = docs.select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), shard_column(docs, shards).alias("shard"))
    return add_slots(placed, shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of the whole ``documents`` table."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Near-duplicate documents by SimHash: fingerprints a few bits apart, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graphloom.operators.components import connected_components
from graphloom.session import materialize

_SEED = 42
_CHUNK = 1 << 18
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSET = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the shingles' XXH64 values have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer words than a
    shingle counts as one shingle; one without words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) < words_per_shingle:
        words = [b" ".join(words)]
        words_per_shingle = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False))
    count = len(words) - words_per_shingle + 1
    ones = np.zeros((8, 8), dtype=np.int64)
    while len(part := np.fromiter(map(xxh64_intdigest, islice(shingles, _CHUNK), repeat(_SEED)), dtype="<u8")):
        seen = np.bincount((part.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSET).ravel(), minlength=2048)
        ones += seen.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > count, bitorder="little").tobytes(), "little")


def simhash_column(text: str | Column, words_per_shingle: int = 3) -> Column:
    """``simhash`` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, words_per_shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of_batches(text)


def _variants(fingerprint: Column) -> Column:
    """Index keys of a fingerprint: each half with each of its 32 bits left out.

    Of two fingerprints at most two bits apart, one half differs by at most one bit, so they share a key.  A key
    holds the half's other 31 bits, the place of the missing bit and which half it is.
    """
    halves = [(0, fingerprint.bitwiseAND(0xFFFFFFFF)), (1, F.shiftrightunsigned(fingerprint, 32))]
    return F.array(*[half.bitwiseAND(0xFFFFFFFF ^ (1 << bit)).bitwiseOR(F.lit((side * 32 + bit) << 32))
                     for side, half in halves for bit in range(32)])


def linked_pairs(codes: DataFrame, most_bits: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of ids whose fingerprints differ by 1 to ``most_bits`` (at most 2) bits, each pair once.

    ``codes`` has one row for each distinct ``fingerprint``, with an ``id``.  The join meets a pair under each key
    it shares; only one of these counts.  A lower half that differs by one bit has one common key, an equal one is
    taken at bit 0, and the upper half counts only where the lower one differs by two bits.

    A fingerprint makes 64 keys, which Spark's estimate of the table's size leaves out: without the hint it would
    broadcast millions of keys from a small file.
    """
    if not 1 <= most_bits <= 2:
        raise ValueError("two halves find fingerprints that differ by one or two bits only")
    keyed = codes.select("id", "fingerprint", F.explode(_variants(F.col("fingerprint"))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    low = apart.bitwiseAND(0xFFFFFFFF)
    place = F.shiftrightunsigned(F.col("a.key"), 32)
    first = F.when(low == 0, place == 0).when(F.bit_count(low) == 1, place < 32).otherwise(place == 32)
    return a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(apart) <= most_bits) & first).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """Group documents linked by fingerprints at most ``most_bits`` apart.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest ``doc_id``
    that can be reached over links, the document itself included: one row for each row of ``docs``.

    Equal texts share one fingerprint and are linked as one, so thousands of copies cost one entry in the index.
    Null and empty texts have fingerprint zero and group together.  Rows without a ``doc_id`` link
    others like any row; their group is null if no row with an id is in it.  Repeated rows stay repeated; no rows give no rows.
    """
    printed = materialize(docs.select("doc_id", simhash_column("text", words_per_shingle).alias("fingerprint")),
                          "simhash")
    codes = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-codes")
    # Fingerprints are the nodes, so one that only rows without a doc_id have still links others.
    roots = connected_components(linked_pairs(codes.select("fingerprint", F.col("fingerprint").alias("id")), most_bits))
    rooted = codes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    groups = materialize(rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select(
        "fingerprint", "component_id"), "simhash-groups")
    return printed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest id of each group of ``near_duplicate_groups``, all columns unchanged.

    Rows that share a ``doc_id`` are one document and stay or go together; rows without one stay.
    """
    repeats = (near_duplicate_groups(docs, words_per_shingle, most_bits)
               .where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(materialize(repeats, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Texts that are one typing error apart, found by an equality join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_pairs(rows: DataFrame, block: str, text: str) -> DataFrame:
    """Pairs of different texts of one block that one inserted, deleted or replaced character makes equal.

    ``rows`` holds each (``block``, ``text``) once; null in either matches nothing.  Returns ``block``, ``a`` and ``b``,
    a before b.  Characters are Unicode code points.

    Two such texts always share the whole text or a text with one character left out, so these variants are joined by
    their hashes, and the edit distance then decides.  A block is never compared with itself as a whole: texts share a
    variant only if they differ in one place or two.  A text of n characters makes n + 1 variants of 8 bytes.
    Spark's estimate of the table's size leaves that out, so the hint keeps it from broadcasting them all.
    """
    whole = F.col(text)
    variants = F.transform(F.sequence(F.lit(0), F.length(whole)), lambda i: F.xxhash64(
        F.when(i == 0, whole).otherwise(F.concat(F.substr(whole, F.lit(1), i - 1), F.substr(whole, i + 1)))))
    keyed = rows.where(F.col(block).isNotNull() & whole.isNotNull()).select(
        block, text, F.explode(F.array_distinct(variants)).alias("variant"))
    return (keyed.withColumnRenamed(text, "a").join(keyed.withColumnRenamed(text, "b").hint("merge"), [block, "variant"])
            .where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) >= 0)).select(block, "a", "b").distinct())

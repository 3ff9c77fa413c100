"""Columns that reference another table's key by their values, whatever the columns are called."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.discovery import JOIN_MIN_COVERAGE, KEY_TOLERANCE
from graphloom.session import materialize

_COMPARED = ("string", "byte", "short", "integer", "long")
_NOT_COMPARED = ("extract_file", "line_no")
_LONG_TEXT = 64


def _values(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, value) of every text and integer column; long texts as their digest."""
    columns = [f.name for f in df.schema if f.dataType.typeName() in _COMPARED and f.name not in _NOT_COMPARED]
    text = [F.col(f"`{c}`").cast("string") for c in columns]
    kv = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(F.length(t) > _LONG_TEXT, F.sha2(t, 512)).otherwise(t)
                            .alias("value")) for c, t in zip(columns, text, strict=True)])
    return df.select(F.lit(name).alias("table_name"), F.inline(kv))


def _row_digests(name: str, df: DataFrame) -> DataFrame:
    """(table_name, digest_0, digest_1): 128 bits that tell apart rows which differ in any column."""
    values = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return df.select(F.lit(name).alias("table_name"), *[F.xxhash64(F.lit(i), *values).alias(f"digest_{i}") for i in (0, 1)])


def value_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ref_table, ref_column, n_distinct, n_covered, n_ref_distinct, is_tightest).

    One row for each column and key of different tables where at least 95% of the column's distinct values are values
    of the key.  A key is any column that nulls and repeats leave at least 95% of its rows.  Each value is grouped once
    with all columns that hold it; how often each such set of columns occurs then tells every pair's overlap, so no pair
    of columns is ever joined.  Rows equal in every column count once; they are counted by digests, not as whole rows.
    """
    held = materialize(reduce(DataFrame.unionByName, [_values(t, df) for t, df in tables.items()]).distinct(),
                       "column-values")
    rows = (reduce(DataFrame.unionByName, [_row_digests(t, df) for t, df in tables.items()]).distinct()
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows")))
    columns = materialize(held.groupBy("table_name", "column_name").agg(F.count("value").alias("n_distinct"))
                          .join(rows, "table_name"), "column-sizes")
    holders = (held.where(F.col("value").isNotNull()).groupBy("value")
               .agg(F.array_sort(F.collect_list(F.struct("table_name", "column_name"))).alias("columns"))
               .groupBy("columns").agg(F.count(F.lit(1)).alias("n")))
    overlap = (holders.select("n", "columns", F.inline("columns"))
               .select("n", "table_name", "column_name", F.inline("columns").alias("ref_table", "ref_column"))
               .where("table_name <> ref_table")
               .groupBy("table_name", "column_name", "ref_table", "ref_column").agg(F.sum("n").alias("n_covered")))
    keys = columns.where(F.col("n_rows") - F.col("n_distinct") <= F.lit(KEY_TOLERANCE) * F.col("n_rows")).select(
        F.col("table_name").alias("ref_table"), F.col("column_name").alias("ref_column"),
        F.col("n_distinct").alias("n_ref_distinct"))
    found = materialize(overlap.join(columns.drop("n_rows"), ["table_name", "column_name"])
                        .join(keys, ["ref_table", "ref_column"])
                        .where(F.col("n_covered") >= F.lit(JOIN_MIN_COVERAGE) * F.col("n_distinct")), "references")
    least = found.groupBy("table_name", "column_name").agg(F.min("n_ref_distinct").alias("least"))
    return found.join(least, ["table_name", "column_name"]).select(
        "table_name", "column_name", "ref_table", "ref_column", "n_distinct", "n_covered", "n_ref_distinct",
        (F.col("n_ref_distinct") == F.col("least")).alias("is_tightest"))

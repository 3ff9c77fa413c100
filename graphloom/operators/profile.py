"""Column profiling over many tables at once.

Every data column of every table is *stacked* into ``(table_name, column_name,
ordinal, value)`` rows with an ``explode`` over a literal array, so one scan of a
table profiles all its columns and one aggregation profiles all tables.  The
first aggregation runs on (column, value), so each task ships one row per
distinct value and hot values collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.names import is_key_like
from graphloom.sources.extracts import PROVENANCE_COLUMNS, distinct_lines

# Distinct values are estimated from sketches of up to 2^14 hashes, exact below that number.
SKETCH_BITS = 14


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in PROVENANCE_COLUMNS]


def identifier_columns(df: DataFrame) -> list[str]:
    return [c for c in data_columns(df) if is_key_like(c)]


def lines(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct lines of every table that carries provenance (others unchanged)."""
    return {n: distinct_lines(df) if "line_no" in df.columns else df for n, df in tables.items()}


def stacked(tables: dict[str, DataFrame], columns: dict[str, Sequence[str]] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """(table_name, column_name, ordinal, value[, keep...]) for every chosen column of every row.

    Values are cast to text; ``ordinal`` is the 1-based position among data columns.
    """
    frames = []
    for name, df in tables.items():
        cols = data_columns(df)
        chosen = list(columns[name]) if columns is not None else cols
        if not chosen:
            continue
        kv = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(cols.index(c) + 1).alias("ordinal"),
                     F.col(f"`{c}`").cast("string").alias("value")) for c in chosen]))
        frames.append(df.select(F.lit(name).alias("table_name"), kv.alias("kv"), *keep)
                      .select("table_name", "kv.column_name", "kv.ordinal", "kv.value", *keep))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _every_column(tables: dict[str, DataFrame], counts: DataFrame) -> DataFrame:
    """``counts`` with a row of zeros for each data column it lacks, as those of empty tables."""
    catalog = next(iter(tables.values())).sparkSession.createDataFrame(
        [(t, c, i) for t, df in tables.items() for i, c in enumerate(data_columns(df), 1)],
        "table_name string, column_name string, ordinal int")
    return F.broadcast(catalog).join(counts, ["table_name", "column_name"], "left").fillna(
        0, [c for c in counts.columns if c.startswith("n_") or c == "distinct_estimate"])


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal, n_lines, n_null, n_distinct) over distinct lines."""
    values = (stacked(lines(tables)).groupBy("table_name", "column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    return _every_column(tables, values.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("value").cast("bigint").alias("n_distinct")))


def _distinct_estimate(value: Column) -> Column:
    """Estimated number of distinct non-null texts; the prefix lets empty text count as a value."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), value), SKETCH_BITS)),
                      F.lit(0)).cast("double")


def profile_columns_approx(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_rows, n_null, distinct_estimate) over all stored rows.

    One sketch for each column, merged from those of the tasks: values are never shuffled.
    """
    return _every_column(tables, stacked(tables).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"),
        _distinct_estimate(F.col("value")).alias("distinct_estimate"))).drop("ordinal")


FILE_PROFILE = ("table_name string, column_name string, extract_file string, extract_ts timestamp, n_lines bigint, "
                "n_null bigint, sketch binary")


def profile_new_files(tables: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """One profile for each column of each extract file that ``known`` (profiles stored before) lacks.

    Lines of other files are left out before anything is counted.  ``sketch`` holds the column's distinct values in a
    form that can be merged with those of other files.
    """
    files = known.select("table_name", "extract_file").distinct()
    fresh = {t: df.join(files.where(F.col("table_name") == t).select("extract_file"), "extract_file", "left_anti")
             for t, df in tables.items()}
    return stacked(lines(fresh), keep=("extract_file", "extract_ts")).groupBy(
        "table_name", "column_name", "extract_file").agg(
        F.max("extract_ts").alias("extract_ts"), F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.theta_sketch_agg(F.concat(F.lit("="), "value"), SKETCH_BITS).alias("sketch"))


def monthly_profiles(profiles: DataFrame) -> DataFrame:
    """(table_name, column_name, month, n_lines, n_null, distinct_estimate): every column as it stood at each month's end.

    Counts and sketches of files are merged by month and then over all months so far, so no line is read again.
    """
    monthly = profiles.groupBy("table_name", "column_name", F.date_format("extract_ts", "yyyy-MM").alias("month")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_null").alias("n_null"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    so_far = (Window.partitionBy("table_name", "column_name").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "table_name", "column_name", "month", F.sum("n_lines").over(so_far).alias("n_lines"),
        F.sum("n_null").over(so_far).alias("n_null"),
        F.theta_union_agg("sketch", SKETCH_BITS).over(so_far).alias("sketch")).select(
        "table_name", "column_name", "month", "n_lines", "n_null",
        F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("distinct_estimate"))


def identifier_pairs(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(table, column_a, column_b) for every unordered pair of identifier columns, a before b."""
    out = []
    for name, df in tables.items():
        ids = identifier_columns(df)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                out.append((name, a, b))
    return out


def stacked_pairs(tables: dict[str, DataFrame], pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(table_name, column_a, column_b, a, b) for every row and chosen pair, both ends non-null."""
    frames = []
    for name, df in tables.items():
        mine = [(a, b) for t, a, b in pairs if t == name]
        if not mine:
            continue
        kv = F.explode(F.array(*[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                     F.col(f"`{a}`").cast("string").alias("a"), F.col(f"`{b}`").cast("string").alias("b"))
            for a, b in mine]))
        frames.append(df.select(F.lit(name).alias("table_name"), kv.alias("kv"))
                      .select("table_name", "kv.column_a", "kv.column_b", "kv.a", "kv.b"))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("a").isNotNull() & F.col("b").isNotNull())


def distinct_pairs_estimate(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_a, column_b, pairs_estimate): distinct value pairs of each identifier pair."""
    spark, pairs = next(iter(tables.values())).sparkSession, identifier_pairs(tables)
    every = spark.createDataFrame(pairs, "table_name string, column_a string, column_b string")
    if not pairs:
        return every.withColumn("pairs_estimate", F.lit(0.0))
    pair = F.concat(F.length("a").cast("string"), F.lit(":"), F.col("a"), F.col("b"))
    found = stacked_pairs(tables, pairs).groupBy("table_name", "column_a", "column_b").agg(
        _distinct_estimate(pair).alias("pairs_estimate"))
    return F.broadcast(every).join(found, ["table_name", "column_a", "column_b"], "left").fillna(0, ["pairs_estimate"])


def hot_values(tables: dict[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """(table_name, column_name, value, share_estimate) for identifier values holding at least
    ``min_share`` of their table's stored rows (copies included; nulls are not values).

    Candidates come from ``freqItems`` at half the threshold: a frequent-items pass
    that keeps at most ``1 / support`` counters per column and task, and misses no
    value more frequent than its support.  Only those candidates (a set bounded by
    construction) are broadcast and counted exactly, so the job never shuffles the
    table's distinct identifier values.
    """
    spark = next(iter(tables.values())).sparkSession
    support = min_share / 2
    candidates = []
    for name, df in tables.items():
        ids = identifier_columns(df)
        if not ids:
            continue
        found = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in ids]).stat.freqItems(ids, support)
        row = found.collect()[0]
        for c in ids:
            candidates += [(name, c, v) for v in row[f"{c}_freqItems"] if v is not None]
    cand = spark.createDataFrame(candidates, "table_name string, column_name string, value string")
    s = stacked(tables, {n: identifier_columns(df) for n, df in tables.items()})
    counts = (s.join(F.broadcast(cand), ["table_name", "column_name", "value"], "left_semi")
              .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = None
    for name, df in tables.items():
        t = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        totals = t if totals is None else totals.unionByName(t)
    return (counts.join(F.broadcast(totals), "table_name")
            .select("table_name", "column_name", "value", (F.col("n") / F.col("rows")).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))


def key_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw identifier values equal after trimming white space and upper-casing.

    (table_name, column_name, canonical, n_variants, variants, n_lines)
    """
    s = stacked(lines(tables), {n: identifier_columns(df) for n, df in tables.items()})
    per_value = (s.where(F.col("value").isNotNull())
                 .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n_lines")))
    canonical = F.upper(F.regexp_replace("value", r"^\s+|\s+$", ""))
    return (per_value.withColumn("canonical", canonical)
            .groupBy("table_name", "column_name", "canonical")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("value")).alias("variants"),
                 F.sum("n_lines").cast("bigint").alias("n_lines"))
            .where(F.col("n_variants") >= 2))

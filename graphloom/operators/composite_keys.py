"""The smallest column sets that identify a table's rows, for tables without a single key."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import batched, combinations
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.discovery import KEY_TOLERANCE
from graphloom.operators.profile import data_columns

RESULT = "table_name string, key_columns array<string>, n_rows bigint, n_violations bigint"
_SKETCH_ERROR = 0.02
_FINE_SKETCH_BITS = 17
_FINE_SKETCH_ERROR = 1.04 / 2 ** (_FINE_SKETCH_BITS / 2)
_SETS_PER_SCAN = 128


def _complete(columns: tuple[str, ...]):
    """True where none of the columns is null."""
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in columns])


def _rough_count(value: Column) -> Column:
    return F.approx_count_distinct(value, _SKETCH_ERROR)


def _fine_count(value: Column) -> Column:
    """A closer estimate whose sketches take 128 KB each, for the few sets that a rough one leaves."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, _FINE_SKETCH_BITS)), F.lit(0))


def _at_most(rows: DataFrame, sets: list[tuple[str, ...]], count: Callable[[Column], Column], error: float
             ) -> dict[tuple[str, ...], float]:
    """Distinct complete combinations, estimated plus six standard errors.

    Many sets share one scan, and no values are shuffled.
    """
    found = {}
    for some in batched(sets, _SETS_PER_SCAN):
        row = rows.agg(*[count(F.when(_complete(s), F.xxhash64(*[f"`{c}`" for c in s]))) for s in some]).first()
        found.update({s: guess * (1 + 6 * error) + 1 for s, guess in zip(some, row, strict=True)})
    return found


def _exact(rows: DataFrame, sets: dict[tuple[str, ...], str]) -> dict[tuple[str, ...], int]:
    """Numbers of distinct complete combinations, told apart by 128 bits of hashes.

    ``sets`` names a column of each set to bring its equal combinations together.  Sets with the same such column share
    one shuffle of the rows, so what is shuffled does not grow with each set.
    """
    found = dict.fromkeys(sets, 0)
    for together in sorted(set(sets.values())):
        for some in batched([s for s, c in sets.items() if c == together], _SETS_PER_SCAN):
            keyed = F.array(*[F.when(_complete(s), F.struct(
                F.lit(i).alias("i"), *[F.xxhash64(F.lit(seed), *[f"`{c}`" for c in s]).alias(f"h{seed}")
                                       for seed in (0, 1)])) for i, s in enumerate(some)])
            by = F.col(f"`{together}`")
            counts = (rows.where(by.isNotNull()).select(*[f"`{c}`" for c in dict.fromkeys(c for s in some for c in s)])
                      .repartition(by).select(by.alias("together"), F.inline(F.array_compact(keyed))).distinct()
                      .groupBy("i").count().collect())
            found.update({some[r["i"]]: r["count"] for r in counts})
    return found


def _count_rows(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of distinct rows and of those with a null, by column; only hashes of rows are shuffled."""
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in rows.columns])
    n, *missing = rows.select(nulls.alias("nulls"), *[
        F.xxhash64(F.lit(seed), *[f"`{c}`" for c in rows.columns]).alias(f"h{seed}") for seed in (0, 1)]).distinct().agg(
        F.count(F.lit(1)), *[F.count_if(F.substring("nulls", i, 1) == "1") for i in range(1, len(rows.columns) + 1)]).first()
    return n, dict(zip(rows.columns, missing, strict=True))


def smallest_keys(rows: DataFrame, columns: list[str], tolerance: float = KEY_TOLERANCE
                  ) -> tuple[int, dict[tuple[str, ...], int]]:
    """The number of rows, and every smallest column set that identifies them, with its violations.

    A set's violations are the rows with a null in it and the rows that repeat another one's values; it qualifies with
    at most ``tolerance`` of all rows.  Sets are searched by size, and none that contains a qualifying one is looked at.
    A set is counted only if the product of its columns' distinct values, and that of a part it extends by one column,
    leave a chance.  Rough, then fine sketches sort out sets that miss the limit by over six standard errors; the others
    are counted exactly.  Rows equal in every column of ``rows`` count once.  The search grows with the number of column
    sets, not only with the rows.
    """
    n, nulls = _count_rows(rows)
    usable = [c for c in columns if nulls[c] <= tolerance * n]
    needed = (1 - tolerance) * n
    found: dict[tuple[str, ...], int] = {}
    most: dict[tuple[str, ...], float] = {}  # no more distinct combinations than this, by set
    for size in range(1, len(usable) + 1):
        sets = [s for s in combinations(usable, size) if not any(set(k) <= set(s) for k in found)]
        if not sets:
            break
        for s in sets if size > 1 else []:
            parts = [s[:i] + s[i + 1:] for i in range(size)]
            most[s] = min([prod(most[c,] for c in s)] + [most[p] * most[c,] for p, c in zip(parts, s, strict=True)])
        hopeful = [s for s in sets if size == 1 or most[s] >= needed]
        for count, error in ((_rough_count, _SKETCH_ERROR), (_fine_count, _FINE_SKETCH_ERROR)):
            guessed = _at_most(rows, hopeful, count, error)
            most.update({s: min(most.get(s, n), guess) for s, guess in guessed.items()})
            hopeful = [s for s in hopeful if most[s] >= needed]
        exact = _exact(rows, {s: max(s, key=lambda c: most[c,]) for s in hopeful})
        most.update(exact)
        found.update({s: n - distinct for s, distinct in exact.items() if n - distinct <= tolerance * n})
    return n, found


def discover_composite_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``smallest_keys`` of each table: (table_name, key_columns, n_rows, n_violations).

    Rows equal in every column count once.  Provenance and floating-point columns are no candidates.  A table without
    any key has one row with an empty set.
    """
    out = []
    for name, df in tables.items():
        columns = [c for c in data_columns(df) if df.schema[c].dataType.typeName() not in ("float", "double")]
        n, keys = smallest_keys(df, columns)
        out += [(name, list(s), n, violations) for s, violations in keys.items()] or [(name, [], n, None)]
    return spark.createDataFrame(out, RESULT)

"""Discovery jobs over the five source extracts: catalog, profiles, proposals, whole discovery.

These replace asking a language model which entities and relationships a set of
column names holds: every proposal here is measured on the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.names import is_key_like, stem
from graphloom.operators import composite_keys
from graphloom.operators import discovery as dv
from graphloom.operators import profile as pf
from graphloom.operators.proposal import propose_mapping, store_proposal
from graphloom.operators.value_references import value_references
from graphloom.session import materialize, new_run_dir
from graphloom.sources.extracts import MAPPING_TABLE, SOURCE_TABLES, read_tables
from graphloom.sources.extracts import catalog_table_schemas as schema_rows


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, SOURCE_TABLES)


def catalog_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the six tables in stored order with its simple type (schemas only)."""
    tables = read_tables(spark, data_dir, (*SOURCE_TABLES, MAPPING_TABLE))
    return spark.createDataFrame(schema_rows(tables),
                                 "table_name string, ordinal int, column_name string, data_type string")


CATALOG_TABLE_SCHEMAS_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
       WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in (*SOURCE_TABLES, MAPPING_TABLE))})
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, nulls and distinct values of every data column, over distinct lines."""
    return pf.profile_columns(_tables(spark, data_dir)).select(
        "table_name", "column_name", F.col("ordinal").cast("int"), "n_lines", "n_null", "n_distinct")


def _lines_sql(t: str) -> str:
    return f"(SELECT DISTINCT ON (extract_file, line_no) * FROM {t})"


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i} AS ordinal, count(*) AS n_lines, "
    f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM {_lines_sql(t)}"
    for t, cols in SOURCE_TABLES.items() for i, c in enumerate(cols, 1))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick screen of every data column: exact rows and nulls, estimated distinct values."""
    return pf.profile_columns_approx(_tables(spark, data_dir))


def hot_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier values holding at least 1% of their table's stored rows."""
    return pf.hot_values(_tables(spark, data_dir), 0.01)


def _ids(t: str) -> list[str]:
    return [c for c in SOURCE_TABLES[t] if is_key_like(c)]


HOT_KEY_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
    f"count(*) / (SELECT count(*) FROM {t}) AS share_estimate FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) >= 0.01 * (SELECT count(*) FROM {t})"
    for t in SOURCE_TABLES for c in _ids(t))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct value pairs of every same-table identifier pair, before building edges."""
    return pf.distinct_pairs_estimate(_tables(spark, data_dir))


def key_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw key values differing only by case or surrounding white space."""
    return pf.key_variants(_tables(spark, data_dir))


KEY_VARIANT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, canonical, count(*) AS n_variants,
       list_sort(list(v)) AS variants, sum(n) AS n_lines FROM (
         SELECT {c} AS v, upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS n
         FROM {_lines_sql(t)} WHERE {c} IS NOT NULL GROUP BY {c})
       GROUP BY canonical HAVING count(*) >= 2"""
    for t in SOURCE_TABLES for c in _ids(t))


def _profile(spark, data_dir):
    tables = _tables(spark, data_dir)
    prof = materialize(pf.profile_columns(tables), "profile")
    return tables, prof


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's leftmost key-like column with at most 5% nulls and repeats."""
    tables, prof = _profile(spark, data_dir)
    return dv.discover_keys(spark, tables, prof)


def _key_sql() -> str:
    parts = []
    for t, cols in SOURCE_TABLES.items():
        cands = " UNION ALL ".join(
            f"SELECT '{c}' AS key_column, {i} AS ord, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS "
            f"n_distinct, count(*) AS n_lines FROM {_lines_sql(t)}"
            for i, c in enumerate(cols, 1) if is_key_like(c))
        parts.append(f"""SELECT '{t}' AS table_name, k.key_column, n.n_lines, k.n_null, k.n_distinct
FROM (SELECT count(*) AS n_lines FROM {_lines_sql(t)}) n LEFT JOIN (
  SELECT * FROM ({cands}) WHERE n_null + (n_lines - n_null - n_distinct) <= 0.05 * n_lines
  ORDER BY ord LIMIT 1) k ON true""")
    return "\nUNION ALL\n".join(parts)


DISCOVER_KEYS_SQL = _key_sql()


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each key-like column determines, with the number of violating keys."""
    return dv.discover_dependencies(_tables(spark, data_dir))


DISCOVER_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, '{c}' AS column_name, count(*) AS n_keys,
       count(*) FILTER (WHERE nv > 1) AS n_violating,
       count(*) FILTER (WHERE nv > 1) <= 0.05 * count(*) AS determines
FROM (SELECT {k}, count(DISTINCT coalesce({c}, chr(0) || 'null')) AS nv FROM {_lines_sql(t)}
      WHERE {k} IS NOT NULL GROUP BY {k})"""
    for t, cols in SOURCE_TABLES.items() for k in cols if is_key_like(k) for c in cols if c != k)


def discover_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data column classed as identifier, ignored, category or property."""
    tables, prof = _profile(spark, data_dir)
    return dv.column_roles(spark, tables, prof).drop("ordinal")


def _roles_sql() -> str:
    parts = []
    for t, cols in SOURCE_TABLES.items():
        for c in cols:
            ident = "true" if is_key_like(c) else "false"
            ignored = "true" if c.lower() in ("comment", "comments", "note", "notes", "remark", "remarks") else "false"
            parts.append(f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CASE WHEN {ident} THEN 'identifier'
       WHEN {ignored} OR count({c}) = 0 THEN 'ignored'
       WHEN count(DISTINCT {c}) <= 50 AND count(DISTINCT {c}) <= 0.05 * count({c}) THEN 'category'
       ELSE 'property' END AS role,
  count(DISTINCT {c}) AS n_distinct FROM {_lines_sql(t)}""")
    return "\nUNION ALL\n".join(parts)


DISCOVER_COLUMN_ROLES_SQL = _roles_sql()


def discover_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed entity bindings from key, role and dependency profiles."""
    tables, prof = _profile(spark, data_dir)
    keys = dv.discover_keys(spark, tables, prof)
    roles = dv.column_roles(spark, tables, prof)
    deps = dv.discover_dependencies(tables, dv.property_columns(roles))
    return dv.discover_entities(spark, keys, roles, deps)


def discover_join_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns referencing another table's discovered key, with the share of values found there."""
    tables, prof = _profile(spark, data_dir)
    keys = materialize(dv.discover_keys(spark, tables, prof))
    return dv.discover_join_columns(spark, tables, keys)


def discover_same_table_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """One proposed relationship per pair of identifier columns of a table, with distinct pairs."""
    return dv.same_table_relationships(_tables(spark, data_dir))


DISCOVER_SAME_TABLE_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {a}, {b} FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)) AS n_pairs"
    for t in SOURCE_TABLES for i, a in enumerate(_ids(t)) for b in _ids(t)[i + 1:])


def discover_cross_table_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier pairs one discovered join apart that never share a table, with join sizes."""
    tables, prof = _profile(spark, data_dir)
    keys = materialize(dv.discover_keys(spark, tables, prof))
    joins = materialize(dv.discover_join_columns(spark, tables, keys))
    return dv.cross_table_relationships(spark, tables, joins)


def discover_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardinality of each same-table identifier pair and its proposed direction."""
    tables, prof = _profile(spark, data_dir)
    keys = materialize(dv.discover_keys(spark, tables, prof))
    return dv.direction(tables, keys)


def discover_category_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-only entities proposed for category columns, with their links to the table's key."""
    tables, prof = _profile(spark, data_dir)
    keys = materialize(dv.discover_keys(spark, tables, prof))
    roles = materialize(dv.column_roles(spark, tables, prof))
    return dv.category_entities(tables, keys, roles)


def discover_graph_schema(spark: SparkSession, data_dir: str, categories: bool = False) -> DataFrame:
    """Whole discovery: catalog, profile, propose entities and relationships, validate, store.

    The proposal is written as a metagraph (six tables) under a new folder, with
    the validation report beside it.  Returns the proposed relationships with their
    cardinality and the number of pairs each would produce.  With ``categories``
    category columns such as a semester become entities too.
    """
    tables = _tables(spark, data_dir)
    proposal = propose_mapping(spark, tables, categories=categories)
    store_proposal(spark, proposal, tables, new_run_dir(spark, "discovery"))
    return proposal.relationships


COMPOSITE_KEY_TABLES = ("patient_visits", "prescription_record", "course_records", "orders", "lineitem", "events")
REFERENCE_TABLES = (*SOURCE_TABLES, "patient_register", "customer", "supplier", "part", "orders", "lineitem", "nation",
                    "events")


def discover_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest column sets that identify the rows of extracts and of tables such as order lines."""
    return composite_keys.discover_composite_keys(spark, read_tables(spark, data_dir, COMPOSITE_KEY_TABLES))


def discover_value_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose values are those of another table's key, renamed foreign keys included."""
    return value_references(read_tables(spark, data_dir, REFERENCE_TABLES))


def stem_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(lower({c}), '^[a-z]_.+') THEN substr(lower({c}), 3) ELSE lower({c}) END"


# Distinct non-null values of every data column, and the discovered keys, for the oracles below.
_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, column_name, value FROM (UNPIVOT {t} ON "
    f"{', '.join(cols)} INTO NAME column_name VALUE value)"
    for t, cols in SOURCE_TABLES.items())
_CATALOG_VALUES = ", ".join(f"('{t}', '{c}', {i})" for t, cols in SOURCE_TABLES.items()
                            for i, c in enumerate(cols, 1))

DISCOVER_JOIN_COLUMNS_SQL = f"""
WITH keys AS ({DISCOVER_KEYS_SQL}),
cat AS (SELECT * FROM (VALUES {_CATALOG_VALUES}) AS c(table_name, column_name, ordinal)),
cand AS (SELECT c.table_name, c.column_name, k.table_name AS ref_table, k.key_column AS ref_column
         FROM cat c JOIN keys k ON {stem_sql("c.column_name")} = {stem_sql("k.key_column")}
         WHERE k.key_column IS NOT NULL AND c.table_name <> k.table_name),
vals AS ({_VALUES_SQL}),
counts AS (SELECT cand.table_name, cand.column_name, cand.ref_table, cand.ref_column,
                  count(v.value) AS n_distinct, count(r.value) AS n_covered
           FROM cand LEFT JOIN vals v ON v.table_name = cand.table_name AND v.column_name = cand.column_name
           LEFT JOIN vals r ON r.table_name = cand.ref_table AND r.column_name = cand.ref_column
                            AND r.value = v.value
           GROUP BY ALL)
SELECT *, CASE WHEN n_distinct = 0 THEN 0.0 ELSE n_covered / n_distinct END AS coverage,
       CASE WHEN n_distinct = 0 THEN 0.0 ELSE n_covered / n_distinct END >= 0.95 AS is_join
FROM counts
"""


def _direction_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        ids = _ids(t)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                parts.append(f"""SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b,
  (SELECT coalesce(avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END), 0.0) FROM
     (SELECT {b}, count(*) AS n FROM (SELECT DISTINCT {a}, {b} FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
      GROUP BY {b})) AS multi_a,
  (SELECT coalesce(avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END), 0.0) FROM
     (SELECT {a}, count(*) AS n FROM (SELECT DISTINCT {a}, {b} FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
      GROUP BY {a})) AS multi_b""")
    shares = "\nUNION ALL\n".join(parts)
    return f"""
WITH keys AS ({DISCOVER_KEYS_SQL}),
s AS ({shares}),
c AS (SELECT s.*, k.key_column,
        CASE WHEN multi_a <= 0.05 AND multi_b <= 0.05 THEN '1:1'
             WHEN (multi_a <= 0.05) <> (multi_b <= 0.05) THEN '1:N' ELSE 'N:M' END AS cardinality
      FROM s LEFT JOIN keys k USING (table_name)),
d AS (SELECT *, CASE WHEN cardinality = '1:N' THEN (CASE WHEN multi_b <= 0.05 THEN column_b ELSE column_a END)
                     WHEN key_column IS NOT DISTINCT FROM column_a AND key_column IS DISTINCT FROM column_b
                       THEN column_b
                     ELSE column_a END AS source_column FROM c)
SELECT table_name, column_a, column_b, multi_a, multi_b, cardinality, source_column,
       CASE WHEN source_column = column_a THEN column_b ELSE column_a END AS target_column
FROM d
"""


DISCOVER_DIRECTION_SQL = _direction_sql()


def _category_sql() -> str:
    parts = []
    for t, cols in SOURCE_TABLES.items():
        for c in cols:
            if is_key_like(c):
                continue
            links = " UNION ALL ".join(
                f"SELECT '{k}' AS key_column, count(*) AS n_links FROM (SELECT DISTINCT {k}, {c} FROM {t} "
                f"WHERE {k} IS NOT NULL AND {c} IS NOT NULL)" for k in _ids(t))
            if not links:
                continue
            parts.append(f"""SELECT r.table_name, r.column_name, r.n_distinct AS n_nodes, k.key_column, l.n_links
FROM roles r JOIN keys k ON k.table_name = r.table_name AND k.key_column IS NOT NULL
JOIN ({links}) l ON l.key_column = k.key_column
WHERE r.table_name = '{t}' AND r.column_name = '{c}' AND r.role = 'category'""")
    return (f"WITH roles AS ({DISCOVER_COLUMN_ROLES_SQL}), keys AS ({DISCOVER_KEYS_SQL})\n"
            + "\nUNION ALL\n".join(parts))


DISCOVER_CATEGORY_ENTITIES_SQL = _category_sql()


DISCOVER_ENTITIES_SQL = f"""
WITH keys AS ({DISCOVER_KEYS_SQL}),
roles AS ({DISCOVER_COLUMN_ROLES_SQL}),
deps AS ({DISCOVER_DEPENDENCIES_SQL}),
cat AS (SELECT * FROM (VALUES {_CATALOG_VALUES}) AS c(table_name, column_name, ordinal)),
ids AS (SELECT r.table_name, r.column_name, c.ordinal,
               CASE WHEN {stem_sql("r.column_name")} = 'id' THEN lower(r.table_name) || '_id'
                    ELSE {stem_sql("r.column_name")} END AS entity
        FROM roles r JOIN cat c USING (table_name, column_name) WHERE r.role = 'identifier'),
key_stems AS (SELECT i.entity, i.table_name FROM keys k JOIN ids i
              ON i.table_name = k.table_name AND i.column_name = k.key_column),
sourced AS (SELECT entity, table_name FROM key_stems
            UNION SELECT entity, table_name FROM ids WHERE entity NOT IN (SELECT entity FROM key_stems)),
key_bindings AS (SELECT i.* FROM ids i JOIN sourced s USING (entity, table_name)),
owners AS (SELECT kb.entity, kb.table_name, d.column_name AS prop, d.n_keys, kb.ordinal
           FROM key_bindings kb JOIN deps d ON d.table_name = kb.table_name AND d.key_column = kb.column_name
           JOIN roles r ON r.table_name = d.table_name AND r.column_name = d.column_name
           WHERE d.determines AND r.role = 'property'
           QUALIFY row_number() OVER (PARTITION BY kb.table_name, d.column_name ORDER BY d.n_keys, kb.ordinal) = 1)
SELECT entity, column_name AS property, true AS is_key, table_name AS source_table, column_name AS source_column
FROM key_bindings
UNION ALL
SELECT entity, prop, false, table_name, prop FROM owners
"""


def _cross_sql() -> str:
    together = set()
    for t_, cols in SOURCE_TABLES.items():
        st = {stem(c, t_) for c in cols if is_key_like(c)}
        together |= {(a, b) for a in st for b in st}
    parts = []
    for tbl, cols in SOURCE_TABLES.items():
        for c in cols:
            for u in SOURCE_TABLES:
                if u == tbl:
                    continue
                for k in _ids(u):
                    if stem(c, tbl) != stem(k, u):
                        continue
                    for a in _ids(tbl):
                        if a == c:
                            continue
                        for b in _ids(u):
                            if b == k or (stem(a, tbl), stem(b, u)) in together:
                                continue
                            lt, ut = _lines_sql(tbl), _lines_sql(u)
                            parts.append(f"""SELECT '{tbl}' AS left_table, '{a}' AS left_column, '{c}' AS join_column,
  '{u}' AS right_table, '{b}' AS right_column,
  (SELECT coalesce(sum(x.n * y.n), 0) FROM (SELECT {c} AS v, count(*) AS n FROM {lt} WHERE {c} IS NOT NULL GROUP BY 1) x
     JOIN (SELECT {k} AS v, count(*) AS n FROM {ut} WHERE {k} IS NOT NULL GROUP BY 1) y USING (v)) AS join_size,
  (SELECT count(*) FROM (SELECT DISTINCT l.{a}, r.{b} FROM {lt} l JOIN {ut} r ON l.{c} = r.{k}
     WHERE l.{a} IS NOT NULL AND r.{b} IS NOT NULL)) AS n_pairs
FROM (SELECT 1) WHERE ('{tbl}', '{c}', '{u}', '{k}') IN
  (SELECT table_name, column_name, ref_table, ref_column FROM joins WHERE is_join)""")
    return f"WITH joins AS ({DISCOVER_JOIN_COLUMNS_SQL})\n" + "\nUNION ALL\n".join(parts)


DISCOVER_CROSS_TABLE_RELATIONSHIPS_SQL = _cross_sql()

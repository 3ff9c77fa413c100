"""Raw extract tables.

Each source table is a text extract: every data column is a nullable string, and
each row carries its provenance ``extract_file`` (the daily file), ``line_no``
(its line in that file) and ``extract_ts`` (when that file was extracted).  The
same ``(extract_file, line_no)`` always holds the same row, but a line can be
delivered twice, so most jobs work over *distinct lines*.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.ordering import LINE_ID

PROVENANCE_COLUMNS = ("extract_file", "line_no", "extract_ts")

# Declared data columns of each extract, in file order; the first one is the key.
HOSPITAL_TABLES = {
    "patient_visits": ("appointment_id", "appointment_date", "patient_id", "patient_name",
                       "patient_age", "doctor_id", "comments"),
    "prescription_record": ("prescription_id", "diagnosis", "treatment", "appointment_id"),
    "doctors_record": ("doctor_id", "doctor_name", "specialization"),
}
UNIVERSITY_TABLES = {
    "professor_records": ("professor_id", "professor_name", "department_id", "designation",
                          "years_of_experience"),
    "course_records": ("course_id", "course_name", "credit", "professor_id", "semester",
                       "comments"),
}
SOURCE_TABLES = {**HOSPITAL_TABLES, **UNIVERSITY_TABLES}
MAPPING_TABLE = "mapping_docs"


def declared_schema(name: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in SOURCE_TABLES[name]]
    fields += [T.StructField("extract_file", T.StringType()),
               T.StructField("line_no", T.LongType()),
               T.StructField("extract_ts", T.TimestampType())]
    return T.StructType(fields)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in PROVENANCE_COLUMNS]


def check_columns(name: str, df: DataFrame) -> None:
    """Fail when an extract lacks one of its declared columns."""
    missing = [c for c in declared_schema(name).fieldNames() if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(extract_file, line_no)``: re-delivered copies collapse.

    Copies of a line are identical, so keeping any one of them is exact.
    """
    return df.dropDuplicates(list(LINE_ID))


def catalog_table_schemas(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    """(table, ordinal, column, simple type) for every column, read from schemas only."""
    rows = []
    for name, df in tables.items():
        for i, field in enumerate(df.schema.fields, 1):
            rows.append((name, i, field.name, simple_type(field.dataType)))
    return rows


def simple_type(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType,)):
        return "timestamp"
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp_ntz"
    return dt.simpleString()


# Quoted CSV as spreadsheets and databases write it: a quote in a value is doubled, line breaks may be inside quotes.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}


def read_text_tables(spark: SparkSession, folder: str, names: Iterable[str], file_format: str) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.<file_format>`` (``csv`` with a header, or ``parquet``), every value as text.

    Commas, quotes, line breaks and outer spaces survive; empty text becomes null.  A CSV file with line breaks in
    values cannot be split, so a large table should come as a folder of files.
    """
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"unknown format {file_format!r}: use csv or parquet")
    reader = spark.read.options(**CSV_OPTIONS) if file_format == "csv" else spark.read
    tables = {n: reader.format(file_format).load(os.path.join(folder, f"{n}.{file_format}")) for n in names}
    return {n: df.select(*[F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])
            for n, df in tables.items()}


def scan_csv_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.csv`` files with a header; every column stays a string."""
    return read_text_tables(spark, folder, names, "csv")


def list_tables(spark: SparkSession, folder: str, extension: str = "csv") -> list[tuple[str, str]]:
    """Find a folder's tables by real file extension: (table name, path), sorted.

    Only the path column of a ``binaryFile`` scan is read, so file contents never
    leave storage.  The table name is the file name without that one extension.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*.{extension}")
             .load(folder).select("path"))
    names = files.select(
        F.regexp_extract("path", rf"([^/]+)\.{extension}$", 1).alias("table"), "path")
    return sorted((r["table"], r["path"]) for r in names.collect())


def catalog_folder(spark: SparkSession, folder: str, extension: str = "csv") -> DataFrame:
    """(table_name, ordinal, column_name, data_type) for every table file of a folder.

    Tables are found by their real extension and sorted by name; for CSV only the
    header is read, so every column is a string as a header-only read gives it.
    """
    rows = []
    for name, path in list_tables(spark, folder, extension):
        reader = spark.read.option("header", True) if extension == "csv" else spark.read
        schema = reader.format(extension).load(path).schema
        rows += [(name, i, f.name, simple_type(f.dataType)) for i, f in enumerate(schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")

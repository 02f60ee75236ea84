"""Declared schemas of the input tables and readers for them.

Tables are Parquet datasets named ``<base_dir>/<name>.parquet``. Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PUNCH_RECORDS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("clock_in", T.StringType()),
    T.StructField("break_start", T.StringType()),
    T.StructField("break_end", T.StringType()),
    T.StructField("clock_out", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

OCR_REPLIES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORM_TRANSCRIPTS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("clock_in", T.StringType()),
    T.StructField("break_start", T.StringType()),
    T.StructField("break_end", T.StringType()),
    T.StructField("clock_out", T.StringType()),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("read_error", T.StringType()),
])

TABLE_SCHEMAS = {
    "punch_records": PUNCH_RECORDS_SCHEMA,
    "ocr_replies": OCR_REPLIES_SCHEMA,
    "form_transcripts": FORM_TRANSCRIPTS_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one named table under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_declared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a table and check its stored schema against the declared one."""
    return as_declared(read_table(spark, base_dir, name), name)


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name``, from rows read of it.

    Every declared column must exist with the declared type; extra stored
    columns are ignored. Raises :class:`SchemaMismatch` otherwise.
    """
    declared = TABLE_SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def punch_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, base_dir, "punch_records")


def ocr_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, base_dir, "ocr_replies")


def sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, base_dir, "sheet_rows")


def form_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, base_dir, "form_transcripts")


# Column names of the exported sheets and of hand-transcribed records, mapped to ours.
SHEET_COLUMN_NAMES = {
    "Data": "date_raw",
    "Entrada": "clock_in",
    "Início Intervalo": "break_start",
    "Fim Intervalo": "break_end",
    "Saída": "clock_out",
}


def load_timesheets(spark: SparkSession, path: str, fmt: str = "parquet",
                    columns: dict[str, str] | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Structured punch records from Parquet, CSV or JSON files as a punch table.

    ``columns`` maps the files' column names to ours (by default the sheet
    headers ``Data``, ``Entrada``, ``Início Intervalo``, ``Fim Intervalo``,
    ``Saída``); values are read as text, as punches are written. ``source``
    is the file each row came from. ``row_no`` is a mapped column when the
    files carry one; for Parquet files without one it is the row's 1-based
    position in its file, read from the file itself (no ordering job).
    """
    from pyspark.sql import functions as F

    mapping = dict(columns or SHEET_COLUMN_NAMES)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load(path)
    picked = [F.col(f"`{theirs}`").cast("long" if ours == "row_no" else "string").alias(ours)
              for theirs, ours in mapping.items() if theirs in raw.columns]
    source = F.col("_metadata.file_path").alias("source")
    if "row_no" in mapping.values():
        return raw.select(source, *picked)
    if fmt != "parquet":
        raise ValueError("map a row-number column: only Parquet files give each row's position")
    position = (F.col("_metadata.row_index") + 1).cast("long").alias("row_no")
    return raw.select(source, position, *picked)

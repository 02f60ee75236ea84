"""Jobs from uploaded files to a report: workbooks, photographed forms, CSV and JSON records.

The files come as Spark's binary-file reader gives them (``path``, ``content``),
from the ``upload_files`` or ``form_images`` table. Each job writes the report's
datasets and a table of rejects with reasons, and returns the detail rows. A
file that cannot be read rejects only itself. Report workbooks are written per
uploaded file, which bounds them by what a person put into one file.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada import session
from jornada.operators import layouts, records, report
from jornada.plans import file_jobs, sheet_jobs
from jornada.sources import images, sinks, tables, workbooks, xlsx

RECORD_PATH_PATTERN = r"(?i)\.(csv|json)$"
RECORD_COLUMNS = ("source", "row_no", "date_raw", *records.PUNCH_TEXTS, "read_error")
RECORD_ROWS = pa.schema([(c, pa.int64() if c == "row_no" else pa.string()) for c in RECORD_COLUMNS])


def write_file_reports(days: DataFrame, out_dir: str, profile: report.Profile) -> DataFrame:
    """One folder of report workbooks per uploaded file; the list of what was written."""
    written = file_jobs.write_report_workbooks_for(
        days.withColumn("file", F.col("source")), ["file"], profile, f"{out_dir}/workbooks")
    return session.materialize(written)


def _detail(spark: SparkSession, paths: dict[str, str], *more: str) -> DataFrame:
    detail = spark.read.parquet(paths["detail"])
    if "week_label" in more:
        detail = detail.withColumnRenamed("semana", "week_label")
    return detail.select("source", "row_no", "work_date", *records.PUNCH_TEXTS, "hours", *more)


def workbook_folder_to_report(spark: SparkSession, base_dir: str, month: str = layouts.DEFAULT_MONTH) -> DataFrame:
    """Uploaded workbooks to the app report; sheets without a date column are dated in ``month``."""
    files = tables.read_table(spark, base_dir, "upload_files")
    rows = session.materialize(workbooks.scan_workbooks(files, formats=xlsx.TYPED))
    uploads = files.filter(F.col("path").rlike(workbooks.WORKBOOK_PATH_PATTERN)).select(F.col("path").alias("source"))
    days = session.materialize(sheet_jobs.with_app_hours(sheet_jobs.sheet_punches(rows, "typed", month)))
    out = session.run_dir(spark, "workbook_folder_to_report")
    paths = sheet_jobs.write_sheet_report(days, rows, uploads, out)
    write_file_reports(days, out, report.APP)
    return _detail(spark, paths, "week_label")


def image_folder_to_report(spark: SparkSession, base_dir: str,
                           make_recognizer: Callable[[], images.Recognizer] = images.FirstTextRecognizer) -> DataFrame:
    """Photographed forms to the app report, by the recogniser the caller supplies."""
    files = tables.read_table(spark, base_dir, "form_images")
    texts = session.materialize(images.recognize_forms(images.select_form_images(files), make_recognizer))
    out = session.run_dir(spark, "image_folder_to_report")
    paths = file_jobs.texts_to_report(texts, out)
    write_file_reports(session.materialize(file_jobs.text_days(texts, ["source"])), out, report.APP)
    return _detail(spark, paths, "week_label")


# --- CSV and JSON records ---------------------------------------------------------------

def parse_records(path: str, content: bytes) -> list[dict]:
    """The records of one CSV or JSON file; an error when it does not parse as a whole."""
    text = content.decode("utf-8-sig")
    if path.lower().endswith(".json"):
        found = json.loads(text)
        if not isinstance(found, list) or not all(isinstance(r, dict) for r in found):
            raise ValueError("not an array of objects")
        return found
    csv.field_size_limit(1 << 30)
    lines = [line for line in csv.reader(io.StringIO(text, newline=""), strict=True) if line]
    return [dict(zip(lines[0], line)) for line in lines[1:]]


def _as_text(value) -> str | None:
    if value is None or value == "":
        return None
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _record_rows(path: str, content: bytes) -> list[tuple]:
    try:
        found = parse_records(path, content)
    except (ValueError, csv.Error) as exc:
        return [(path, *[None] * (len(RECORD_COLUMNS) - 2), f"{type(exc).__name__}: {exc}")]
    return [(path, i, *[_as_text(r.get(name)) for name in tables.SHEET_COLUMN_NAMES], None)
            for i, r in enumerate(found, start=1)]


def _decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = _record_rows(path, content.as_py() or b"")
            for at in range(0, len(rows), workbooks.ROWS_AT_ONCE):
                columns = zip(*rows[at:at + workbooks.ROWS_AT_ONCE])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, RECORD_ROWS)], schema=RECORD_ROWS)


def scan_record_files(files: DataFrame) -> DataFrame:
    """Punch records of CSV and JSON files (``path``, ``content``) with their place in the file.

    A file that does not parse as a whole gives one row with ``read_error``.
    Empty, null and absent values are NULL; other text stays as written.
    """
    session.ship_package(files.sparkSession)
    schema = ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in RECORD_COLUMNS)
    return files.filter(F.col("path").rlike(RECORD_PATH_PATTERN)).select("path", "content").mapInArrow(
        _decode_records, schema)


def record_folder_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain CSV and JSON punch records, without row numbers, to the script's report of net hours."""
    files = tables.read_table(spark, base_dir, "upload_files")
    rows = session.materialize(scan_record_files(files))
    days = session.materialize(records.with_hours(
        records.with_minutes(records.with_work_date(rows.filter("read_error is null"))), "net"))
    uploads = files.filter(F.col("path").rlike(RECORD_PATH_PATTERN)).select(F.col("path").alias("source"))
    out = session.run_dir(spark, "record_folder_to_report")
    paths = sinks.write_datasets(report.report_tables(days, [], report.SCRIPT), out)
    paths |= sinks.write_datasets({"rejects": sheet_jobs.rejected(uploads, rows, days)}, out)
    return _detail(spark, paths)

"""The job that merges every kind of input into one timesheet and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada import session
from jornada.operators import alignment, consolidation, layouts, ocr, records, report
from jornada.plans import sheet_jobs
from jornada.sources import sinks, tables


def timesheet_rows(punch_records: DataFrame, sheets: DataFrame, texts: DataFrame, files: DataFrame) -> DataFrame:
    """Punch rows of every kind with employee, date and app hours, whether they can count or not.

    Records name their employee; workbooks and forms belong to whom ``files``
    says. Sheets without a date column get no dates. Of a form's replies, the
    latest with text is read, each date with its own punches.
    """
    owners = files.select("source", "employee_id")
    typed = sheet_jobs.sheet_punches(layouts.repair_native_cells(sheets), "typed", month=None)
    forms = alignment.realign_punches(ocr.latest_text_reply(texts))
    found = records.punch_days(punch_records, "app", dated_only=False).withColumn("kind", F.lit("registros"))
    for kind, punches in (("planilha", typed), ("foto", forms)):
        days = sheet_jobs.with_app_hours(punches).join(owners, "source", "left").withColumn("kind", F.lit(kind))
        found = found.select(*consolidation.ROW_COLUMNS).unionByName(days.select(*consolidation.ROW_COLUMNS))
    return found


def write_timesheet(rows: DataFrame, out_dir: str, rejects: DataFrame) -> dict[str, str]:
    """Write the timesheet with its summary, weekly and monthly tables by employee, the rows passed over and ``rejects``."""
    timesheet = session.materialize(consolidation.one_row_per_day(rows))
    parts = report.report_tables(timesheet, ["employee_id"], report.APP)
    parts["detail"] = timesheet
    return sinks.write_datasets(parts, out_dir, ["employee_id"]) | sinks.write_datasets(
        {"passed_over": consolidation.passed_over(rows, timesheet), "rejects": rejects}, out_dir)


def consolidate_timesheets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One timesheet of records, workbooks and forms in which each employee's day counts once."""
    sheets, files = tables.sheet_rows(spark, base_dir), tables.read_table(spark, base_dir, "file_manifest")
    texts = session.materialize(ocr.with_text(tables.ocr_replies(spark, base_dir)).drop("body"))
    rows = session.materialize(timesheet_rows(tables.punch_records(spark, base_dir), sheets, texts, files))
    paths = write_timesheet(rows, out_dir or session.run_dir(spark, "consolidate_timesheets"),
                            consolidation.sources_without_rows(rows, files, sheets, texts))
    return spark.read.parquet(paths["detail"]).select(
        F.col("employee_id").cast("long"), "work_date", *consolidation.ROW_KEY, "hours", "n_rows")

"""One timesheet from three kinds of input, against a plain choice among the rows of each kind."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from jornada.operators.records import with_hours, with_minutes, with_work_date
from jornada.plans import consolidation
from jornada.sources import tables

KINDS = ["registros", "planilha", "foto"]


def date(text):
    return dt.datetime.strptime(text, "%d/%m/%Y").date()


def test_small_inputs_and_reasons(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    records = spark.createDataFrame([
        ("r", 1, 1, "06/01/2025", "08:00", None, None, "10:00", None, t),
        ("r", 2, 1, "06/01/2025", "08:00", None, None, "12:00", None, t),
        ("r", 3, None, "06/01/2025", "08:00", None, None, "12:00", None, t)], tables.PUNCH_RECORDS_SCHEMA)
    headers = ["Data", "Entrada", "Saída"]
    sheets = spark.createDataFrame([
        ("w", 1, "s", headers, ["2025-01-06 00:00:00", "07:00:00", "19:00:00"], None),    # the record counts
        ("w", 2, "s", headers, ["2025-01-07 00:00:00", "07:00:00", "09:00:00"], None),
        ("undated", 1, "s", ["Entrada", "Saída"], ["07:00", "09:00"], None),
        ("broken", None, None, None, None, "BadZipFile: no workbook")], tables.SHEET_ROWS_SCHEMA)
    texts = spark.createDataFrame([
        (1, "p", t, "07/01/2025 08:00 12:00 13:00 20:00 08/01/2025 08:00 12:00 13:00 17:00"),
        (2, "p", t + dt.timedelta(1), ""), (3, "blurred", t, ""), (4, "stranger", t, "09/01/2025 08:00 12:00 13:00 17:00")],
        "request_id long, source string, requested_at timestamp, text string")
    files = spark.createDataFrame([
        ("r", "registros", None), ("w", "planilha", 1), ("undated", "planilha", 1), ("broken", "planilha", 1),
        ("p", "foto", 1), ("blurred", "foto", 1), ("never sent", "foto", 1), ("empty", "registros", None)],
        "source string, kind string, employee_id long")
    rows = consolidation.timesheet_rows(records, sheets, texts, files).cache()
    rejects = consolidation.consolidation.sources_without_rows(rows, files, sheets, texts)
    paths = consolidation.write_timesheet(rows, scratch, rejects)
    got = {r.work_date.day: (r.kind, r.row_no, r.hours, r.n_rows) for r in spark.read.parquet(paths["detail"]).collect()}
    assert got == {6: ("registros", 2, 4.0, 3), 7: ("planilha", 2, 2.0, 2), 8: ("foto", 2, 7.0, 1)}
    assert {r.source: r.reason for r in spark.read.parquet(paths["rejects"]).collect()} == {
        "undated": "no valid date", "broken": "BadZipFile: no workbook", "blurred": "not recognised",
        "never sent": "not recognised", "empty": "no rows", "stranger": "no employee"}
    assert len(spark.read.parquet(paths["passed_over"]).collect()) == 6


def test_no_input_gives_an_empty_timesheet(spark, scratch):
    empty = lambda schema: spark.createDataFrame([], schema)
    rows = consolidation.timesheet_rows(
        empty(tables.PUNCH_RECORDS_SCHEMA), empty(tables.SHEET_ROWS_SCHEMA),
        empty("request_id long, source string, requested_at timestamp, text string"),
        empty("source string, kind string, employee_id long"))
    assert consolidation.consolidation.one_row_per_day(rows).count() == 0

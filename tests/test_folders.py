"""Reports from uploaded files: workbooks, photographed forms, CSV and JSON records."""

from __future__ import annotations

import json
import os

from test_files import png_with_text

from jornada.plans import folder_jobs
from jornada.sources import tables

HEADERS = ["Data", "Entrada", "Início Intervalo", "Fim Intervalo", "Saída"]


def uploads(spark, scratch, name, files):
    rows = [(path, content) for path, content in files.items()]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(tables.table_path(scratch, name))


def rejects(spark, monkeypatch, job, scratch):
    """Run a job with its outputs under ``scratch``; its rows and its rejects."""
    out = os.path.join(scratch, "out")
    run_dir = folder_jobs.session.run_dir
    monkeypatch.setattr(folder_jobs.session, "run_dir",
                        lambda s, name: out if name.endswith("to_report") else run_dir(s, name))
    rows = job(spark, scratch).collect()
    left_out = {(r.source, r.asDict().get("row_no")): r.reason
                for r in spark.read.parquet(f"{out}/rejects").collect()}
    return {(r.source, r.row_no): r for r in rows}, left_out


def test_form_photos(spark, scratch, monkeypatch):
    photo = png_with_text("05/03/2024 08:00 12:00 13:00 17:00")
    uploads(spark, scratch, "form_images", {"a.PNG": photo, "cut.png": photo[:-20], "none.png": photo[:40], "b.txt": photo})
    rows, left_out = rejects(spark, monkeypatch, folder_jobs.image_folder_to_report, scratch)
    assert {k: r.hours for k, r in rows.items()} == {("a.PNG", 1): 7.0, ("cut.png", 1): 7.0}
    assert set(left_out) == {("none.png", None)}


def test_record_files(spark, scratch, monkeypatch):
    record = dict(zip(HEADERS, ["05/03/2024", "08:00", "12:00", "13:00", "17:00"]))
    csv_text = 'Saída,Nota,Data,Entrada\r\n17:00,"a, ""b""\r\nc",05/03/2024,08:00\r\n\r\n12:00,,bad,08:00\r\n'
    uploads(spark, scratch, "upload_files", {
        "a.JSON": json.dumps([record, {"Data": "06/03/2024", "Entrada": None}, record]).encode(),
        "b.csv": b"\xef\xbb\xbf" + csv_text.encode(), "cut.json": b'[{"Data": "05/0', "cut.csv": b'Data\n"05/03',
        "empty.csv": b"", "x.xlsx": b""})
    rows, left_out = rejects(spark, monkeypatch, folder_jobs.record_folder_to_report, scratch)
    assert {k: (r.hours, r.break_start) for k, r in rows.items()} == {
        ("a.JSON", 1): (8.0, "12:00"), ("a.JSON", 2): (0.0, None), ("a.JSON", 3): (8.0, "12:00"), ("b.csv", 1): (9.0, None)}
    assert left_out["b.csv", 2] == "no valid date" and left_out["empty.csv", None] == "no rows"
    assert {s for s, n in left_out if n is None} == {"cut.json", "cut.csv", "empty.csv"}

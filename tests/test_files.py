"""File round trips: form images, workbook decoding and report workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
import struct
import sys
import zipfile
import zlib

import pytest
from pyspark import cloudpickle

from jornada.operators import records, report
from jornada.sources import images, workbooks

# Functions of this module run in Python workers, which cannot import it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORM_TEXT = "FOLHA DE PONTO\n03/03/2025 07:30 11:30 12:15 16:45\n04/03/2025 08:10 12:00 12:40 17:20\n"


def png_with_text(text: str, keyword: bytes = b"ocr") -> bytes:
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    ihdr = struct.pack(">IIBBBBB", 1, 1, 8, 0, 0, 0, 0)
    return (images.EmbeddedTextRecognizer.PNG_SIGNATURE + chunk(b"IHDR", ihdr)
            + chunk(b"tEXt", keyword + b"\x00" + text.encode("latin-1"))
            + chunk(b"IDAT", zlib.compress(b"\x00\x00")) + chunk(b"IEND", b""))


def jpeg_with_comment(text: str) -> bytes:
    body = text.encode("utf-8")
    return b"\xff\xd8" + b"\xff\xfe" + struct.pack(">H", len(body) + 2) + body + b"\xff\xda\x00\x02" + b"\xff\xd9"


def fails_on_big():
    """A recogniser that fails on large images, to show failures stay local."""
    inner = images.EmbeddedTextRecognizer()

    def recognise(content):
        if len(content) > 5000:
            raise RuntimeError("image too large")
        return inner(content)
    return recognise


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def hand_written_workbook() -> bytes:
    """An .xlsx built part by part: shared and inline strings, styles, gaps, two sheets."""
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet1 = (f'<worksheet xmlns="{m}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1"><v>2025</v></c>'
              '<c r="D1" t="inlineStr"><is><t>Saída</t></is></c></row>'
              '<row r="2"><c r="A2" s="1"><v>45366</v></c><c r="B2" s="2"><v>0.3333333333333333</v></c>'
              '<c r="D2" t="inlineStr"><is><t>17:00</t></is></c></row>'
              '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4" t="str"><v>08:15</v></c><c r="C4"><v>7.5</v></c>'
              '<c r="D4" t="b"><v>1</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet xmlns="{m}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>'
    shared = (f'<sst xmlns="{m}"><si><t>Data</t></si><si><r><t>Entr</t></r><r><t>ada</t></r></si>'
              '<si><t xml:space="preserve"> 16/03/2024 </t></si></sst>')
    styles = (f'<styleSheet xmlns="{m}"><numFmts><numFmt numFmtId="164" formatCode="hh:mm"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    book = (f'<workbook xmlns="{m}" xmlns:r="{r}"><sheets><sheet name="Ponto" sheetId="1" r:id="rId1"/>'
            '<sheet name="Outra" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/>'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet1)
        zf.writestr("xl/worksheets/sheet2.xml", sheet2)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_load_timesheets_from_parquet_and_csv(spark, scratch):
    from jornada.sources import tables

    rows = [("05/05/2025", "08:08", "09:15", "15:02", "18:52"), ("14/05/2025", "Feriado", "", "", "")]
    df = spark.createDataFrame(rows, ["Data", "Entrada", "Início Intervalo", "Fim Intervalo", "Saída"])
    df.coalesce(1).write.parquet(os.path.join(scratch, "p"))
    got = tables.load_timesheets(spark, os.path.join(scratch, "p")).orderBy("row_no").collect()
    assert [(r.row_no, r.date_raw, r.clock_in, r.clock_out) for r in got] == [
        (1, "05/05/2025", "08:08", "18:52"), (2, "14/05/2025", "Feriado", "")]
    df.withColumn("linha", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(7)).coalesce(1).write.option(
        "header", "true").csv(os.path.join(scratch, "c"))
    mapping = {**tables.SHEET_COLUMN_NAMES, "linha": "row_no"}
    got = tables.load_timesheets(spark, os.path.join(scratch, "c"), "csv", mapping).collect()
    assert {r.row_no for r in got} == {7} and all(r.source.endswith(".csv") for r in got)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_report_datasets_read_back_with_their_schema(spark, scratch, fmt):
    from jornada.sources import sinks

    cols = ("source string, row_no bigint, employee_id bigint, date_raw string, clock_in string, "
            "break_start string, break_end string, clock_out string, loaded_at timestamp")
    t = dt.datetime(2025, 2, 1)
    rows = [("f", i, None if i == 3 else 1, f"{i:02d}/01/2025", "08:00", "12:00", "13:00", "17:00", t) for i in range(1, 6)]
    days = records.punch_days(spark.createDataFrame(rows, cols), "app", dated_only=False)
    tables_ = report.report_tables(days, ["employee_id"], report.APP)
    paths = sinks.write_datasets(tables_, scratch, ["employee_id"], fmt)
    for name, df in tables_.items():
        back = sinks.read_dataset(spark, paths[name], df.schema, fmt)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    with pytest.raises(Exception):
        sinks.write_datasets(tables_, scratch, ["employee_id"], fmt)


def test_badges_in_capitals_and_decomposed(spark):
    from jornada.operators import ocr

    texts = ["CRACHÁ: X1", "cracha\u0301 : X1", "CRACHA\u0301: X1", "Cracha: X1", "cracho: X1"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = ocr.with_employee(df, spark.createDataFrame([("X1", 5)], "badge string, employee_id bigint"))
    assert {r.text: r.employee_id for r in found.collect()} == dict(zip(texts, [5, 5, 5, 5, None]))


def test_only_bodies_that_are_one_json_object_give_text(spark):
    from jornada.operators import ocr

    # Replies made up for the test.
    ok = '{"IsErroredOnProcessing":false,"ParsedResults":[{"ParsedText":"x"}]}'
    bodies = {ok: "x", f" {ok}\n": "x", ok + " tail": "", ok + ok: "", ok + "]": "", ok + "}": "", f"{ok}, {ok}": "",
              ok + ',"b":1': "", ok.replace("false", "true"): "", ok.replace("false", "null"): "x",
              ok.replace("false", '"true"'): "x", ok.replace('"x"', "7"): "", ok.replace('{"P', '{"ParsedText":1,"P'): "x",
              ok.replace('{"I', '{"IsErroredOnProcessing":true,"I'): "x", ok[:-1]: "", "": "", "null": "", f"[{ok}]": "",
              ok.replace('"', "'"): ""}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.text for r in df.select("body", ocr.reply_text("body").alias("text")).collect()}
    assert got == bodies

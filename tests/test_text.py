"""Recognised text: reply bodies, tokens and positional pairing."""

from __future__ import annotations

import pytest

from jornada.operators import ocr

# Made-up OCR service replies for the test.
BODIES = [
    ('{"IsErroredOnProcessing":false,"ParsedResults":[{"ParsedText":"a"},{"ParsedText":"b"}]}', "a", None),
    ('{"IsErroredOnProcessing":true,"ParsedResults":[{"ParsedText":"a"}]}', "", "errored"),
    ('{"IsErroredOnProcessing":false,"ParsedResults":[]}', "", "no results"),
    ('{"ParsedResults":[{"ParsedText":"a"}]}', "", "no status"),
    ('{"IsErroredOnProcessing":null,"ParsedResults":[{"ParsedText":"x\\r\\ny"}]}', "x\r\ny", None),
    ('{"IsErroredOnProcessing":false,"ParsedResults":[{"ParsedText":5}]}', "", "empty text"),
    ('{"IsErroredOnProcessing":false,"ParsedResults":[{"ParsedText":""}]}', "", "empty text"),
    ('{"IsErroredOnProcessing":false,"ParsedResults":null}', "", "no results"),
    ("oops", "", "not json"),
    ("", "", "not json"),
    ("null", "", "not json"),
    ("[1, 2]", "", "not json"),
    ('{"IsErroredOnProcessing":false,"ParsedResults":[{"ParsedText":"a"}', "", "not json"),
]


def test_reply_text_and_reason(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "i int, body string")
    got = {r.i: (r.t, r.why) for r in df.select("i", ocr.reply_text("body").alias("t"),
                                                  ocr.reply_failure("body").alias("why")).collect()}
    assert got == {i: (t, why) for i, (_, t, why) in enumerate(BODIES)}


TEXTS = [
    ("03/03/2025 07:30 11:30 12:15 16:45 04/03/2025 08:10 12:00 12:40 17:20",
     [("03/03/2025", "07:30", "11:30", "12:15", "16:45"), ("04/03/2025", "08:10", "12:00", "12:40", "17:20")], True),
    ("03/03/2025 04/03/2025 07:30 11:30 12:15 16:45 08:10 12:00 12:40 17:20",
     [("03/03/2025", "07:30", "11:30", "12:15", "16:45"), ("04/03/2025", "08:10", "12:00", "12:40", "17:20")], True),
    ("03/03/2025 07:30 16:45 04/03/2025 08:10 12:00 12:40 17:20",
     [("03/03/2025", "07:30", "16:45", "08:10", "12:00")], False),
    ("03/03/2025 Feriado 04/03/2025 08:10 12:00 12:40 17:20",
     [("03/03/2025", "08:10", "12:00", "12:40", "17:20")], False),
    ("99/99/2025 123:456 08:00:30 99:99 7:05", [("99/99/2025", "23:45", "08:00", "99:99", "7:05")], True),
    ("sem registros", [], None),
    ("linha\r\n05/05/2025\r\n08:00\r\n12:00\r\n13:00\r\n17:00", [("05/05/2025", "08:00", "12:00", "13:00", "17:00")], True),
]


@pytest.mark.parametrize("text,rows,aligned", TEXTS)
def test_pairing(spark, text, rows, aligned):
    df = spark.createDataFrame([("s", text)], "source string, text string")
    out = ocr.pair_punches(ocr.with_tokens(df), ["source"]).orderBy("row_no").collect()
    assert [(r.date_raw, r.clock_in, r.break_start, r.break_end, r.clock_out) for r in out] == rows
    assert [r.row_no for r in out] == list(range(1, len(rows) + 1))
    if rows:
        assert {r.aligned for r in out} == {aligned}


def test_tokens_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("s", "1/2/2025 08:00 08:00 1/2/2025 x12:345")], "source string, text string")
    r = ocr.with_tokens(df).first()
    assert r.dates == ["1/2/2025", "1/2/2025"] and r.times == ["08:00", "08:00", "12:34"]


def test_latest_text_reply_wins(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([
        (1, "img", t, "old"), (2, "img", t + dt.timedelta(days=1), "new"), (3, "img", t + dt.timedelta(days=2), ""),
    ], "request_id bigint, source string, requested_at timestamp, text string")
    r = ocr.latest_text_reply(df).first()
    assert (r.request_id, r.text) == (2, "new")


def test_times_are_not_searched_for_again_for_each_date(spark):
    text = "01/02/2024 02/02/2024 03/02/2024 08:00 12:00 13:00 17:00 08:01 12:01 13:01 17:01 08:02"
    texts = spark.createDataFrame([(1, text), (2, "01/02/2024"), (3, "")], "request_id long, text string")
    found = ocr.pair_punches(ocr.with_tokens(texts), ["request_id"])
    assert [tuple(r) for r in found.orderBy("row_no").collect()] == [
        (1, 1, "01/02/2024", "08:00", "12:00", "13:00", "17:00", False),
        (1, 2, "02/02/2024", "08:01", "12:01", "13:01", "17:01", False)]
    after_rows_multiply = found._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "times" not in after_rows_multiply

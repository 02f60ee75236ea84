"""Properties of hours and totals over generated punch rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jornada.operators import records, stats

COLS = ("source string, row_no bigint, employee_id bigint, date_raw string, clock_in string, "
        "break_start string, break_end string, clock_out string, loaded_at timestamp")

clock = st.one_of(
    st.builds(lambda h, m: f"{h:02d}:{m:02d}", st.integers(0, 23), st.integers(0, 59)),
    st.builds(lambda h, m: f"{h}:{m}", st.integers(0, 23), st.integers(0, 59)),
    st.sampled_from(["", "nan", "Feriado", "24:00", "08:00:00", " 08:00", "7h30", None]),
)
date = st.one_of(
    st.builds(lambda d: d.strftime("%d/%m/%Y"), st.dates(dt.date(2023, 1, 1), dt.date(2025, 12, 31))),
    st.sampled_from(["31/02/2024", "2024-03-05", "5/3/24", None, "15/0/2024"]),
)
row = st.tuples(st.integers(1, 3), date, clock, clock, clock, clock)


def frame(spark, rows):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(f"s{e}", i, e, d, a, b, c, o, t) for i, (e, d, a, b, c, o) in enumerate(rows)], COLS)


@settings(max_examples=4, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_hours_and_totals(spark, rows):
    df = frame(spark, rows)
    net = records.punch_days(df, "net", dated_only=False)
    app = records.with_hours(net, "app", centi="app_c", hours="app_h")
    checked = app.select(
        F.min("hours").alias("min_net"), F.min("app_h").alias("min_app"),
        F.count_if((F.col("break_end_min") >= F.col("break_start_min")) & (F.col("app_c") > F.col("centihours")))
        .alias("app_above_net"),
    ).first()
    assert checked.min_net >= 0 and checked.min_app >= 0 and checked.app_above_net == 0
    dated = net.filter(F.col("work_date").isNotNull())
    total = dated.agg(F.coalesce(F.sum("centihours"), F.lit(0))).first()[0] / 100.0
    weekly = sum(r.total_hours for r in stats.weekly_totals(dated, ["employee_id"]).collect())
    monthly = sum(r.total_hours for r in stats.monthly_totals(dated, []).collect())
    assert abs(weekly - total) < 1e-6 and abs(monthly - total) < 1e-6
    n = dated.count()
    hist = stats.hours_histogram(dated, ["employee_id"]).collect()
    assert sum(r.n_days for r in hist) == n
    assert all(0 <= r.bin <= 14 and r.lo <= r.hi for r in hist)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="0123456789:: \t\n٠０a", min_size=0, max_size=7), min_size=50, max_size=200))
def test_clock_parse_matches_the_pattern(spark, texts):
    import re

    from jornada.functions.punches import CLOCK_PATTERN, parse_clock

    rule = re.compile(CLOCK_PATTERN.replace(r"\A", "").replace(r"\z", ""))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", parse_clock("t").alias("m")).collect()}
    for t in texts:
        hit = rule.fullmatch(t)
        assert got[t] == (int(hit.group(1)) * 60 + int(hit.group(2)) if hit else None), repr(t)

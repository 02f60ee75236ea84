"""Hand-checked punch rows through every statistic, under both hours formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jornada.operators import records, stats

COLUMNS = "source string, row_no bigint, employee_id bigint, date_raw string, clock_in string, " \
          "break_start string, break_end string, clock_out string, loaded_at timestamp"

# (source, row_no, date_raw, clock_in, break_start, break_end, clock_out)
ROWS = [
    ("a", 1, "27/12/2024", "07:30", "11:30", "12:30", "16:30"),   # ordinary day
    ("a", 2, "29/12/2024", "09:00", "", "", "13:20"),             # Sunday, no break
    ("a", 3, "30/12/2024", "8:5", "12:00", "12:45", "17:10"),     # short time; week spans two years
    ("a", 4, "31/12/2024", "08:00", "09:00", "15:00", "18:00"),   # long break
    ("a", 5, "01/01/2025", "Feriado", "", "", ""),                # holiday
    ("a", 6, "31/02/2025", "08:00", "", "", "14:00"),             # invalid date
    ("b", 1, "2/1/2025", "10:00", "12:00", "", "17:00"),          # short date; half a break
    ("b", 2, "03/01/2025", "22:00", "", "", "06:00"),             # overnight
    ("b", 3, "05/01/2025", "08:00:00", "", "", "17:00:00"),       # seconds
    ("b", 4, "20/01/2025", "08:00", "13:00", "12:00", "17:00"),   # reversed break, after empty weeks
    ("b", 5, "27/12/2024", "07:30", "11:30", "12:30", "16:30"),   # duplicate of a/1
    ("b", 6, "21/01/2025", "09:00", "", "", "17:00"),             # ties the net-hours mode
]

EXPECTED_HOURS = {
    "net": [8.00, 4.33, 8.33, 4.00, 0.00, 6.00, 7.00, 0.00, 0.00, 10.00, 8.00, 8.00],
    "app": [7.00, 4.33, 7.58, 0.00, 0.00, 6.00, 7.00, 0.00, 0.00, 11.00, 7.00, 8.00],
}


@pytest.fixture(scope="module")
def raw(spark):
    import datetime as dt

    stamp = dt.datetime(2025, 2, 1)
    return spark.createDataFrame([(s, r, 1, *rest, stamp) for s, r, *rest in ROWS], COLUMNS)


def days(raw, profile, dated_only=False):
    return records.punch_days(raw, profile, dated_only=dated_only)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("profile", ["net", "app"])
def test_row_hours(raw, profile):
    got = {(r.source, r.row_no): r.hours for r in days(raw, profile).collect()}
    want = {(s, n): h for (s, n, *_), h in zip(ROWS, EXPECTED_HOURS[profile])}
    assert got == want


@pytest.mark.parametrize("profile,a,b", [("net", 30.66, 33.00), ("app", 24.91, 33.00)])
def test_source_totals(raw, profile, a, b):
    got = {r.source: r.total_hours for r in stats.source_totals(days(raw, profile)).collect()}
    assert got == pytest.approx({"a": a, "b": b})


@pytest.mark.parametrize("profile,all_rows,dated", [("net", 63.66, 57.66), ("app", 57.91, 51.91)])
def test_grand_total(raw, profile, all_rows, dated):
    r = one(stats.grand_total(days(raw, profile), []))
    assert (r.total_all, r.total_dated) == pytest.approx((all_rows, dated))


@pytest.mark.parametrize("profile,mean,sd", [("net", 5.241818, 3.780140), ("app", 4.719091, 4.040263)])
def test_daily_mean_and_deviation(raw, profile, mean, sd):
    d = days(raw, profile, dated_only=True)
    assert one(stats.daily_mean(d, [])).mean_hours == pytest.approx(mean, abs=1e-6)
    assert one(stats.daily_mean(d, [])).n_rows == 11
    assert one(stats.daily_stddev(d, [])).stddev_hours == pytest.approx(sd, abs=1e-6)


@pytest.mark.parametrize("profile", ["net", "app"])
def test_mode_prefers_smallest(raw, profile):
    assert one(stats.daily_mode(days(raw, profile, True), [])).mode_hours == 0.0


@pytest.mark.parametrize("profile,weeks", [
    ("net", {"2024-12-23": 20.33, "2024-12-30": 19.33, "2025-01-20": 18.00}),
    ("app", {"2024-12-23": 18.33, "2024-12-30": 14.58, "2025-01-20": 19.00}),
])
def test_weekly_totals(raw, profile, weeks):
    got = {str(r.week_start): r.total_hours for r in stats.weekly_totals(days(raw, profile), []).collect()}
    assert got == pytest.approx(weeks)


@pytest.mark.parametrize("profile,mean,sd", [("net", 19.22, 1.168888), ("app", 17.303333, 2.382149)])
def test_weekly_stats(raw, profile, mean, sd):
    r = one(stats.weekly_stats(days(raw, profile), []))
    assert (r.n_weeks, r.weekly_mean, r.weekly_stddev) == (3, pytest.approx(mean, abs=1e-6), pytest.approx(sd, abs=1e-6))


@pytest.mark.parametrize("profile,months", [
    ("net", {"2024-12": 32.66, "2025-01": 25.00}), ("app", {"2024-12": 25.91, "2025-01": 26.00}),
])
def test_monthly_totals(raw, profile, months):
    got = {r.month_label: r.total_hours for r in stats.monthly_totals(days(raw, profile), []).collect()}
    assert got == pytest.approx(months)


@pytest.mark.parametrize("profile,n", [("net", 8), ("app", 7)])
def test_days_worked(raw, profile, n):
    assert one(stats.days_worked(days(raw, profile, True), [])).days_worked == n


def test_covered_period_both_orders(raw):
    d = days(raw, "net", True)
    assert one(stats.covered_period(d, [])).period == "27/12/2024 a 21/01/2025"
    assert one(stats.covered_period_compat(d, [])).period == "01/01/2025 a 31/12/2024"


@pytest.mark.parametrize("profile,bins", [
    ("net", {0: 3, 6: 2, 10: 1, 12: 4, 14: 1}), ("app", {0: 4, 5: 1, 9: 3, 10: 2, 14: 1}),
])
def test_histogram(raw, profile, bins):
    got = {r.bin: r.n_days for r in stats.hours_histogram(days(raw, profile, True), []).collect()}
    assert got == bins


@pytest.mark.parametrize("profile", ["net", "app"])
def test_rating_is_variable(raw, profile):
    assert one(stats.consistency_class(days(raw, profile, True), [])).rating == "variable"


def test_app_summary_sheet(raw):
    got = {r.statistic: r.value for r in stats.summary_table_app(days(raw, "app"), []).collect()}
    assert got == {
        "Total Geral": "57.91", "Média Diária": "4.72", "Moda Diária": "0.00",
        "Desvio Padrão Diário": "4.04", "Média Semanal": "17.30", "Desvio Padrão Semanal": "2.38",
    }


def test_script_summary_sheet(raw):
    got = [(r.ord, r.statistic, r.value) for r in stats.summary_table_script(days(raw, "net"), []).orderBy("ord").collect()]
    assert got == [(1, "Total de Horas", "57.66"), (2, "Média Diária", "5.24"),
                   (3, "Dias Trabalhados", "8"), (4, "Período", "27/12/2024 a 21/01/2025")]


def test_empty_and_single_row_groups(spark):
    import datetime as dt

    one_row = spark.createDataFrame(
        [("x", 1, 7, "02/01/2025", "08:00", "", "", "12:00", dt.datetime(2025, 1, 3))], COLUMNS)
    d = records.punch_days(one_row, "app")
    r = one(stats.sigma_band(d, ["employee_id"]))
    assert (r.mean_hours, r.mode_hours, r.stddev_hours, r.band_low) == (4.0, 4.0, None, None)
    assert one(stats.consistency_class(d, [])).rating is None
    empty = d.filter(F.lit(False))
    assert stats.daily_mean(empty, ["employee_id"]).count() == 0
    summary = {r.statistic: r.value for r in stats.summary_table_app(
        records.punch_days(one_row.withColumn("date_raw", F.lit("bad")), "app", dated_only=False), []).collect()}
    assert summary["Total Geral"] == "4.00" and summary["Moda Diária"] == "0.00"
    assert summary["Média Diária"] is None and summary["Desvio Padrão Semanal"] is None


def test_null_employee_is_its_own_group(spark):
    import datetime as dt

    stamp = dt.datetime(2025, 1, 9)
    rows = [("f", 1, None, "06/01/2025", "08:00", "", "", "16:00", stamp),
            ("f", 2, None, "07/01/2025", "08:00", "", "", "12:00", stamp),
            ("g", 1, 5, "06/01/2025", "08:00", "", "", "10:00", stamp)]
    d = records.punch_days(spark.createDataFrame(rows, COLUMNS), "app")
    got = {r.employee_id: r.mode_hours for r in stats.sigma_band(d, ["employee_id"]).collect()}
    assert got == {None: 4.0, 5: 2.0}
    assert not math.isnan(one(stats.sigma_band(d.filter("employee_id is null"), ["employee_id"])).stddev_hours)

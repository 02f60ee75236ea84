"""Reports over time, corrections and forms, on small rows and against exact answers."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from compare import data_dir, duckdb_rows

from jornada.operators import alignment, attendance, audit, scans
from jornada.plans import site_summaries
from jornada.plans.punch_sql import DAYS_CTE

RECORD = ("source string, row_no long, employee_id long, date_raw string, clock_in string, break_start string, "
          "break_end string, clock_out string, note string, loaded_at timestamp")


def record(source, row_no, employee, date, loaded=1, clock_out="12:00"):
    return source, row_no, employee, date, "08:00", None, None, clock_out, None, dt.datetime(2025, 1, loaded)


def days_of(spark, dates):
    return spark.createDataFrame([(1, dt.date.fromisoformat(d)) for d in dates], "employee_id long, work_date date")


@pytest.mark.parametrize("dates,gaps", [
    (["2024-03-01", "2024-03-04"], []),                                          # Friday, Monday
    (["2024-03-01", "2024-03-09", "2024-03-13"], [("2024-03-04", "2024-03-12", 7)]),  # a Saturday in the gap
    (["2024-03-02", "2024-03-05", "2024-03-05"], [("2024-03-04", "2024-03-04", 1)]),  # starts on a Saturday
    (["2024-03-07", "2024-03-10"], [("2024-03-08", "2024-03-08", 1)]),           # ends on a Sunday
    (["2024-03-02", "2024-03-03"], []), (["2024-03-02", "2024-03-10"], [("2024-03-04", "2024-03-08", 5)]),
    (["1969-12-31", "1970-01-02"], [("1970-01-01", "1970-01-01", 1)]),
])
def test_gaps_of_weekdays(spark, dates, gaps):
    got = attendance.unrecorded_weekdays(days_of(spark, dates)).collect()
    assert [(str(r.first_day), str(r.last_day), r.n_weekdays) for r in got] == gaps


def test_an_hour_moves_to_another_month_and_employee(spark):
    rows = [record("a", 1, 7, "31/01/2024"), record("a", 1, 7, "01/02/2024", 2), record("a", 1, 7, "01/02/2024", 2),
            record("a", 2, 7, "05/02/2024"), record("a", 2, 8, "05/02/2024", 3),
            record("a", 3, 9, "06/02/2024"), record("a", 3, 9, "07/02/2024", 2),  # same month: nothing changes
            record("a", 4, None, "6/2/2024"), record("a", 4, None, "none", 2)]
    got = {tuple(r) for r in audit.restated_monthly_totals(spark.createDataFrame(rows, RECORD)).collect()}
    assert got == {(7, "2024-01", 4.0, 0.0), (8, "2024-02", 0.0, 4.0), (None, "2024-02", 4.0, 0.0)}


def test_a_steady_employee_has_no_change_and_a_planted_one_is_found(spark):
    start = dt.date(2024, 1, 1)
    rows = [(e, start + dt.timedelta(i), 800 + i % 3 - (250 if e == 2 and i >= 31 else 0)) for e in (1, 2) for i in range(70)]
    days = spark.createDataFrame(rows, "employee_id long, work_date date, centihours long")
    (change,) = attendance.routine_changes(days).collect()
    assert (change.employee_id, change.change_date, change.n_before, change.n_after) == (2, start + dt.timedelta(31), 31, 39)


def test_forms_of_common_days_pair_like_all_pairs(spark):
    # Made-up forms: many show the same few days, some differ in one.
    forms = {f"f{i:02d}": {f"d{j}" for j in range(10) if j != i % 12} | ({f"own{i}"} if i % 3 else set()) for i in range(30)}
    rows = [(s, d) for s, days in forms.items() for d in days]
    got = {tuple(r) for r in scans.forms_alike(spark.createDataFrame(rows, "source string, day string")).collect()}
    want = {(a, b, len(x & y), len(x | y)) for a, x in forms.items() for b, y in forms.items()
            if a < b and len(x & y) * 5 >= 4 * len(x | y)}
    assert got == want and want


@pytest.mark.parametrize("text,punches", [
    # The second day misses its break start, so only the first day's times come four per date.
    ("01/02/2024 08:00 12:00 13:00 17:00\n02/02/2024 08:05 13:10 17:00", ["08:00 12:00 13:00 17:00", "08:05 - 13:10 17:00"]),
    ("01/02/2024 08:00 12:00 13:00 17:00\n02/02/2024 Feriado\n03/02/2024 08:01 12:00 13:00 17:00",
     ["08:00 12:00 13:00 17:00", "- - - -", "08:01 12:00 13:00 17:00"]),
    # Read column by column: a holiday is a day without times.
    ("01/02/2024\n02/02/2024\n03/02/2024\n08:00 12:00 13:00 17:00\nFERIADO\n08:00 17:10",
     ["08:00 12:00 13:00 17:00", "- - - -", "08:00 - - 17:10"]),
    ("01/02/2024 08:00 12:00\n02/02/2024 09:00", ["08:00 12:00 - -", "09:00 - - -"]),
    ("01/02/2024 07:00 08:00 09:00 10:00 11:00\n02/02/2024 x", ["07:00 08:00 09:00 10:00", "- - - -"]),
    ("07:00 only times 08:00", []),
])
def test_each_date_gets_its_own_punches(text, punches):
    dates, owned = alignment.owned_times(text)
    assert [" ".join(t or "-" for t in row) for row in alignment.place_times(owned)] == punches
    assert len(dates) == len(punches)


def test_summaries_answer_within_their_error(spark):
    base = data_dir("sf0.01")
    exact = DAYS_CTE + """
SELECT site_code, CAST(year(work_date) AS INTEGER), count(*), list(app_hours), count(DISTINCT d.employee_id)
FROM days d LEFT JOIN employees USING (employee_id) GROUP BY 1, 2"""
    want = {r[:2]: r[2:] for r in duckdb_rows(base, exact)}
    got = {(r.site_code, r.year): r for r in site_summaries.site_hours_from_monthly_summaries(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, (n, hours, people) in want.items():
        assert got[key].n_rows == n
        assert abs(got[key].n_employees - people) <= max(1, 0.05 * people)
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            assert sum(h < value for h in hours) <= (q + 0.02) * n and sum(h <= value for h in hours) >= (q - 0.02) * n


def test_corrections_renew_the_months_they_touch(spark, scratch):
    people = spark.createDataFrame([(1, "S1")], "employee_id long, site_code string")
    old = [record("a", 1, 1, "05/01/2024"), record("a", 2, 1, "05/02/2024"), record("a", 3, 1, "05/03/2024")]
    new = [record("a", 1, 1, "06/02/2024", 9, clock_out="18:00")]
    out, month = f"{scratch}/summaries", site_summaries.F.col("month_label")
    site_summaries.renew_summaries(spark.createDataFrame(old, RECORD), people, out)
    march = lambda: [f for f in spark.read.parquet(out).inputFiles() if "2024-03" in f]
    before = march()
    site_summaries.renew_summaries(spark.createDataFrame(old + new, RECORD), people, out, since=dt.datetime(2025, 1, 5))
    got = {r.span: (r.n_rows, r.p90) for r in site_summaries.site_hours(spark, out, month).collect()}
    assert got == {"2024-02": (2, 10.0), "2024-03": (1, 4.0)}
    assert march() == before

"""Approximate jobs against exact brute-force answers on the scale-0.01 tables."""

from __future__ import annotations

import math

from compare import data_dir

from jornada.functions import periods
from jornada.operators import records
from jornada.plans import punch_reports, site_reports
from jornada.sources import tables


def test_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    got = {r.employee_id: r for r in punch_reports.approx_hours_quantiles(spark, base).collect()}
    days = records.punch_days(tables.punch_records(spark, base), "app")
    values = {}
    for r in days.select("employee_id", "hours").collect():
        values.setdefault(r.employee_id, []).append(r.hours)
    assert set(got) == set(values)
    for emp, hs in values.items():
        hs.sort()
        n = len(hs)
        assert got[emp].n_rows == n
        for q, v in ((0.5, got[emp].p50), (0.9, got[emp].p90)):
            assert v in hs
            below = sum(1 for h in hs if h < v)
            at_or_below = sum(1 for h in hs if h <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_distinct_employees_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {(r.site_code, r.week_start): r.n_employees
           for r in site_reports.approx_distinct_employees_by_site_week(spark, base).collect()}
    days = records.punch_days(tables.punch_records(spark, base), "app")
    emp = {r.employee_id: r.site_code for r in tables.read_table(spark, base, "employees").collect()}
    exact = {}
    for r in days.select("employee_id", periods.week_start("work_date").alias("w")).collect():
        if r.employee_id is not None:
            exact.setdefault((emp.get(r.employee_id), r.w), set()).add(r.employee_id)
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert math.isclose(got[k], len(ids), rel_tol=0.05)

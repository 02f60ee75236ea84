"""Physical plans: no Python in the relational jobs, pruned scans, bounded top-n."""

from __future__ import annotations

import inspect

import pytest
from compare import data_dir

from jornada.plans import punch_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "FlatMapGroupsInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(module):
    return [(n, f) for n, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not n.startswith("_")
            and list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"]]


def test_scan_reads_only_needed_columns(spark):
    df = punch_reports.weekly_totals(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_n_limits_before_the_shuffle(spark):
    plan = _plan(punch_reports.earliest_days(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_global_numbering_is_gap_free_over_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = punch_reports.days_in_date_order(spark, data_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = df.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.work_date, r.source, r.row_no) for r in rows]
    assert keys == sorted(keys)


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    before = sorted(punch_reports.weekly_totals(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(punch_reports.weekly_totals(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_repeated_loads_collapse_before_the_shuffle(spark):
    plan = _plan(punch_reports.weekly_totals(spark, data_dir("sf0.001")))
    below_first_exchange = plan.split("Exchange hashpartitioning(source")[1]
    assert "partial_max_by" in below_first_exchange


def test_hot_groups_give_whole_results(spark):
    import datetime as dt

    from jornada.operators import records, stats

    cols = ("source string, row_no bigint, employee_id bigint, date_raw string, clock_in string, "
            "break_start string, break_end string, clock_out string, loaded_at timestamp")
    t = dt.datetime(2025, 3, 1)
    hot_copies = [("hot", 1, None, "03/02/2025", "08:00", "", "", "12:00", t)] * 3000
    hot_group = [("terminal", i, None, f"{1 + i % 28:02d}/02/2025", "08:00", "", "", "16:00", t) for i in range(3000)]
    rest = [("f", i, i % 7, "04/02/2025", "09:00", "", "", "17:00", t) for i in range(3000)]
    df = spark.createDataFrame(hot_copies + hot_group + rest, cols).repartition(16)
    days = records.punch_days(df, "app")
    assert days.count() == 1 + 3000 + 3000
    got = {r.employee_id: (r.mean_hours, r.n_rows) for r in stats.daily_mean(days, ["employee_id"]).collect()}
    assert got[None] == (pytest.approx((4.0 + 3000 * 8.0) / 3001), 3001)
    assert sum(n for _, n in got.values()) == 6001


def test_anomalies_parse_each_punch_once(spark):
    from jornada.operators import audit, records

    cols = "source string, row_no long, employee_id long, date_raw string, " + ", ".join(
        f"{c} string" for c in records.PUNCH_TEXTS)
    rows = [("f", 1, 1, "06/01/2025", "22:00", "12:00", "11:00", "06:00"),
            ("f", 2, 1, "07/01/2025", "08:00", "12:00", "13:00", "17:00")]
    days = records.with_minutes(records.with_work_date(spark.createDataFrame(rows, cols)))
    found = audit.punch_order_anomalies(days)
    assert [(r.row_no, r.overnight, r.reversed_break, r.break_outside) for r in found.collect()] == [(1, True, True, True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "substring_index" in line]

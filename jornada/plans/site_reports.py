"""Jobs that roll punch hours up to workplaces through the employee register.

Rows are first collapsed to one row per (employee, period) — a bounded table
of employees × periods — and only then joined to the employee register, so
the join never carries detail rows. A NULL or unregistered employee falls in
the NULL site. The site list is a fixed, small table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.functions import periods, punches
from jornada.operators import ordering, records
from jornada.sources import tables


def _days(spark, base_dir, profile="app"):
    return records.punch_days(tables.punch_records(spark, base_dir), profile)


def _employees(spark, base_dir):
    return tables.read_table(spark, base_dir, "employees").select("employee_id", "site_code")


def _per_employee(days: DataFrame, period: F.Column, name: str) -> DataFrame:
    return days.groupBy("employee_id", period.alias(name)).agg(
        F.sum("centihours").alias("_c"), F.count(F.lit(1)).alias("_n"))


def site_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours per site and month, with how many employees recorded rows there."""
    per = _per_employee(_days(spark, base_dir), periods.month_label("work_date"), "month_label")
    sited = per.join(_employees(spark, base_dir), "employee_id", "left")
    sites = tables.read_table(spark, base_dir, "sites").select("site_code", "site_name")
    return (
        sited.groupBy("site_code", "month_label")
        .agg(F.sum("_c").alias("_c"), F.count("employee_id").alias("n_employees"))
        .join(F.broadcast(sites), "site_code", "left")
        .select("site_code", "month_label", "site_name",
                punches.centi_to_hours("_c").alias("total_hours"), "n_employees")
    )


def weekly_totals_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours and rows per site and Monday-to-Sunday week."""
    per = _per_employee(_days(spark, base_dir), periods.week_start("work_date"), "week_start")
    return (
        per.join(_employees(spark, base_dir), "employee_id", "left")
        .groupBy("site_code", "week_start")
        .agg(punches.centi_to_hours(F.sum("_c")).alias("total_hours"), F.sum("_n").alias("n_rows"))
    )


def top_employees_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten registered employees with most app hours per site and month."""
    per = _per_employee(_days(spark, base_dir), periods.month_label("work_date"), "month_label")
    ranked = ordering.first_n_per_group(
        per.join(_employees(spark, base_dir), "employee_id", "inner"),
        ["site_code", "month_label"], [F.col("_c").desc(), F.col("employee_id").asc()], 10,
    )
    return ranked.select("site_code", "month_label", F.col("rank_no").cast("int"), "employee_id",
                         punches.centi_to_hours("_c").alias("total_hours"))


def approx_distinct_employees_by_site_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct employees with rows per site and week (HyperLogLog, 1% rsd)."""
    d = _days(spark, base_dir, profile=None).filter(F.col("employee_id").isNotNull())
    weeks = d.select("employee_id", periods.week_start("work_date").alias("week_start"))
    return (
        weeks.join(_employees(spark, base_dir), "employee_id", "left")
        .groupBy("site_code", "week_start")
        .agg(F.approx_count_distinct("employee_id", rsd=0.01).alias("n_employees"))
    )

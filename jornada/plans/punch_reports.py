"""Jobs over the punch-record table: per-row values, buckets, statistics and audits.

Each job takes ``(spark, base_dir)``, reads the tables it needs under
``base_dir`` and returns a lazy DataFrame. Reports work on *current rows*:
for each ``(source, row_no)`` only the most recently loaded version counts.
"App" hours deduct the break twice (the app's documented formula), "net"
hours once (the script's formula).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.functions import periods, punches
from jornada.operators import attendance, audit, ordering, records, scans, stats
from jornada.sources import tables

EMPLOYEE = ["employee_id"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.punch_records(spark, base_dir)


def _days(spark, base_dir, profile="app", dated_only=True, extra=()):
    return records.punch_days(_records(spark, base_dir), profile, extra=extra, dated_only=dated_only)


# --- per-row values over every load -------------------------------------------------

def _versions(spark, base_dir, *cols):
    return records.distinct_versions(
        _records(spark, base_dir).select("source", "row_no", "loaded_at", *cols)
    )


def parse_clock_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's four punches as minutes after midnight, NULL when malformed."""
    df = records.with_minutes(_versions(spark, base_dir, *records.PUNCH_TEXTS))
    return df.select("source", "row_no", "loaded_at", *records.MINUTE_COLUMNS)


def parse_work_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's day-first work date, NULL unless a real D/M/YYYY date."""
    df = _versions(spark, base_dir, "date_raw")
    return df.select("source", "row_no", "loaded_at", punches.parse_work_date("date_raw").alias("work_date"))


def _hours_per_row(spark, base_dir, profile):
    df = _versions(spark, base_dir, *records.PUNCH_TEXTS)
    return df.select("source", "row_no", "loaded_at",
                     punches.hours_from_texts(*records.PUNCH_TEXTS, profile=profile).alias("hours"))


def hours_net_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours of each load with the break deducted once."""
    return _hours_per_row(spark, base_dir, "net")


def hours_app_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours of each load with the break deducted twice, as the app computes them."""
    return _hours_per_row(spark, base_dir, "app")


def day_off_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag loads whose clock-in marks a day off (empty, missing or the marker)."""
    df = _versions(spark, base_dir, "clock_in")
    return df.select("source", "row_no", "loaded_at", punches.is_day_off("clock_in").alias("day_off"))


def require_clock_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows carrying both a clock-in and a clock-out text; duplicates kept."""
    return records.require_punches(_records(spark, base_dir))


def _distinct_dates(spark, base_dir):
    return (
        _records(spark, base_dir)
        .select(punches.parse_work_date("date_raw").alias("work_date"))
        .filter(F.col("work_date").isNotNull()).distinct()
    )


def week_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid work date with its Monday and printable week label."""
    ws = periods.week_start("work_date")
    return _distinct_dates(spark, base_dir).select(
        "work_date", ws.alias("week_start"), periods.week_label(ws).alias("week_label"))


def month_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid work date with its ``yyyy-MM`` month label."""
    return _distinct_dates(spark, base_dir).select(
        "work_date", periods.month_label("work_date").alias("month_label"))


# --- current rows ---------------------------------------------------------------------

def invalid_date_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows whose work date cannot be read; reports leave them out."""
    cur = records.current_rows(
        _records(spark, base_dir).select("source", "row_no", "employee_id", "date_raw", "loaded_at"))
    return records.invalid_dates(records.with_work_date(cur)).select(
        "source", "row_no", "employee_id", "date_raw")


def detail_rows_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app report's detail sheet: formatted date, punch texts, hours, week."""
    d = _days(spark, base_dir)
    return d.select(
        "employee_id", "source", "row_no", periods.display_date("work_date").alias("data"),
        *records.PUNCH_TEXTS, "hours",
        periods.week_label(periods.week_start("work_date")).alias("semana"),
    )


def source_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours per input file, rows with unreadable dates included."""
    return stats.source_totals(_days(spark, base_dir, dated_only=False))


def grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee: total app hours over all rows and over dated rows."""
    return stats.grand_total(_days(spark, base_dir, dated_only=False), EMPLOYEE)


def daily_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean app hours per dated row, per employee."""
    return stats.daily_mean(_days(spark, base_dir), EMPLOYEE)


def daily_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of app hours per dated row, per employee."""
    return stats.daily_stddev(_days(spark, base_dir), EMPLOYEE)


def daily_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent daily app hours per employee, smallest on ties."""
    return stats.daily_mode(_days(spark, base_dir), EMPLOYEE)


def weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours per employee and Monday-to-Sunday week."""
    return stats.weekly_totals(_days(spark, base_dir), EMPLOYEE).drop("n_rows")


def weekly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of each employee's weekly app-hours totals."""
    return stats.weekly_stats(_days(spark, base_dir), EMPLOYEE)


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours per employee and calendar month."""
    return stats.monthly_totals(_days(spark, base_dir), EMPLOYEE).drop("n_rows")


def days_worked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated rows with positive net hours, per employee."""
    return stats.days_worked(_days(spark, base_dir, profile="net"), EMPLOYEE)


def covered_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last work date per employee, and the period text."""
    d = _days(spark, base_dir, profile=None)
    return stats.covered_period(d, EMPLOYEE)


def covered_period_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The script's period text: min and max of formatted dates compared as text."""
    return stats.covered_period_compat(_days(spark, base_dir, profile=None), EMPLOYEE)


def hours_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen equal-width bins of each employee's daily app hours."""
    return stats.hours_histogram(_days(spark, base_dir), EMPLOYEE)


def sigma_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee: mean, mode, deviation and the one-deviation band."""
    return stats.sigma_band(_days(spark, base_dir), EMPLOYEE)


def consistency_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routine rating per employee and month from the deviation of daily hours."""
    d = _days(spark, base_dir).withColumn("month_label", periods.month_label("work_date"))
    return stats.consistency_class(d, [*EMPLOYEE, "month_label"])


def employee_month_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee and month: total, rows, days worked, mean, deviation, rating."""
    return stats.month_report(_days(spark, base_dir), EMPLOYEE)


def summary_table_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's six summary statistics per employee, as two-decimal text."""
    return stats.summary_table_app(_days(spark, base_dir, dated_only=False), EMPLOYEE)


def summary_table_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """The script's four summary statistics per employee (net hours)."""
    return stats.summary_table_script(_days(spark, base_dir, profile="net"), EMPLOYEE)


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dated row's app hours beside its employee's daily mean and mode."""
    d = _days(spark, base_dir)
    out = stats.daily_series(d, EMPLOYEE, ["source", "row_no", "work_date", "hours"])
    return out.select("employee_id", "source", "row_no", "work_date", "hours", "daily_mean", "daily_mode")


def weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's weekly totals beside their mean weekly total."""
    return stats.weekly_series(_days(spark, base_dir), EMPLOYEE)


def days_in_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """All dated current rows numbered 1..n by work date, source and row."""
    d = _days(spark, base_dir, profile=None).select("source", "row_no", "employee_id", "work_date")
    out = ordering.number_in_order(d, ["work_date", "source", "row_no"])
    return out.select("seq", "source", "row_no", "employee_id", "work_date")


def earliest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten earliest dated rows of each employee."""
    d = _days(spark, base_dir, profile=None).select(
        "employee_id", "source", "row_no", "work_date", "date_raw")
    out = ordering.first_n_per_group(d, EMPLOYEE, ["work_date", "source", "row_no"], 10)
    return out.select("employee_id", "rank_no", "source", "row_no", "work_date", "date_raw")


def employee_week_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee and week: app-hours total, rows, days worked, mean and deviation."""
    return stats.week_report(_days(spark, base_dir), EMPLOYEE)


def formula_gap_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee and month: net and app totals, their gap and rows that differ."""
    d = records.with_hours(_days(spark, base_dir, profile="net"), "app", centi="app_c", hours=None)
    return (
        d.groupBy("employee_id", periods.month_label("work_date").alias("month_label"))
        .agg(F.sum("centihours").alias("_n"), F.sum("app_c").alias("_a"),
             F.count_if(F.col("centihours") != F.col("app_c")).alias("n_differing"))
        .select("employee_id", "month_label",
                punches.centi_to_hours("_n").alias("net_total"),
                punches.centi_to_hours("_a").alias("app_total"),
                punches.centi_to_hours(F.col("_n") - F.col("_a")).alias("gap"), "n_differing")
    )


def source_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input file, counts of punch defects that zero or drop hours."""
    return audit.source_quality_profile(_days(spark, base_dir, dated_only=False))


def punch_order_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated current rows with overnight shifts, reversed or misplaced breaks."""
    return audit.punch_order_anomalies(_days(spark, base_dir))


def repeated_work_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with several current rows for one work date."""
    return audit.repeated_work_dates(_days(spark, base_dir, profile=None))


def record_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys reloaded with different content: first and latest clock-out."""
    cols = ["source", "row_no", "loaded_at", *audit.CONTENT_COLUMNS]
    return audit.record_corrections(_records(spark, base_dir).select(*cols))


def restated_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly app hours per employee as first loaded and as they stand, where the two differ."""
    return audit.restated_monthly_totals(_records(spark, base_dir))


def unrecorded_weekdays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of weekdays without any record inside each employee's covered period."""
    return attendance.unrecorded_weekdays(_days(spark, base_dir, profile=None))


def hours_last_28_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours and days worked in the 28 calendar days up to each recorded day."""
    return attendance.rolling_hours(_days(spark, base_dir), 28)


def routine_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date on which an employee's daily hours changed by more than one hour on average."""
    return attendance.routine_changes(_days(spark, base_dir))


def forms_scanned_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of scanned forms that show the same days but for misread ones."""
    return scans.forms_alike(scans.shown_days(tables.read_table(spark, base_dir, "scanned_days")))


def approx_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily app hours per employee."""
    return stats.approx_quantiles(_days(spark, base_dir), EMPLOYEE, (0.5, 0.9), accuracy=10000)


# --- over all records together ---------------------------------------------------------

def overall_weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net hours per Monday-to-Sunday week over everyone: the script's weekly sheet."""
    return stats.weekly_totals(_days(spark, base_dir, profile="net"), [])


def overall_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """App hours per calendar month over everyone: the app's monthly sheet."""
    return stats.monthly_totals(_days(spark, base_dir), []).withColumn(
        "total_hours", F.round("total_hours", 2))


def overall_summary_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's six summary statistics over everyone."""
    return stats.summary_table_app(_days(spark, base_dir, dated_only=False), [])


def overall_hours_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's fifteen-bin histogram of daily hours over everyone."""
    return stats.hours_histogram(_days(spark, base_dir), [])


def union_timesheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded punch rows and hand transcriptions in one table, duplicates kept."""
    recs = _records(spark, base_dir)
    trans = tables.form_transcripts(spark, base_dir).withColumnRenamed("line_no", "row_no")
    return records.union_timesheets([("records", recs), ("transcript", trans)])


def overall_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's daily chart over everyone: each dated row beside the overall mean and mode."""
    d = _days(spark, base_dir)
    return stats.daily_series(d, [], ["source", "row_no", "work_date", "hours"])


def overall_weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's weekly chart over everyone: each week's total beside the mean weekly total."""
    return stats.weekly_series(_days(spark, base_dir), [])


def overall_sigma_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's histogram overlays over everyone: mean, mode and the one-deviation band."""
    return stats.sigma_band(_days(spark, base_dir), [])


def overall_consistency_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's single routine rating over everyone, from the deviation of daily hours."""
    return stats.consistency_class(_days(spark, base_dir), [])


def overall_summary_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """The script's four summary statistics over everyone (net hours, dated rows)."""
    return stats.summary_table_script(_days(spark, base_dir, profile="net"), [])

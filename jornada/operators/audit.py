"""Data-quality views of punch records: defects, out-of-order punches, reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.functions import periods, punches
from jornada.functions.punches import is_day_off
from jornada.operators import records

CONTENT_COLUMNS = ("employee_id", "date_raw", "clock_in", "break_start", "break_end", "clock_out", "note")


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def overnight():
    """In and out parse and the clock-out is earlier than the clock-in."""
    return _both("in_min", "out_min") & (F.col("out_min") < F.col("in_min"))


def reversed_break():
    """Both break punches parse and the break ends before it starts."""
    return _both("break_start_min", "break_end_min") & (F.col("break_end_min") < F.col("break_start_min"))


def break_outside():
    """All four punches parse and a break punch lies before clock-in or after clock-out."""
    i, o = F.col("in_min"), F.col("out_min")
    bs, be = F.col("break_start_min"), F.col("break_end_min")
    return (
        _both("in_min", "out_min") & _both("break_start_min", "break_end_min")
        & ((bs < i) | (be < i) | (bs > o) | (be > o))
    )


def half_break():
    """Exactly one of the two break punches parses."""
    return F.col("break_start_min").isNull() != F.col("break_end_min").isNull()


def source_quality_profile(days: DataFrame) -> DataFrame:
    """Per input file, counts of the defects that zero or drop hours.

    ``days`` are current rows with minutes and ``work_date``, dated or not.
    A single hot file costs nothing extra: counts combine map-side.
    """
    off = is_day_off("clock_in")
    return days.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("work_date").isNull()).alias("bad_date"),
        F.count_if(off).alias("day_off"),
        F.count_if(F.col("in_min").isNull() & ~off).alias("bad_in"),
        F.count_if(F.col("out_min").isNull()).alias("bad_out"),
        F.count_if(half_break()).alias("half_break"),
        F.count_if(overnight()).alias("overnight"),
        F.count_if(reversed_break()).alias("reversed_break"),
    )


def punch_order_anomalies(days: DataFrame) -> DataFrame:
    """Rows with an overnight shift, a reversed break or a break outside the shift."""
    # A filter on plain columns would repeat the parsing of punches in each of its terms;
    # on generated ones it reads what was parsed once.
    flags = F.struct(overnight().alias("overnight"), reversed_break().alias("reversed_break"),
                     break_outside().alias("break_outside"))
    flagged = days.select("source", "row_no", "employee_id", "work_date", F.inline(F.array(flags)))
    return flagged.filter(F.col("overnight") | F.col("reversed_break") | F.col("break_outside"))


def record_corrections(records: DataFrame) -> DataFrame:
    """Keys loaded more than once with different content.

    One row per (source, row_no) whose versions (distinct ``loaded_at``)
    differ in any content column, NULL equal to NULL, with the first and
    latest clock-out. Content is compared as one struct, so a difference in
    any field separates the minimum from the maximum.
    """
    content = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    per_key = records.groupBy("source", "row_no").agg(
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("clock_out", "loaded_at").alias("first_clock_out"),
        F.max_by("clock_out", "loaded_at").alias("last_clock_out"),
        (F.min(content) != F.max(content)).alias("_differs"),
    )
    return per_key.filter("_differs").drop("_differs")


def repeated_work_dates(days: DataFrame) -> DataFrame:
    """Employees with two or more current rows for one work date, and their files."""
    return (
        days.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id", "work_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("source")).alias("sources"))
        .filter(F.col("n_rows") >= 2)
    )


def restated_monthly_totals(punch_records: DataFrame) -> DataFrame:
    """Employees' monthly app hours by first and by current versions of records, where they differ.

    One aggregation per record finds both versions; each counts towards the
    employee and month it names itself, so corrected dates move hours between months.
    """
    version = F.struct("employee_id", "date_raw", *records.PUNCH_TEXTS)
    both = punch_records.groupBy(*records.RECORD_KEY).agg(
        F.min_by(version, "loaded_at").alias("first"), F.max_by(version, "loaded_at").alias("current"))
    counted = both.select(F.posexplode(F.array("first", "current")).alias("stands", "version")).select("stands", "version.*")
    days = records.with_hours(records.with_minutes(records.with_work_date(counted)), "app", hours=None)
    total = lambda stands: F.sum(F.when(F.col("stands") == stands, F.col("centihours")).otherwise(0))
    return (
        days.filter(F.col("work_date").isNotNull())
        .groupBy("employee_id", periods.month_label("work_date").alias("month_label"))
        .agg(total(0).alias("first"), total(1).alias("current")).filter("first != current")
        .select("employee_id", "month_label", punches.centi_to_hours("first").alias("first_hours"),
                punches.centi_to_hours("current").alias("current_hours"))
    )

"""How employees record over time: missing weekdays, rolling hours, and changes of routine.

All three first collapse rows to one per employee and date, so what is sorted
per employee grows with the calendar, not with the number of rows or reloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jornada.functions import punches

#: A Monday; weekdays are numbered from it, five to a week.
FIRST_MONDAY = "DATE '1970-01-05'"


def _weekday_no(date: str, weekend: str) -> Column:
    """Number of the weekday; a weekend day takes that of the Friday ``before`` or the Monday ``after`` it."""
    days = f"datediff({date}, {FIRST_MONDAY})"
    last = {"before": f"least(pmod({days}, 7), 4)", "after": f"least(pmod({days}, 7), 5)"}[weekend]
    return F.expr(f"floor({days} / 7) * 5 + {last}").cast("long")


def _weekday(number: Column) -> Column:
    return F.date_add(F.expr(FIRST_MONDAY), (F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))).cast("int"))


def unrecorded_weekdays(days: DataFrame) -> DataFrame:
    """Runs of weekdays without a record between an employee's first and last recorded dates.

    ``days`` are dated rows. Weekends neither count nor break a run. Returns
    ``employee_id``, ``first_day``, ``last_day`` and ``n_weekdays``; rows without an employee are left out.
    """
    dates = days.filter(F.col("employee_id").isNotNull()).select("employee_id", "work_date").distinct()
    by_date = Window.partitionBy("employee_id").orderBy("work_date")
    # A weekend day matters only where the covered period starts or ends with it.
    bounds = (
        dates.withColumn("inside", F.lag("work_date").over(by_date).isNotNull() & F.lead("work_date").over(by_date).isNotNull())
        .filter(~F.col("inside") | (F.weekday("work_date") < 5)))
    gaps = bounds.select(
        "employee_id", (_weekday_no("work_date", "before") + 1).alias("first"),
        (F.lead(_weekday_no("work_date", "after")).over(by_date) - 1).alias("last"))
    return gaps.filter("last >= first").select(
        "employee_id", _weekday(F.col("first")).alias("first_day"), _weekday(F.col("last")).alias("last_day"),
        (F.col("last") - F.col("first") + 1).alias("n_weekdays"))


def rolling_hours(days: DataFrame, span: int = 28) -> DataFrame:
    """Hours and days worked in the ``span`` calendar days up to each recorded date of an employee.

    ``days`` are dated rows with ``centihours``; several rows of one date all count.
    """
    daily = days.filter(F.col("employee_id").isNotNull()).groupBy("employee_id", "work_date").agg(
        F.sum("centihours").alias("c"), F.max((F.col("centihours") > 0).cast("int")).alias("worked"))
    past = Window.partitionBy("employee_id").orderBy(F.unix_date("work_date")).rangeBetween(1 - span, 0)
    return daily.select("employee_id", "work_date", punches.centi_to_hours(F.sum("c").over(past)).alias(f"hours_{span}d"),
                        F.sum("worked").over(past).alias(f"days_{span}d"))


def routine_changes(days: DataFrame, least_rows: int = 20, apart: int = 100) -> DataFrame:
    """The date that best splits an employee's rows into two routines, where their mean hours lie apart.

    Of all dates with ``least_rows`` rows before them and from them on, the one
    that leaves the least squared differences from the two means, the earliest
    on ties. Only changes of more than ``apart`` hundredths of an hour are
    returned. Sums are whole hundredths, so the comparison is exact.
    """
    daily = days.filter(F.col("employee_id").isNotNull()).groupBy("employee_id", "work_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("centihours").alias("c"))
    whole = Window.partitionBy("employee_id")
    before = whole.orderBy("work_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.select(
        "employee_id", "work_date", F.sum("n").over(before).alias("n1"), F.sum("c").over(before).alias("c1"),
        F.sum("n").over(whole).alias("n"), F.sum("c").over(whole).alias("c"),
    ).withColumn("n2", F.col("n") - F.col("n1")).withColumn("c2", F.col("c") - F.col("c1"))
    # The squares that a split saves are gap ** 2 / (n1 * n2), up to a factor that is the same for all splits.
    gap, rows = F.expr("cast(n2 * c1 - n1 * c2 as decimal(19, 0))"), F.expr("cast(n1 * n2 as decimal(19, 0))")
    best = splits.filter((F.col("n1") >= least_rows) & (F.col("n2") >= least_rows)).groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "work_date", "n1", "n2", "c1", "c2", (gap * gap).alias("saved"), rows.alias("rows")))).alias("splits")
    ).select("employee_id", F.expr(
        "aggregate(splits, splits[0], (a, b) -> if(b.saved * a.rows > a.saved * b.rows, b, a))").alias("s"))
    return best.filter(F.expr(f"abs(s.n2 * s.c1 - s.n1 * s.c2) > {apart} * s.n1 * s.n2")).select(
        "employee_id", F.col("s.work_date").alias("change_date"), F.col("s.n1").alias("n_before"),
        F.col("s.n2").alias("n_after"), (F.col("s.c1") / F.col("s.n1") / 100).alias("mean_before"),
        (F.col("s.c2") / F.col("s.n2") / 100).alias("mean_after"))

"""Aggregations over the day table, per caller-chosen grouping columns.

Every function takes ``days`` (rows with an integer ``centihours`` column and,
where dates matter, ``work_date``) and ``by``, a list of grouping columns such
as ``["employee_id"]``; ``by=[]`` gives one overall result. Sums run on integer
hundredths, so totals are exact and independent of partitioning.

Statistics that need the whole distribution of a group (mode, histogram) first
collapse rows to ``(group, centihours, count)``. Hours take at most 2,401
distinct values, so that table is bounded per group however skewed the
grouping key is, and the heavy lifting is a map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.functions import periods
from jornada.functions.punches import centi_to_hours
from jornada.operators.keys import join_by

CENTI = "centihours"

# Routine ratings by the sample standard deviation of daily hours.
CONSISTENT_MAX_HOURS = 1.0
MODERATE_MAX_HOURS = 2.0

# Summary sheet labels of the app report, in sheet order.
APP_SUMMARY_LABELS = (
    "Total Geral", "Média Diária", "Moda Diária",
    "Desvio Padrão Diário", "Média Semanal", "Desvio Padrão Semanal",
)
# Summary sheet labels of the script report, in sheet order.
SCRIPT_SUMMARY_LABELS = ("Total de Horas", "Média Diária", "Dias Trabalhados", "Período")


def _hours(expr) -> F.Column:
    return centi_to_hours(expr)


def _dated(days: DataFrame) -> DataFrame:
    return days.filter(F.col("work_date").isNotNull())


def source_totals(days: DataFrame) -> DataFrame:
    """Hours and row count per input file, whatever the rows' dates."""
    return days.groupBy("source").agg(
        _hours(F.sum(CENTI)).alias("total_hours"), F.count(F.lit(1)).alias("n_rows"),
    )


def grand_total(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Total hours over all rows and over rows with a valid date, in one pass."""
    dated = F.when(F.col("work_date").isNotNull(), F.col(CENTI))
    return days.groupBy(*by).agg(
        _hours(F.sum(CENTI)).alias("total_all"),
        _hours(F.coalesce(F.sum(dated), F.lit(0))).alias("total_dated"),
    )


def daily_mean(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean hours per row (zero-hour rows included) and the row count."""
    return days.groupBy(*by).agg(
        (F.avg(CENTI) / 100.0).alias("mean_hours"), F.count(F.lit(1)).alias("n_rows"),
    )


def daily_stddev(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sample standard deviation (n - 1) of hours per row; NULL for one row."""
    return days.groupBy(*by).agg((F.stddev_samp(CENTI) / 100.0).alias("stddev_hours"))


def hours_counts(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., centihours, n)``: how many rows have each hours value."""
    return days.groupBy(*by, CENTI).agg(F.count(F.lit(1)).alias("n"))


def daily_mode(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Most frequent hours value per group, the smallest on ties, with its count."""
    best = F.max(F.struct(F.col("n"), (-F.col(CENTI)).alias("neg")))
    return (
        hours_counts(days, by)
        .groupBy(*by).agg(best.alias("_m"))
        .select(*by, _hours(-F.col("_m.neg")).alias("mode_hours"),
                F.col("_m.n").alias("n_mode"))
    )


def weekly_totals(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hours per group and Monday-to-Sunday week; weeks without rows are absent."""
    ws = periods.week_start("work_date")
    return (
        _dated(days).groupBy(*by, ws.alias("week_start"))
        .agg(F.sum(CENTI).alias("_c"), F.count(F.lit(1)).alias("n_rows"))
        .select(*by, "week_start", periods.week_label("week_start").alias("week_label"),
                _hours("_c").alias("total_hours"), "n_rows")
    )


def weekly_stats(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number, mean and sample deviation of each group's weekly totals."""
    return weekly_totals(days, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.avg("total_hours").alias("weekly_mean"),
        F.stddev_samp("total_hours").alias("weekly_stddev"),
    )


def monthly_totals(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hours and rows per group and calendar month (``yyyy-MM``)."""
    return (
        _dated(days).groupBy(*by, periods.month_label("work_date").alias("month_label"))
        .agg(_hours(F.sum(CENTI)).alias("total_hours"), F.count(F.lit(1)).alias("n_rows"))
    )


def days_worked(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with positive hours (two rows on one date count twice)."""
    return days.groupBy(*by).agg(F.count_if(F.col(CENTI) > 0).alias("days_worked"))


def covered_period(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """First and last work date in calendar order, and ``dd/MM/yyyy a dd/MM/yyyy``."""
    return (
        _dated(days).groupBy(*by)
        .agg(F.min("work_date").alias("first_date"), F.max("work_date").alias("last_date"))
        .withColumn("period", periods.period_text("first_date", "last_date"))
    )


def covered_period_compat(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Period text from the smallest and largest ``dd/MM/yyyy`` strings, as text.

    Text order is not date order (``02/06/2025`` sorts before ``30/05/2025``);
    this reproduces the script's export exactly.
    """
    txt = periods.display_date("work_date")
    return (
        _dated(days).groupBy(*by)
        .agg(F.min(txt).alias("_lo"), F.max(txt).alias("_hi"))
        .select(*by, F.concat_ws(" a ", "_lo", "_hi").alias("period"))
    )


def hours_histogram(days: DataFrame, by: Sequence[str], bins: int = 15) -> DataFrame:
    """Equal-width histogram of hours per group between its minimum and maximum.

    Bin ``min(bins-1, floor((c - lo) * bins / (hi - lo)))`` with the last bin
    closed; everything is bin 0 when the group has a single value. Empty
    bins are omitted.
    """
    counts = hours_counts(days, by)
    bounds = counts.groupBy(*by).agg(F.min(CENTI).alias("lo_c"), F.max(CENTI).alias("hi_c"))
    span = F.col("hi_c") - F.col("lo_c")
    raw_bin = F.floor(F.try_divide((F.col(CENTI) - F.col("lo_c")) * bins, span)).cast("int")
    bin_no = F.when(span == 0, F.lit(0)).otherwise(F.least(F.lit(bins - 1), raw_bin))
    width = span / float(bins)
    return (
        join_by(counts, bounds, by)
        .groupBy(*by, bin_no.alias("bin"), "lo_c", "hi_c")
        .agg(F.sum("n").alias("n_days"))
        .select(
            *by, "bin",
            ((F.col("lo_c") + F.col("bin") * width) / 100.0).alias("lo"),
            ((F.col("lo_c") + F.col("bin") * width) / 100.0 + width / 100.0).alias("hi"),
            "n_days",
        )
    )


def rating(stddev: F.Column) -> F.Column:
    """Routine rating from a deviation in hours; NULL stays NULL."""
    return (
        F.when(stddev <= CONSISTENT_MAX_HOURS, "consistent")
        .when(stddev <= MODERATE_MAX_HOURS, "moderate")
        .when(stddev.isNotNull(), "variable")
    )


def sigma_band(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean, mode, deviation and the mean ± one deviation band per group."""
    base = days.groupBy(*by).agg(
        (F.avg(CENTI) / 100.0).alias("mean_hours"),
        (F.stddev_samp(CENTI) / 100.0).alias("stddev_hours"),
    )
    mode = daily_mode(days, by).select(*by, "mode_hours")
    return join_by(base, mode, by).select(
        *by, "mean_hours", "mode_hours", "stddev_hours",
        (F.col("mean_hours") - F.col("stddev_hours")).alias("band_low"),
        (F.col("mean_hours") + F.col("stddev_hours")).alias("band_high"),
    )


def consistency_class(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Routine rating per group from the sample deviation of daily hours."""
    return (
        days.groupBy(*by).agg((F.stddev_samp(CENTI) / 100.0).alias("stddev_hours"))
        .withColumn("rating", rating(F.col("stddev_hours")))
    )


def month_report(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and month: total, rows, days worked, mean, deviation and rating."""
    month = periods.month_label("work_date").alias("month_label")
    return (
        _dated(days).groupBy(*by, month).agg(
            _hours(F.sum(CENTI)).alias("total_hours"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(CENTI) > 0).alias("days_worked"),
            (F.avg(CENTI) / 100.0).alias("mean_hours"),
            (F.stddev_samp(CENTI) / 100.0).alias("stddev_hours"),
        )
        .withColumn("rating", rating(F.col("stddev_hours")))
    )


def week_report(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and Monday-to-Sunday week: total, rows, days worked, mean and deviation."""
    ws = periods.week_start("work_date").alias("week_start")
    return (
        _dated(days).groupBy(*by, ws).agg(
            _hours(F.sum(CENTI)).alias("total_hours"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(CENTI) > 0).alias("days_worked"),
            (F.avg(CENTI) / 100.0).alias("mean_hours"),
            (F.stddev_samp(CENTI) / 100.0).alias("stddev_hours"),
        )
        .withColumn("week_label", periods.week_label("week_start"))
        .select(*by, "week_start", "week_label", "total_hours", "n_rows", "days_worked",
                "mean_hours", "stddev_hours")
    )


def _stat_rows(df: DataFrame, by: Sequence[str], labelled: Sequence[tuple[str, F.Column]]) -> DataFrame:
    items = [
        F.struct(F.lit(i).alias("ord"), F.lit(label).alias("statistic"), value.alias("value"))
        for i, (label, value) in enumerate(labelled, start=1)
    ]
    return df.select(*by, F.explode(F.array(*items)).alias("_s")).select(*by, "_s.*")


def summary_table_app(days_all: DataFrame, by: Sequence[str]) -> DataFrame:
    """The app report's six statistics per group, as two-decimal text.

    ``days_all`` holds every current row, dated or not: the grand total
    counts them all, the other five statistics use dated rows only.
    The mode is 0 when a group has no dated row; undefined values are NULL.
    """
    dated = _dated(days_all)
    totals = days_all.groupBy(*by).agg(F.sum(CENTI).alias("_total"))
    daily = dated.groupBy(*by).agg(
        (F.avg(CENTI) / 100.0).alias("_mean"), (F.stddev_samp(CENTI) / 100.0).alias("_sd"),
    )
    mode = daily_mode(dated, by).select(*by, F.col("mode_hours").alias("_mode"))
    weekly = weekly_stats(dated, by).select(*by, "weekly_mean", "weekly_stddev")
    wide = join_by(join_by(join_by(totals, daily, by, "left"), mode, by, "left"), weekly, by, "left")
    labels = APP_SUMMARY_LABELS
    return _stat_rows(wide, by, [
        (labels[0], periods.two_decimals(_hours("_total"))),
        (labels[1], periods.two_decimals("_mean")),
        (labels[2], periods.two_decimals(F.coalesce("_mode", F.lit(0.0)))),
        (labels[3], periods.two_decimals("_sd")),
        (labels[4], periods.two_decimals("weekly_mean")),
        (labels[5], periods.two_decimals("weekly_stddev")),
    ])


def summary_table_script(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """The script report's four statistics per group, over dated rows."""
    wide = _dated(days).groupBy(*by).agg(
        F.sum(CENTI).alias("_total"), (F.avg(CENTI) / 100.0).alias("_mean"),
        F.count_if(F.col(CENTI) > 0).alias("_worked"),
        F.min("work_date").alias("_first"), F.max("work_date").alias("_last"),
    )
    labels = SCRIPT_SUMMARY_LABELS
    return _stat_rows(wide, by, [
        (labels[0], periods.two_decimals(_hours("_total"))),
        (labels[1], periods.two_decimals("_mean")),
        (labels[2], F.col("_worked").cast("string")),
        (labels[3], periods.period_text("_first", "_last")),
    ])


def daily_series(days: DataFrame, by: Sequence[str], row_cols: Sequence[str]) -> DataFrame:
    """Each row's hours beside its group's mean and mode (the daily bar chart)."""
    stats = join_by(
        days.groupBy(*by).agg((F.avg(CENTI) / 100.0).alias("daily_mean")),
        daily_mode(days, by).select(*by, F.col("mode_hours").alias("daily_mode")),
        by,
    )
    return join_by(days.select(*dict.fromkeys([*by, *row_cols])), stats, by)


def weekly_series(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each weekly total beside the group's mean weekly total (the weekly chart)."""
    weeks = weekly_totals(days, by)
    means = weeks.groupBy(*by).agg(F.avg("total_hours").alias("weekly_mean"))
    return join_by(weeks, means, by).select(
        *by, "week_start", "week_label", "total_hours", "weekly_mean",
    )


def approx_quantiles(days: DataFrame, by: Sequence[str], quantiles=(0.5, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of hours per group (rank error about 1/accuracy).

    Each quantile is one of the group's own hours values. Runs as a
    mergeable sketch with partial aggregation, so a hot group never gathers
    its rows in one task.
    """
    q = F.percentile_approx(CENTI, list(quantiles), accuracy)
    out = days.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(*by, "n_rows", *[_hours(F.col("_q")[i]).alias(n) for i, n in enumerate(names)])

"""Row-level operators on punch records: current versions, parsing, hours, filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jornada.functions import periods, punches

PUNCH_TEXTS = ("clock_in", "break_start", "break_end", "clock_out")
MINUTE_COLUMNS = ("in_min", "break_start_min", "break_end_min", "out_min")
RECORD_KEY = ("source", "row_no")


def current_rows(records: DataFrame, key: Sequence[str] = RECORD_KEY,
                 version: str | Column = "loaded_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``version``.

    Rows equal in key and version are copies, so which copy wins does not
    matter. The aggregate runs map-side first, so repeated loads of one key
    collapse before the shuffle: even a key whose copies were a large share
    of the table sends one row per task. Select only the columns a job needs
    before calling this: the whole row travels through the shuffle.
    """
    order = F.col(version) if isinstance(version, str) else version
    latest = F.max_by(F.struct(*[c for c in records.columns if c not in key]), order)
    return records.groupBy(*key).agg(latest.alias("_row")).select(
        *[c if c in key else f"_row.{c}" for c in records.columns])


def distinct_versions(records: DataFrame) -> DataFrame:
    """One row per (source, row_no, loaded_at): copies of a load collapse."""
    return records.distinct()


def with_minutes(df: DataFrame) -> DataFrame:
    """Add the four punches as minutes after midnight (NULL when unparsable)."""
    return df.select(
        "*",
        *[punches.parse_clock(t).alias(m) for t, m in zip(PUNCH_TEXTS, MINUTE_COLUMNS)],
    )


def with_hours(df: DataFrame, profile: str, centi: str = "centihours",
               hours: str | None = "hours") -> DataFrame:
    """Add integer hundredths of hours (and optionally double hours).

    ``profile`` is ``"net"`` (break deducted once) or ``"app"`` (twice).
    Requires the minute columns of :func:`with_minutes`.
    """
    out = df.withColumn(centi, punches.centihours(*MINUTE_COLUMNS, profile=profile))
    if hours:
        out = out.withColumn(hours, punches.centi_to_hours(centi))
    return out


def with_work_date(df: DataFrame, raw: str = "date_raw", name: str = "work_date") -> DataFrame:
    return df.withColumn(name, punches.parse_work_date(raw))


def with_periods(df: DataFrame, date_col: str = "work_date") -> DataFrame:
    """Add week_start, week_label and month_label of the work date."""
    return (
        df.withColumn("week_start", periods.week_start(date_col))
        .withColumn("week_label", periods.week_label("week_start"))
        .withColumn("month_label", periods.month_label(date_col))
    )


def punch_days(records: DataFrame, profile: str | None, extra: Sequence[str] = (),
               dated_only: bool = True) -> DataFrame:
    """Current rows with parsed date, minutes and hours: the table every report reads.

    ``records`` is the raw punch table (all loads). Only the key, employee,
    date and punch columns (plus ``extra``) are carried through the shuffle.
    Without a ``profile`` there are no punches and hours either.
    """
    texts = PUNCH_TEXTS if profile else ()
    needed = ["source", "row_no", "employee_id", "date_raw", *texts, "loaded_at", *extra]
    days = with_work_date(current_rows(records.select(*dict.fromkeys(needed))))
    if profile:
        days = with_hours(with_minutes(days), profile)
    if dated_only:
        days = days.filter(F.col("work_date").isNotNull())
    return days


def require_punches(df: DataFrame) -> DataFrame:
    """Keep rows whose clock-in and clock-out texts are present.

    Present means not NULL, not empty and not exactly ``nan`` (how a blank
    spreadsheet cell reads as text). Whether they parse is not checked.
    """
    def present(c: str):
        return F.col(c).isNotNull() & ~F.col(c).isin("", "nan")
    return df.filter(present("clock_in") & present("clock_out"))


def invalid_dates(df: DataFrame) -> DataFrame:
    """Rows whose work date did not parse (requires ``work_date``)."""
    return df.filter(F.col("work_date").isNull())


def union_timesheets(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Concatenate punch tables by column name, keeping duplicates.

    ``frames`` are ``(origin, df)`` pairs; each df has source, row_no,
    date_raw and the four punch texts. ``origin`` tags where rows came from.
    """
    cols = ["source", "row_no", "date_raw", *PUNCH_TEXTS]
    out = None
    for origin, df in frames:
        part = df.select(
            F.col("source").cast("string"), F.col("row_no").cast("long"),
            *[F.col(c).cast("string") for c in cols[2:]],
            F.lit(origin).alias("origin"),
        )
        out = part if out is None else out.unionByName(part)
    return out

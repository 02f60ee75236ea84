"""Calendar buckets and display formats for work dates and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_start(date_col: Column | str) -> Column:
    """The Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(_c(date_col), "week")


def week_label(week_start_col: Column | str) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd``: the week's Monday and Sunday."""
    ws = _c(week_start_col)
    return F.concat_ws(
        "/", F.date_format(ws, "yyyy-MM-dd"), F.date_format(F.date_add(ws, 6), "yyyy-MM-dd")
    )


def month_label(date_col: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(_c(date_col), "yyyy-MM")


def display_date(date_col: Column | str) -> Column:
    """A date as ``dd/MM/yyyy``, the format of the exported sheets."""
    return F.date_format(_c(date_col), "dd/MM/yyyy")


def two_decimals(col: Column | str) -> Column:
    """A number as text with two decimals and no thousands separator."""
    c = _c(col)
    return F.when(c.isNotNull(), F.format_string("%.2f", c.cast("double")))


def period_text(first: Column | str, last: Column | str) -> Column:
    """``dd/MM/yyyy a dd/MM/yyyy`` for a first and last date."""
    return F.concat_ws(" a ", display_date(first), display_date(last))

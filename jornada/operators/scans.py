"""Attendance forms that were scanned more than once.

A form is the set of days it shows. Two scans of one sheet share most of them,
though some digits are misread, so this is a set-similarity join. With the
rarest days first, two forms that are alike enough share one of their first
few, which keeps days that stand on every form out of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jornada.operators import records


def shown_days(rows: DataFrame) -> DataFrame:
    """``source`` and ``day``, the date and four punches as one text, of rows that show a working day."""
    parsed = records.with_minutes(records.with_work_date(rows))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("work_date", *records.MINUTE_COLUMNS)]
    return parsed.filter("work_date is not null and in_min is not null and out_min is not null").select(
        "source", F.concat_ws(" ", *parts).alias("day")).distinct()


def forms_alike(days: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of forms that share ``percent`` of the days found in either.

    ``days`` has one row per form (``source``) and ``day``. Returns ``source_a``
    before ``source_b``, ``n_shared`` and ``n_either``.
    """
    common = days.groupBy("day").agg(F.count(F.lit(1)).alias("forms"))
    of_form = Window.partitionBy("source")
    placed = days.join(common, "day").select(
        "source", "day", F.row_number().over(of_form.orderBy("forms", "day")).alias("place"),
        F.count(F.lit(1)).over(of_form).alias("n"))
    # Alike forms share at least ceil(n * percent / 100) days of each, hence one of the first n - that + 1.
    first = placed.filter(f"place <= n - (n * {percent} + 99) div 100 + 1").select("source", "day", "n")
    other = first.select(F.col("source").alias("source_b"), "day", F.col("n").alias("n_b"))
    pairs = first.join(other, "day").filter(
        f"source < source_b and 100 * least(n, n_b) >= {percent} * greatest(n, n_b)").select(
        F.col("source").alias("source_a"), "source_b").distinct()
    forms = days.groupBy("source").agg(F.collect_list("day").alias("days"))
    held = pairs.join(forms.toDF("source_a", "days_a"), "source_a").join(forms.toDF("source_b", "days_b"), "source_b")
    shared = F.size(F.array_intersect("days_a", "days_b")).cast("long")
    return held.select("source_a", "source_b", shared.alias("n_shared"), (
        F.size("days_a") + F.size("days_b") - shared).alias("n_either")).filter(f"100 * n_shared >= {percent} * n_either")

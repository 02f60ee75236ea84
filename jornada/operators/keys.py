"""Joins on grouping keys that may be NULL.

Reports group by caller-chosen columns (employee, site, month, ...). A NULL
employee is a group of its own, so per-group results are joined back with
null-safe equality; with no grouping columns the right side is a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right`` (one row per group) onto ``left`` on the ``by`` columns.

    NULL keys match NULL keys. With ``by == ()`` the right side is the single
    overall row, broadcast to every task (its size is one row by construction).
    """
    by = list(by)
    if not by:
        return left.join(F.broadcast(right), F.lit(True), how)
    renamed = right.select(
        *[F.col(c).alias(f"_k_{c}") for c in by],
        *[F.col(c) for c in right.columns if c not in by],
    )
    cond = [left[c].eqNullSafe(renamed[f"_k_{c}"]) for c in by]
    return left.join(renamed, cond, how).drop(*[f"_k_{c}" for c in by])

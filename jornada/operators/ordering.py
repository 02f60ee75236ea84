"""Ordering operators: a gap-free global numbering and top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jornada import session

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_in_order(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number rows 1..n in the total order of ``order`` (which must be a unique key).

    Rows are range-partitioned and sorted within partitions, so partition i
    holds a contiguous slice of the order. Each row's position inside its
    partition comes from the partition-local id; the offset of each
    partition is a running sum over per-partition counts (one row per
    partition, so that table and its broadcast are bounded by the partition
    count, never by the data). No step gathers the rows in one task.

    The tagged rows are checkpointed to the shared checkpoint folder: the
    range boundaries come from sampling, so the counts and the rows must
    come from one materialisation even if a stage is recomputed.
    """
    session.shared_dir(df.sparkSession)
    cols = [F.col(c) for c in order]
    tagged = (
        df.repartitionByRange(*cols).sortWithinPartitions(*cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", _LOCAL_BITS))
        .withColumn("_local", F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_id", "_part", "_local", "_offset")
    )


def first_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                      n: int, name: str = "rank_no") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a per-partition group limit ahead
    of the shuffle, so at most ``n`` rows per group and task travel even for
    a group that holds a large share of the data.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def sort_by_date(days: DataFrame) -> DataFrame:
    """Rows in work-date order, ties by source and row number (a total order)."""
    return days.orderBy("work_date", "source", "row_no")


def earliest(days: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in date order over everything (a top-n, not a full sort)."""
    return sort_by_date(days).limit(n)

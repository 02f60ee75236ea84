"""Helpers the corpus operators share: stored tables, exact ranks and row hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jornada import session

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: One word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, job: str, free: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps read only the columns they need, and a lost executor costs a
    re-read instead of a recomputation. With ``free``, the shuffle files behind
    ``df`` are removed once it is written.
    """
    conf, path = df.sparkSession.conf, session.run_dir(df.sparkSession, job)
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, str(free or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(*columns: str) -> Column:
    """A 64-bit hash that names a row by the given columns; nulls count as values."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00null")) for c in columns])


def rank_within(rows: DataFrame, group: Sequence[str], order: Sequence[str], job: str) -> DataFrame:
    """Add ``rank`` (from 0, in ``order`` within ``group``) and ``group_rows``.

    Rows are range-partitioned by (group, order), so one large group spreads
    over many tasks. A row's rank is its place in its partition plus the rows
    of its group in earlier partitions; that offset table has one row per
    group and partition. The sorted rows are stored first, because range
    boundaries come from sampling and must not change between steps.
    Null is a group like any other.
    """
    keys = [F.col(c) for c in (*group, *order)]
    tagged = store(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", _LOCAL_BITS))
        .withColumn("_local", F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_id"), job)
    runs = tagged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_run_part"), *[F.col(c).alias(f"_run_{c}") for c in group],
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(whole).alias("group_rows"))
    same = F.col("_part") == F.col("_run_part")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_run_{c}"))
    return tagged.join(runs, same).withColumn("rank", F.col("_local") + F.col("_offset")).drop(
        "_part", "_local", "_offset", "_run_part", *[f"_run_{c}" for c in group])


def keep_rows(docs: DataFrame, keys: Sequence[str], copies: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``copies`` says, with all their columns.

    ``copies`` has ``row_key`` (``row_hash`` of ``keys``) and ``times``, an array
    with one count for each row of that key: rows that repeat each other share
    a key and take the counts in turn. Rows without a key in ``copies`` go.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        row_hash(*keys).alias("row_key"))
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        whole.join(copies.select("row_key", "times"), "row_key")
        .withColumn("n", F.coalesce(F.get("times", nth - 1), F.lit(0)).cast("int"))
        .filter("n > 0")
        .select(F.col("doc"), F.explode(F.array_repeat(F.lit(0), F.col("n"))).alias("copy"))
        .select("doc.*")
    )

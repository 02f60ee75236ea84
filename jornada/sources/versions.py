"""Latest versions of records in buckets, and totals over them, kept up to date by merges.

A record is a (source, row_no); a later ``loaded_at`` replaces an earlier one.
Records lie in buckets of (file, block of rows), so a reload touches only the
buckets of its blocks: a merge reads and rewrites those and no others. Totals
change by what the touched buckets held before and after, and lie in buckets of
their own keys. A commit record, written last, names the folder of every
bucket; a merge stopped half-way leaves folders that no record names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.operators import records
from jornada.sources import commits

#: Choose the number so that a bucket holds about a gigabyte at the table's expected size.
BUCKETS = 64
ROWS_PER_BLOCK = 100_000


def bucket_of(n_buckets: int) -> Column:
    """The bucket of a record by its file and block of row numbers."""
    block = F.floor(F.col("row_no") / ROWS_PER_BLOCK)
    return F.pmod(F.xxhash64(F.col("source"), block), F.lit(n_buckets)).cast("int")


def read_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame | None:
    """Rows of the given bucket folders, or None when there are none."""
    return spark.read.option("recursiveFileLookup", "true").parquet(*folders) if folders else None


def write_buckets(rows: DataFrame, root: str) -> None:
    """Write rows under their ``_bucket``: few files for each, more for one that is large."""
    rows.hint("rebalance", F.col("_bucket")).write.partitionBy("_bucket").parquet(root)


def _touched(rows: DataFrame) -> list[str]:
    return sorted(str(r[0]) for r in rows.select("_bucket").distinct().collect())


def latest_versions(rows: DataFrame) -> DataFrame:
    """Each record's latest version; of equally late ones, the one already there."""
    return records.current_rows(rows, version=F.struct("loaded_at", "_held")).drop("_held")


def merge_records(folders: dict[str, str], rows: DataFrame, root: str, n_buckets: int,
                  merge: Callable[[DataFrame], DataFrame] = latest_versions) -> tuple[dict[str, str], list[str]]:
    """Merge ``rows`` into the buckets they touch, written anew under ``root``.

    ``merge`` makes a bucket's new rows from those held (``_held`` is 1) and
    those that arrive (0). Returns the folder of every bucket now, and the
    touched buckets.
    """
    arrived = rows.withColumn("_bucket", bucket_of(n_buckets)).withColumn("_held", F.lit(0))
    touched = _touched(arrived)
    if not touched:
        return folders, []
    held = read_folders(rows.sparkSession, [folders[b] for b in touched if b in folders])
    if held is not None:
        arrived = arrived.unionByName(held.select(*rows.columns).withColumn("_held", F.lit(1)).withColumn(
            "_bucket", bucket_of(n_buckets)))
    write_buckets(merge(arrived).withColumn("_bucket", bucket_of(n_buckets)), root)
    return folders | {b: f"{root}/_bucket={b}" for b in touched}, touched


def _contribution(rows: DataFrame | None, keys: Sequence[str], sign: int) -> list[DataFrame]:
    if rows is None:
        return []
    return [rows.filter("counted").groupBy(*keys).agg(
        (F.sum("centihours") * sign).alias("centi"), (F.count(F.lit(1)) * sign).alias("n_rows"))]


def _add_up(parts: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*keys).agg(F.sum("centi").alias("centi"), F.sum("n_rows").alias("n_rows"))


def last_merge(spark: SparkSession, state_dir: str) -> dict | None:
    return commits.newest_record(spark, f"{state_dir}/_commits")


def merge_totals(state_dir: str, rows: DataFrame, keys: Sequence[str], seq: int | None = None,
                 note=None, n_buckets: int = BUCKETS, stream: str | None = None) -> dict:
    """Bring totals by ``keys`` up to date with arriving versions of records.

    ``rows`` hold source, row_no, loaded_at, ``centihours``, ``counted`` (whether
    the version adds to the totals) and the keys. ``seq`` numbers the merge; one
    committed before is not repeated. Numbers of another ``stream`` mean other
    rows, so its merges are refused. Returns the commit record, with ``note``.
    """
    spark = rows.sparkSession
    last = last_merge(spark, state_dir) or {"seq": -1, "n_buckets": n_buckets, "records": {}, "totals": {}}
    if last.get("stream") not in (None, stream):
        raise ValueError(f"{state_dir} holds the totals of stream {last['stream']}; "
                         "go on from its checkpoint, or start a new one with a new output folder")
    seq = last["seq"] + 1 if seq is None else seq
    if seq <= last["seq"]:
        return last
    n_buckets = last["n_buckets"]
    root = f"{state_dir}/merges/{seq:012d}-{uuid.uuid4().hex}"
    rows = rows.select("source", "row_no", "loaded_at", "centihours", "counted", *keys)
    folders, touched = merge_records(last["records"], rows, f"{root}/records", n_buckets)
    totals = last["totals"]
    if touched:
        now = read_folders(spark, [folders[b] for b in touched])
        before = read_folders(spark, [last["records"][b] for b in touched if b in last["records"]])
        changes = _add_up(_contribution(now, keys, 1) + _contribution(before, keys, -1), keys)
        changes.filter("centi != 0 or n_rows != 0").withColumn(
            "_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")).write.parquet(f"{root}/changes")
        changes = spark.read.parquet(f"{root}/changes")
        changed = _touched(changes)
        held = read_folders(spark, [totals[b] for b in changed if b in totals])
        parts = [changes.drop("_bucket")] + ([] if held is None else [held])
        if changed:
            write_buckets(_add_up(parts, keys).withColumn(
                "_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")), f"{root}/totals")
        totals = totals | {b: f"{root}/totals/_bucket={b}" for b in changed}
    record = {"seq": seq, "stream": stream, "note": note, "n_buckets": n_buckets, "records": folders, "totals": totals}
    commits.write_record(spark, f"{state_dir}/_commits/{seq:012d}", record)
    return record


def read_totals(spark: SparkSession, state_dir: str, keys: Sequence[str]) -> DataFrame | None:
    """``keys``, ``total_hours`` and ``n_rows`` as of the last merge; None before the first rows."""
    last = last_merge(spark, state_dir)
    totals = read_folders(spark, list(last["totals"].values())) if last else None
    # A group whose records all moved elsewhere stays stored with no rows.
    return totals if totals is None else totals.filter("n_rows > 0").select(
        *keys, (F.col("centi") / 100.0).alias("total_hours"), "n_rows")

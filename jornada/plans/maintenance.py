"""Table-maintenance jobs: typed day table, upserts and incremental monthly totals.

Every job here writes under a folder the caller names and is safe to rerun:
work lands in a fresh attempt folder and becomes visible only when a small
commit file naming it is written last. A job stopped half-way leaves an
uncommitted attempt that readers ignore, and the rerun starts a new one.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada import session
from jornada.functions import periods, punches
from jornada.operators import history, records
from jornada.sources import commits, tables, versions

DAY_TABLE_COLUMNS = (
    "source", "row_no", "employee_id", "work_date", "in_min", "break_start_min", "break_end_min",
    "out_min", "net_hours", "app_hours", "week_start", "month_label", "loaded_at",
)


# --- typed day table ---------------------------------------------------------------------

def date_problem(raw: F.Column) -> F.Column:
    """Why a work date text does not give a date (NULL when it does)."""
    return (
        F.when(raw.isNull(), "missing date")
        .when(~raw.rlike(punches.DATE_PATTERN), "not D/M/YYYY")
        .when(punches.parse_work_date(raw).isNull(), "not a calendar date")
    )


def day_table(records_df: DataFrame) -> DataFrame:
    """Current rows typed: date, punch minutes, both hours, week and month."""
    cur = records.current_rows(records_df)
    d = records.with_minutes(records.with_work_date(cur))
    d = records.with_hours(d, "net", centi="_net", hours="net_hours")
    d = records.with_hours(d, "app", centi="_app", hours="app_hours")
    return d.withColumn("week_start", periods.week_start("work_date")).withColumn(
        "month_label", periods.month_label("work_date"))


def load_records(records_df: DataFrame, target_dir: str, fingerprint: str) -> dict[str, str]:
    """Write the day table partitioned by month and the quarantine of undated rows.

    ``fingerprint`` identifies the input; loading the same input again finds
    the committed load and leaves the table as it is.
    """
    spark = records_df.sparkSession
    commit = f"{target_dir}/_committed/{fingerprint}"
    done = commits.read_record(spark, commit)
    if done:
        return done
    attempt = f"{target_dir}/load-{fingerprint}/attempt-{uuid.uuid4().hex}"
    days = session.materialize(day_table(records_df))
    (days.filter(F.col("work_date").isNotNull()).select(*DAY_TABLE_COLUMNS)
     .hint("rebalance", F.col("month_label")).write.partitionBy("month_label").parquet(f"{attempt}/days"))
    quarantine = days.filter(F.col("work_date").isNull()).select(
        "source", "row_no", "employee_id", "date_raw", *records.PUNCH_TEXTS, "note", "loaded_at",
        date_problem(F.col("date_raw")).alias("reason"))
    quarantine.write.parquet(f"{attempt}/quarantine")
    paths = {"days": f"{attempt}/days", "quarantine": f"{attempt}/quarantine"}
    commits.write_record(spark, commit, paths)
    return paths


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and modification time of the files behind a table; their content is not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        "path", "length", "modificationTime")


def fingerprint(files: DataFrame) -> str:
    """A digest of a list of files, whatever its order."""
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()
    return f"{row.n}-{(row.h or 0) % (1 << 64):016x}"


def load_punch_records(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load raw punch records into a typed day table partitioned by month.

    The declared input schema is enforced; rows whose date does not parse
    go to a quarantine table with their raw values and the reason.
    """
    raw = tables.punch_records(spark, base_dir)
    target = target_dir or session.run_dir(spark, "load_punch_records")
    files = list_files(spark, tables.table_path(base_dir, "punch_records"))
    paths = load_records(raw, target, fingerprint(files))
    return spark.read.parquet(paths["days"]).select(*DAY_TABLE_COLUMNS)


# --- upserts ----------------------------------------------------------------------------

def merge_batch(spark: SparkSession, target_dir: str, batch: DataFrame, batch_id: str,
                n_buckets: int = versions.BUCKETS,
                merge: Callable[[DataFrame], DataFrame] = versions.latest_versions) -> bool:
    """Merge one batch of punch records into the target keyed by (source, row_no).

    A batch row replaces the target row of its key when its ``loaded_at`` is
    greater; equal ``loaded_at`` keeps the target row. Another ``merge`` may
    keep more than the latest versions. Only the buckets the
    batch touches are read and rewritten; the commit record names the folder of
    every bucket. Merging a batch again changes nothing, so the result depends
    neither on the order of batches nor on stops; one known to be applied is
    skipped. Returns whether the batch was merged now.
    """
    applied = f"{target_dir}/_batches/{batch_id}"
    if commits.read_record(spark, applied) is not None:
        return False
    last = commits.newest_record(spark, f"{target_dir}/_log") or {"seq": 0, "n_buckets": n_buckets, "buckets": {}}
    seq = last["seq"] + 1
    folders, _ = versions.merge_records(
        last["buckets"], batch, f"{target_dir}/snapshots/{seq:06d}-{uuid.uuid4().hex}", last["n_buckets"], merge)
    commits.write_record(spark, f"{target_dir}/_log/{seq:012d}",
                         {"seq": seq, "n_buckets": last["n_buckets"], "buckets": folders})
    commits.write_record(spark, applied, {"seq": seq})
    return True


def read_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The target's current rows (every bucket of the last commit)."""
    last = commits.newest_record(spark, f"{target_dir}/_log")
    return versions.read_folders(spark, list(last["buckets"].values())) if last else None


#: Files whose names the Spark driver holds at a time.
FILES_AT_ONCE = 10_000


def merge_new_files(spark: SparkSession, base_dir: str, target: str, n_buckets: int = versions.BUCKETS,
                    merge: Callable[[DataFrame], DataFrame] = versions.latest_versions) -> DataFrame | None:
    """Merge the files of punch records that were added or changed since the last run; the target's rows.

    Rows count whenever they were loaded. ``FILES_AT_ONCE`` files make a batch.
    ``n_buckets`` holds for a new target.
    """
    found, merged = session.materialize(list_files(spark, tables.table_path(base_dir, "punch_records"))), f"{target}/_files"
    while True:
        try:
            new = found.join(spark.read.parquet(merged), found.columns, "left_anti")
        except AnalysisException:  # the first run
            new = found
        files = session.materialize(new.limit(FILES_AT_ONCE))
        paths = [r.path for r in files.select("path").collect()]
        if not paths:
            return read_target(spark, target)
        batch = tables.as_declared(spark.read.parquet(*paths), "punch_records")
        merge_batch(spark, target, batch, fingerprint(files), n_buckets, merge)
        files.write.mode("append").parquet(merged)


def upsert_punch_records(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                         n_buckets: int = versions.BUCKETS) -> DataFrame:
    """Merge punch records into a current-records table, a newer load replacing the older."""
    rows = merge_new_files(spark, base_dir, target_dir or session.run_dir(spark, "upsert_punch_records"), n_buckets)
    return spark.createDataFrame([], tables.PUNCH_RECORDS_SCHEMA) if rows is None else rows


def punch_record_history(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                         n_buckets: int = versions.BUCKETS) -> DataFrame:
    """Merge punch records into a table of all their versions, each with the time it was valid."""
    target = target_dir or session.run_dir(spark, "punch_record_history")
    rows = merge_new_files(spark, base_dir, target, n_buckets, history.with_validity)
    if rows is None:
        rows = history.with_validity(spark.createDataFrame([], tables.PUNCH_RECORDS_SCHEMA))
    return history.changed_versions(rows)


# --- incremental monthly totals ------------------------------------------------------------

MONTHLY_KEYS = ("employee_id", "month_label")


def update_monthly_totals(spark: SparkSession, records_df: DataFrame, state_dir: str) -> dict:
    """One incremental run of per-employee monthly net-hours totals.

    Reads only rows loaded after the previous run's high-water mark (kept as
    microseconds since the epoch, so the filter reaches the Parquet scan) and
    merges them into the buckets of latest versions and totals they touch.
    Returns the commit record of the last run that found new rows.
    """
    last = versions.last_merge(spark, state_dir)
    new = records_df
    if last:
        new = new.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(last["note"])))
    mark = new.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if mark is None:
        return last or {}
    rows = new.select("source", "row_no", "employee_id", "date_raw", *records.PUNCH_TEXTS, "loaded_at")
    rows = records.with_hours(records.with_minutes(records.with_work_date(rows)), "net", hours=None)
    rows = rows.withColumn("month_label", periods.month_label("work_date")).withColumn(
        "counted", F.col("work_date").isNotNull())
    return versions.merge_totals(state_dir, rows, MONTHLY_KEYS, note=mark)


def read_monthly_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The totals of the last committed run."""
    totals = versions.read_totals(spark, state_dir, MONTHLY_KEYS)
    if totals is None:
        return spark.createDataFrame(
            [], "employee_id bigint, month_label string, total_hours double, n_rows bigint")
    return totals


def incremental_monthly_totals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring monthly net-hours totals per employee up to date with one run."""
    state = state_dir or session.run_dir(spark, "incremental_monthly_totals")
    update_monthly_totals(spark, tables.punch_records(spark, base_dir), state)
    return read_monthly_totals(spark, state)

"""Table maintenance: idempotent loads, order-free upserts, resumable incremental totals."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from compare import assert_same_rows

from jornada.operators import records, stats
from jornada.plans import maintenance

COLS = ("source string, row_no bigint, employee_id bigint, date_raw string, clock_in string, "
        "break_start string, break_end string, clock_out string, note string, loaded_at timestamp")
T0 = dt.datetime(2025, 1, 10)


def rows(spark):
    day = dt.timedelta(days=1)
    data = [
        ("f1", 1, 7, "06/01/2025", "08:00", "12:00", "13:00", "17:00", None, T0),
        ("f1", 1, 7, "06/01/2025", "08:00", "12:00", "13:00", "17:00", None, T0),          # exact copy
        ("f1", 2, 7, "07/01/2025", "08:00", "", "", "12:00", None, T0),
        ("f1", 2, 7, "07/02/2025", "08:00", "", "", "18:00", "fixed", T0 + 40 * day),      # correction, new month
        ("f1", 3, 7, "31/02/2025", "08:00", "", "", "12:00", None, T0),                    # invalid date
        ("f1", 4, None, None, "08:00", "", "", "12:00", None, T0),                         # missing date
        ("t", 9, None, "5/1/2025", "08:00", "", "", "16:30", None, T0 + 2 * day),
        ("t", 9, None, "5/1/2025", "08:00", "", "", "10:30", None, T0 + day),              # older version later
    ]
    return spark.createDataFrame(data, COLS)


def test_load_is_idempotent_and_quarantines(spark, scratch):
    df = rows(spark)
    first = maintenance.load_records(df, scratch, "fp1")
    again = maintenance.load_records(df, scratch, "fp1")
    assert first == again
    days = spark.read.parquet(first["days"])
    assert sorted((r.source, r.row_no, r.month_label) for r in days.collect()) == [
        ("f1", 1, "2025-01"), ("f1", 2, "2025-02"), ("t", 9, "2025-01")]
    assert {r.net_hours for r in days.filter("source = 't'").collect()} == {8.5}
    q = {r.row_no: r.reason for r in spark.read.parquet(first["quarantine"]).collect()}
    assert q == {3: "not a calendar date", 4: "missing date"}
    assert any(name.startswith("month_label=") for name in os.listdir(first["days"]))


def test_upsert_independent_of_batch_order_and_repeats(spark, scratch):
    df = rows(spark)
    batches = [df.filter(F.col("loaded_at") == t) for t in sorted({r.loaded_at for r in df.collect()})]
    want = sorted(records.current_rows(df).collect())
    for i, order in enumerate(itertools.permutations(range(len(batches)))):
        if i > 3:
            break
        target = os.path.join(scratch, f"t{i}")
        for k in order:
            assert maintenance.merge_batch(spark, target, batches[k], f"b{k}")
        assert not maintenance.merge_batch(spark, target, batches[order[0]], f"b{order[0]}")
        assert sorted(maintenance.read_target(spark, target).collect()) == want


def test_equal_loaded_at_keeps_target(spark, scratch):
    df = rows(spark).filter("source = 'f1' and row_no = 1").limit(1)
    maintenance.merge_batch(spark, scratch, df, "a")
    maintenance.merge_batch(spark, scratch, df.withColumn("note", F.lit("other")), "b")
    assert maintenance.read_target(spark, scratch).first().note is None


def test_incremental_runs_equal_full_recompute(spark, scratch):
    df = rows(spark)
    cutoffs = sorted({r.loaded_at for r in df.collect()})
    for c in cutoffs:
        maintenance.update_monthly_totals(spark, df.filter(F.col("loaded_at") <= c), scratch)
    # a stopped run leaves an uncommitted folder behind; the next run ignores it
    os.makedirs(os.path.join(scratch, "runs", "999999-stopped", "current"), exist_ok=True)
    maintenance.update_monthly_totals(spark, df, scratch)
    got = maintenance.read_monthly_totals(spark, scratch).collect()
    want = stats.monthly_totals(records.punch_days(df, "net"), ["employee_id"]).collect()
    assert_same_rows(got, want, "incremental")
    keyed = {(r.employee_id, r.month_label): (r.total_hours, r.n_rows) for r in got}
    assert keyed[(7, "2025-01")] == (8.0, 1) and keyed[(7, "2025-02")] == (10.0, 1)
    assert keyed[(None, "2025-01")] == (8.5, 1)


def test_upsert_job_takes_files_in_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(maintenance, "FILES_AT_ONCE", 2)
    base, target = os.path.join(scratch, "tables"), os.path.join(scratch, "target")
    df = rows(spark)
    df.repartition(5, "loaded_at", "row_no", "clock_out").write.parquet(os.path.join(base, "punch_records.parquet"))
    got = maintenance.upsert_punch_records(spark, base, target, n_buckets=4)
    assert sorted(got.collect(), key=str) == sorted(records.current_rows(df).collect(), key=str)
    assert len(os.listdir(os.path.join(target, "snapshots"))) > 1


def test_upsert_job_merges_files_that_came_since(spark, scratch):
    base, target = os.path.join(scratch, "tables"), os.path.join(scratch, "target")
    table = os.path.join(base, "punch_records.parquet")
    df = rows(spark)
    df.coalesce(1).write.parquet(table)
    first = maintenance.upsert_punch_records(spark, base, target, n_buckets=8)
    assert sorted(first.collect(), key=str) == sorted(records.current_rows(df).collect(), key=str)
    # The same load year again: a new row, a correction, and an older version that comes late.
    later = spark.createDataFrame([
        ("f1", 9, 7, "08/01/2025", "08:00", "", "", "12:00", None, T0),
        ("f1", 1, 7, "06/01/2025", "08:00", "12:00", "13:00", "18:00", "fixed", T0 + dt.timedelta(hours=1)),
        ("t", 9, None, "5/1/2025", "08:00", "", "", "09:00", None, T0)], COLS)
    later.coalesce(1).write.mode("append").parquet(table)
    want = sorted(records.current_rows(df.union(later)).collect(), key=str)
    for _ in range(2):
        got = maintenance.upsert_punch_records(spark, base, target)
        assert sorted(got.collect(), key=str) == want
    assert len(os.listdir(os.path.join(target, "snapshots"))) == 2


def test_increment_rewrites_only_the_buckets_it_touches(spark, scratch):
    many = spark.range(300).select(
        F.concat(F.lit("f"), F.col("id")).alias("source"), F.lit(1).cast("long").alias("row_no"),
        (F.col("id") % 5).alias("employee_id"), F.lit("06/01/2025").alias("date_raw"), F.lit("08:00").alias("clock_in"),
        F.lit("").alias("break_start"), F.lit("").alias("break_end"), F.lit("12:00").alias("clock_out"),
        F.lit(T0).alias("loaded_at"))
    first = maintenance.update_monthly_totals(spark, many, scratch)
    one = many.filter("source = 'f3'").withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=1))).withColumn(
        "clock_out", F.lit("13:00"))
    second = maintenance.update_monthly_totals(spark, many.union(one), scratch)
    for table in ("records", "totals"):
        assert len(second[table]) > 1 or table == "totals"
        assert sum(second[table][b] != first[table].get(b) for b in second[table]) == 1
    assert {r.employee_id: r.total_hours for r in maintenance.read_monthly_totals(spark, scratch).collect()} == {
        e: 240.0 + (e == 3) for e in range(5)}


def test_files_follow_the_data_not_the_tasks(spark, scratch):
    from jornada.sources import sinks

    df = spark.range(0, 40_000, 1, 40).withColumn("employee_id", F.col("id") % 6)
    path = sinks.write_datasets({"d": df}, scratch, ["employee_id"])["d"]
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names) == 6
    assert spark.read.parquet(path).count() == 40_000


def test_folders_do_not_grow_with_the_keys(spark, scratch):
    from jornada.sources import sinks

    df = spark.range(3000).select(F.when(F.col("id") % 1000 > 0, F.col("id") % 1000).alias("employee_id"), "id")
    path = sinks.write_datasets({"d": df}, scratch, ["employee_id"])["d"]
    assert sum(name.startswith(sinks.PARTITION) for name in os.listdir(path)) <= sinks.PARTITIONS
    for employee in (7, None):
        one = sinks.read_dataset(spark, path, df.schema, only={"employee_id": employee})
        assert sorted(r.id % 1000 for r in one.collect()) == [employee or 0] * 3
        assert len({r[0] for r in one.select(F.input_file_name()).collect()}) == 1

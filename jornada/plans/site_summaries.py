"""Median hours and head counts per site for any span of months, from small stored summaries.

Each site and month has one row with two mergeable sketches: KLL for the
distribution of hours and HyperLogLog for the employees. Spans are answered by
merging rows, without reading records. Months that a later load touches, also
those a correction moved a record out of, are summarised anew; others stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada import session
from jornada.functions import periods
from jornada.operators import records
from jornada.sources import tables

#: Rank error below 1 percent, and a standard error of employee counts of 0.8 percent.
KLL_K, HLL_BITS = 400, 14
SUMMARIES = "site_code string, n_rows long, hours binary, employees binary, month_label string"


def _months(rows: DataFrame) -> DataFrame:
    return records.with_work_date(rows).select(periods.month_label("work_date").alias("month_label")).distinct()


def renew_summaries(punches: DataFrame, employees: DataFrame, out_dir: str, since: dt.datetime | None = None) -> None:
    """Summarise the months that rows loaded after ``since`` touch; all months without it.

    A month whose last record moved away keeps a row without a site and with ``n_rows`` 0.
    """
    days = records.punch_days(punches, "app").withColumn("month_label", periods.month_label("work_date"))
    if since is None:
        touched = _months(punches)
    else:
        renewed = punches.filter(F.col("loaded_at") > F.lit(since)).select("source", "row_no").distinct()
        touched = _months(punches.join(renewed, ["source", "row_no"], "left_semi"))
    touched = touched.filter("month_label is not null")
    sited = days.join(employees.select("employee_id", "site_code"), "employee_id", "left")
    summed = sited.groupBy("site_code", "month_label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_bigint("centihours", F.lit(KLL_K)).alias("hours"),
        F.hll_sketch_agg("employee_id", F.lit(HLL_BITS)).alias("employees"))
    rows = touched.join(summed, "month_label", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    rows.select("site_code", "n_rows", "hours", "employees", "month_label").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month_label").parquet(out_dir)


def site_hours(spark: SparkSession, summaries_dir: str, span: Column) -> DataFrame:
    """Rows, median and 90th percentile of app hours, and employees per site and ``span`` of ``month_label``."""
    stored = spark.read.schema(SUMMARIES).parquet(summaries_dir).filter("n_rows > 0")
    merged = stored.groupBy("site_code", span.alias("span")).agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_bigint("hours").alias("hours"),
        F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("n_employees"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("hours", F.lit(q)) / 100
    return merged.select("site_code", "span", "n_rows", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), "n_employees")


def site_hours_from_monthly_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours and employees per site and year: summaries of the first loads, renewed by the later ones."""
    punches, employees = tables.punch_records(spark, base_dir), tables.read_table(spark, base_dir, "employees")
    out = session.run_dir(spark, "site_summaries")
    middle = punches.agg(F.timestamp_micros(F.percentile_approx(F.unix_micros("loaded_at"), 0.5))).first()[0]
    if middle is None:
        renew_summaries(punches, employees, out)
    else:
        renew_summaries(punches.filter(F.col("loaded_at") <= F.lit(middle)), employees, out)
        renew_summaries(punches, employees, out, since=middle)
    year = F.substring("month_label", 1, 4).cast("int")
    return site_hours(spark, out, year).withColumnRenamed("span", "year")

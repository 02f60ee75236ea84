"""One timesheet from records, workbooks and photographed forms: each employee's day counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.operators.records import PUNCH_TEXTS

#: Kinds of input as the file list names them, the most trusted first.
KINDS = ("registros", "planilha", "foto")
DAY_KEY = ("employee_id", "work_date")
ROW_KEY = ("kind", "source", "row_no")
ROW_COLUMNS = (*DAY_KEY, *ROW_KEY, *PUNCH_TEXTS, "centihours", "hours")

COUNTED = "work_date IS NOT NULL AND employee_id IS NOT NULL"


def one_row_per_day(rows: DataFrame) -> DataFrame:
    """For each employee and date the row that counts, and ``n_rows``, how many there were.

    The most trusted kind counts, then the most hours, then the first source and
    row. The choice is an aggregate, so a day with very many rows sends one per task.
    """
    trust = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    best = F.min_by(F.struct(*[c for c in ROW_COLUMNS if c not in DAY_KEY]),
                    F.struct(trust, -F.col("centihours"), F.col("source"), F.col("row_no")))
    return rows.filter(COUNTED).groupBy(*DAY_KEY).agg(best.alias("_row"), F.count(F.lit(1)).alias("n_rows")).select(
        *DAY_KEY, "_row.*", "n_rows")


def passed_over(rows: DataFrame, timesheet: DataFrame) -> DataFrame:
    """The rows that the timesheet does not count, each with the reason."""
    reason = (
        F.when(F.col("work_date").isNull(), "no valid date")
        .when(F.col("employee_id").isNull(), "no employee")
        .otherwise("another row counts")
    )
    return rows.join(timesheet.select(*DAY_KEY, *ROW_KEY), [*DAY_KEY, *ROW_KEY], "left_anti").withColumn("reason", reason)


def sources_without_rows(rows: DataFrame, files: DataFrame, sheets: DataFrame, texts: DataFrame) -> DataFrame:
    """Sources of which no row could count, with the reason.

    Everything known of a source says how far it came (listed, read, recognised,
    dated, owned); the furthest point gives the reason.
    """
    def reached(df: DataFrame, step, reason) -> DataFrame:
        return df.select("source", F.struct(F.lit(step).alias("step"), reason.alias("reason")).alias("reached"))

    no_rows, unread = F.lit("no rows"), F.lit("not recognised")
    known = (
        reached(files, 0, F.when(F.col("kind") == "foto", unread).otherwise(no_rows))
        .union(reached(sheets, 1, F.coalesce("read_error", no_rows)))
        .union(reached(texts.filter("text = ''"), 1, unread))
        .union(reached(texts.filter("text != ''"), 2, no_rows))
        .union(reached(rows.filter("work_date is null"), 3, F.lit("no valid date")))
        .union(reached(rows.filter("work_date is not null and employee_id is null"), 4, F.lit("no employee")))
        .union(reached(rows.filter(COUNTED), 5, F.lit(None).cast("string")))
    )
    return known.groupBy("source").agg(F.max("reached").alias("r")).filter("r.step < 5").select("source", "r.reason")

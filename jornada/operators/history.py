"""Every version of each punch record with the time it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jornada.operators.audit import CONTENT_COLUMNS
from jornada.operators.records import RECORD_KEY


def with_validity(versions: DataFrame) -> DataFrame:
    """Each record's versions in load order, with ``changed`` and ``valid_to``.

    ``changed`` is false where a version repeats the content of the one before it.
    ``valid_to`` is when the record's next changed version was loaded. Versions that
    repeat stay in the table, because one that arrives late may come between them.
    Copies of a load collapse before the shuffle; should copies differ, the greatest
    content counts, whatever the order they come in.
    """
    key = (*RECORD_KEY, "loaded_at")
    loads = versions.groupBy(*key).agg(F.max(F.struct(*CONTENT_COLUMNS)).alias("content"))
    by_record = Window.partitionBy(*RECORD_KEY).orderBy("loaded_at")
    marked = loads.withColumn("changed", ~F.col("content").eqNullSafe(F.lag("content").over(by_record)))
    return marked.withColumn("valid_to", F.expr(
        "lead(if(changed, loaded_at, null)) IGNORE NULLS OVER (PARTITION BY source, row_no ORDER BY loaded_at)")
    ).select(*key, "content.*", "changed", "valid_to")


def changed_versions(versions: DataFrame) -> DataFrame:
    """The history of records: a row per version that changed something, from ``valid_from`` to ``valid_to``."""
    return versions.filter("changed").select(
        *RECORD_KEY, *CONTENT_COLUMNS, F.col("loaded_at").alias("valid_from"), "valid_to")


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Punch records as they stood at ``moment``, in the columns that every report reads."""
    at = F.lit(moment)
    stood = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(stood).drop("valid_to").withColumnRenamed("valid_from", "loaded_at")

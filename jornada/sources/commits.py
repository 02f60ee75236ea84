"""Small JSON commit records written and read through Spark.

Incremental jobs mark finished work with a commit record written last. The
records go through Spark's own text writer and reader, so they live on any
filesystem the cluster can reach (HDFS, object stores, local disk) and are
published by Spark's output committer: a record whose job did not finish
has no visible file and reads as absent.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def write_record(spark: SparkSession, path: str, value) -> None:
    """Write one JSON record as the dataset at ``path``, in place of an unfinished one."""
    mode = "errorifexists" if read_record(spark, path) is not None else "overwrite"
    text = json.dumps(value, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(mode).text(path)


def read_record(spark: SparkSession, path: str):
    """The JSON record at ``path``, or None when it is absent or unfinished."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0].value) if rows else None


def newest_record(spark: SparkSession, folder: str):
    """The finished record with the greatest name under ``folder``, or None. Only that one is read."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    for name in sorted(names, reverse=True):
        record = read_record(spark, f"{folder}/{name}")
        if record is not None:
            return record
    return None

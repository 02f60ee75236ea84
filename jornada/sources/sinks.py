"""Writing report tables as partitioned datasets and reading them back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv")

#: Folders of a dataset written by a key, however many keys there are.
PARTITIONS = 64
PARTITION = "_partition"


def partition_of(keys: Sequence[Column], n: int = PARTITIONS) -> Column:
    """The folder of a key's rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")


def write_datasets(tables: Mapping[str, DataFrame], out_dir: str, by: Sequence[str] = (),
                   fmt: str = "parquet") -> dict[str, str]:
    """Write each table to ``out_dir/<name>``, partitioned by ``by``.

    All rows of a report key (e.g. employee) lie in one of ``PARTITIONS``
    folders, next to each other, so a reader of one employee's report prunes
    the other folders, and the number of files follows the data's size instead
    of the number of employees. A dataset folder that already exists is an
    error: nothing is ever replaced. Returns name -> path.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        rows = df
        if by:
            # Rows of a folder go together, a large one to several tasks.
            rows = df.withColumn(PARTITION, partition_of([F.col(c) for c in by])).hint(
                "rebalance", F.col(PARTITION)).sortWithinPartitions(PARTITION, *by)
        writer = rows.write.mode("errorifexists")
        if by:
            writer = writer.partitionBy(PARTITION)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.format(fmt).save(path)
        paths[name] = path
    return paths


def read_dataset(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                 only: Mapping[str, object] | None = None) -> DataFrame:
    """Read a dataset written by :func:`write_datasets`.

    With ``schema`` (the written DataFrame's), columns come back with the
    same types and in the same order. ``only`` gives the value of each column
    the dataset was written ``by``; no folder but that key's is read then.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if only:
        values = {c: F.lit(v).cast(df.schema[c].dataType) for c, v in only.items()}
        df = df.filter(F.col(PARTITION) == partition_of(list(values.values())))
        for c, value in values.items():
            df = df.filter(F.col(c).eqNullSafe(value))
    return df.select(*schema.fieldNames()) if schema is not None else df.drop(PARTITION)

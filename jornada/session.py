"""Spark session helpers and the shared folder jobs write their state to.

Jobs that write tables, checkpoints or files put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder
per run. Only when that setting is absent on a local master does a job fall
back to a new temporary folder, which becomes the context's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "jornada",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the UI off (no web server).

    ``master=None`` leaves the master to ``spark-submit`` (cluster runs).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running this job"
        )
    local = tempfile.mkdtemp(prefix="jornada-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/jornada/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python inside tasks (recognisers, workbook codecs, state
    functions) call this; it zips the installed package into the shared
    folder and adds it with ``addPyFile``. Submitting with ``--py-files``
    does the same ahead of time.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{run_dir(spark, 'package')}/{os.path.basename(root)}.zip"
    from jornada.sources.workbooks import write_file

    write_file(target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where several outputs are written from one expensive input (the
    day table behind a four-part report, recognised text behind a report):
    each output then reads the columns it needs of the stored rows, and
    a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Workbook files as Spark rows, and report tables as workbook files.

``scan_workbooks`` decodes uploaded ``.xlsx`` files inside the executors
(``mapInArrow`` over Spark's binary-file rows): each workbook's first sheet
becomes rows of header and cell text, and a file that cannot be read gives a
single row with the reason, so one bad upload never fails the job.

``write_workbooks`` packs report tables into one workbook per group (for
example per employee), built where the group's rows are after a shuffle on
the group key, and written straight to the group's folder from the executor.
The detail sheet's rows may name the part of the report they belong to, such
as a calendar year; each part is a workbook of its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jornada import session
from jornada.operators.keys import join_by
from jornada.sources import xlsx
from jornada.sources.tables import SHEET_ROWS_SCHEMA

WORKBOOK_PATH_PATTERN = r"(?i)\.xlsx$"


#: Sheet rows handed on at a time.
ROWS_AT_ONCE = 10_000


def scan_workbooks(files: DataFrame, base_path: str | None = None,
                   formats: tuple[str, str] = xlsx.STORED) -> DataFrame:
    """Decode workbook files (``path``, ``content``) into sheet rows.

    Output schema: source, row_no (1-based data row after the header),
    sheet_name, headers, cells, read_error. A header-only sheet gives no row;
    an unreadable file gives one row with ``read_error`` and NULL cells.
    ``source`` is the file path, relative to ``base_path`` when given.
    ``formats`` says how native dates and times read.
    """

    def sheet_rows(path, content):
        try:
            name, headers, rows = xlsx.read_first_sheet(content or b"", formats=formats)
        except xlsx.WorkbookError as exc:
            return [(path, None, None, None, None, str(exc))]
        return [(path, i, name, headers, cells, None) for i, cells in enumerate(rows, start=1)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = sheet_rows(path, content.as_py())
                for at in range(0, len(rows), ROWS_AT_ONCE):
                    columns = zip(*rows[at:at + ROWS_AT_ONCE])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns, _ARROW_SHEET_SCHEMA)], schema=_ARROW_SHEET_SCHEMA)

    session.ship_package(files.sparkSession)
    path = F.col("path")
    if base_path:
        prefix = base_path.rstrip("/") + "/"
        bare = F.regexp_replace(path, r"^file:(//)?", "")
        path = F.when(bare.startswith(prefix.replace("file://", "").replace("file:", "")),
                      F.substring(bare, len(prefix.replace("file://", "").replace("file:", "")) + 1, 1 << 30)
                      ).otherwise(path)
    return (files.filter(F.col("path").rlike(WORKBOOK_PATH_PATTERN))
            .select(path.alias("path"), "content").mapInArrow(decode, SHEET_ROWS_SCHEMA))


_ARROW_SHEET_SCHEMA = pa.schema([
    ("source", pa.string()), ("row_no", pa.int64()), ("sheet_name", pa.string()),
    ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string())), ("read_error", pa.string()),
])

WRITTEN_SCHEMA_FIELDS = [
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_detail_rows", T.LongType()),
]


def write_workbooks(sheets: Sequence[tuple[str, Sequence[str], DataFrame]], detail_sheet: str,
                    by: Sequence[str], out_dir: str, file_stem: str = "report") -> DataFrame:
    """Write the workbooks of each group of ``by`` and return what was written.

    ``sheets`` are ``(sheet_name, header_labels, df)`` in sheet order; each
    df holds ``by`` columns, then the sheet's columns in header order, and
    optionally a string ``_order`` column (rows are written in its order). The
    detail sheet may have a string ``_part``: each of its values makes a
    workbook, with the other sheets, which are small, copied into every one. A
    group without detail rows gets one workbook.
    Returns one row per file: ``by``, part, path, n_bytes, n_detail_rows.
    """
    by = list(by)
    special = ("_order", "_part")
    detail = next(df for name, _, df in sheets if name == detail_sheet)
    part = F.col("_part") if "_part" in detail.columns else F.lit("all")
    parts = detail.select(*by, part.alias("_part")).distinct()
    tagged = []
    for idx, (name, headers, df) in enumerate(sheets):
        value_cols = [c for c in df.columns if c not in by and c not in special]
        order = F.col("_order") if "_order" in df.columns else F.lit("")
        values = F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"})
        rows = df.select(*by, F.lit(idx).alias("_sheet"), order.cast("string").alias("_order"),
                         values.alias("_values"), *([part.alias("_part")] if name == detail_sheet else []))
        if name != detail_sheet:
            rows = join_by(rows, parts, by, "left").withColumn("_part", F.coalesce("_part", F.lit("all")))
        tagged.append(rows)
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)

    names = [name for name, _, _ in sheets]
    header_lists = [list(h) for _, h, _ in sheets]
    detail_idx = names.index(detail_sheet)
    key_fields = [f for f in union.schema.fields if f.name in by]
    out_schema = T.StructType(key_fields + WRITTEN_SCHEMA_FIELDS)
    base = out_dir.rstrip("/")

    def pack(group: pa.Table) -> pa.Table:
        key = group.slice(0, 1).select(by)
        part = group["_part"][0].as_py()
        rows = [[] for _ in names]
        for sheet, order, values in zip(*(group[c].to_pylist() for c in ("_sheet", "_order", "_values"))):
            rows[sheet].append((order is None, order or "", values))
        built = [(name, headers, [list(json.loads(values).values()) for *_, values in sorted(found, key=itemgetter(0, 1))])
                 for name, headers, found in zip(names, header_lists, rows)]
        data = xlsx.write_workbook(built)
        label = "_".join(f"{c}={'null' if v is None else quote(str(v), safe='')}"
                         for c, v in zip(by, (key[c][0].as_py() for c in by))) or "all"
        path = f"{base}/{label}/{file_stem}_{part}.xlsx"
        write_file(path, data)
        for name, value, kind in (("part", part, pa.string()), ("path", path, pa.string()),
                                  ("n_bytes", len(data), pa.int64()),
                                  ("n_detail_rows", len(rows[detail_idx]), pa.int64())):
            key = key.append_column(name, pa.array([value], kind))
        return key

    session.ship_package(union.sparkSession)
    return union.groupBy(*by, "_part").applyInArrow(pack, out_schema)


def _filesystem(path: str):
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    for hadoop_scheme in ("s3a://", "s3n://"):
        if path.startswith(hadoop_scheme):
            path = "s3://" + path[len(hadoop_scheme):]
    if "://" not in path:
        path = "file://" + path
    return pafs.FileSystem.from_uri(path)


def write_file(path: str, data: bytes) -> None:
    """Write bytes to a local, HDFS or object-store path from inside a task."""
    fs, fs_path = _filesystem(path)
    fs.create_dir(fs_path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(fs_path) as f:
        f.write(data)


def read_file(path: str) -> bytes:
    fs, fs_path = _filesystem(path)
    with fs.open_input_stream(fs_path) as f:
        return f.read()

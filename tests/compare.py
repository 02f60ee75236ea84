"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "punch_records", "ocr_replies", "form_images", "form_transcripts", "sheet_rows",
    "file_manifest", "employees", "sites", "scanned_days", "typed_headers",
)


def data_dir(name: str) -> str:
    """A folder of test tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


_DEC2 = __import__("re").compile(r"-?[0-9]+\.[0-9]{2}")


def _sort_key(row):
    exact = tuple((x is None, "" if isinstance(x, float) else repr(x)) for x in row)
    approx = tuple(round(x, 3) if isinstance(x, float) else 0 for x in row)
    return exact + approx


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, str) and isinstance(b, str) and a != b:
        # two-decimal text: a half-cent tie may round either way
        if _DEC2.fullmatch(a) and _DEC2.fullmatch(b):
            return abs(float(a) - float(b)) <= 0.0100001
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    """Same multiset of rows; doubles compare with a relative tolerance of 1e-9."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if len(a) == len(b) and not bad:
        return
    raise AssertionError(
        f"{label}: {len(a)} Spark rows vs {len(b)} SQL rows; first differences: {bad[:5]}"
    )

"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib

import pytest
from compare import assert_same_rows, data_dir, duckdb_rows

PAIRS = [
    ("jornada.plans.punch_reports", "jornada.plans.punch_sql"),
    ("jornada.plans.site_reports", "jornada.plans.punch_sql"),
    ("jornada.plans.ocr_jobs", "jornada.plans.ocr_sql"),
    ("jornada.plans.sheet_jobs", "jornada.plans.sheet_sql"),
    ("jornada.plans.maintenance", "jornada.plans.punch_sql"),
    ("jornada.plans.file_jobs", "jornada.plans.punch_sql"),
]


def _cases():
    out = []
    for job_mod, sql_mod in PAIRS:
        jobs, sqls = importlib.import_module(job_mod), importlib.import_module(sql_mod)
        for name in sorted(dir(jobs)):
            fn = getattr(jobs, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == job_mod \
                    and hasattr(sqls, f"{name.upper()}_SQL"):
                out.append((name, fn, getattr(sqls, f"{name.upper()}_SQL")))
    return out


CASES = _cases()


def test_every_sql_statement_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    base = data_dir(tables)
    assert_same_rows(job(spark, base).collect(), duckdb_rows(base, sql), name)

"""Command line: list the jobs, or run one over a folder of tables.

    python -m jornada list
    python -m jornada run weekly_totals /data/tables --show 20
    python -m jornada run monthly_totals /data/tables --out /data/out/monthly --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    from jornada.plans import (file_jobs, folder_jobs, maintenance, ocr_jobs, punch_reports, sheet_jobs, site_reports,
                               site_summaries)

    found = {}
    for module in (punch_reports, site_reports, site_summaries, ocr_jobs, sheet_jobs, file_jobs, folder_jobs, maintenance):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="jornada")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None, help="Spark master when not submitted to a cluster")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m jornada list'", file=sys.stderr)
        return 2
    from jornada.session import build_session

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    df = registry[args.job](spark, args.base_dir)
    if args.out:
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

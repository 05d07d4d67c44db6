"""Command line: run a named job or report, or a folder of merge specs.

    python -m cdcmart list
    python -m cdcmart run ad_mart_daily_load --source /data/ads [--show 20] [--output /out/mart]
    python -m cdcmart specs --folder cdcmart/specs --source /data/ads \\
        --interval-start "2022-09-02 15:00" --output /warehouse/run-0902
    python -m cdcmart day --folder cdcmart/specs --source /data/ads \\
        --interval-start "2022-09-02 15:00" --output /warehouse/day-0902 [--as-of "2022-09-03 16:00"]
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from cdcmart.plans import queries
from cdcmart.session import build_session


def _registry() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cdcmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs and reports")
    run = sub.add_parser("run", help="run one named job or report")
    run.add_argument("name")
    run.add_argument("--source", required=True, help="folder holding {table}.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--output", help="also write the result as Parquet here")
    specs = sub.add_parser("specs", help="run every merge spec of a folder for one interval")
    specs.add_argument("--folder", required=True)
    specs.add_argument("--source", required=True)
    specs.add_argument("--interval-start", required=True, help="e.g. '2022-09-02 15:00'")
    specs.add_argument("--output", required=True, help="folder for the new tables and audit rows")
    day = sub.add_parser("day", help="merge every spec's dimension, then load the mart, for one interval")
    day.add_argument("--folder", required=True, help="folder of merge specs")
    day.add_argument("--source", required=True)
    day.add_argument("--interval-start", required=True)
    day.add_argument("--output", required=True)
    day.add_argument("--as-of", help="refuse to run unless the interval has closed by this time")
    for p in (specs, day):
        p.add_argument("--resume", action="store_true", help="continue a stopped run of this interval in its output folder")
    for p in (run, specs, day):
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_registry().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session(master=args.master)
    if args.command == "run":
        registry = _registry()
        if args.name not in registry:
            parser.error(f"unknown job {args.name!r}; see 'python -m cdcmart list'")
        df = registry[args.name](spark, args.source)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        if args.show:
            df.show(args.show, truncate=False)
        return 0

    from cdcmart.plans.spec import run_spec_folder
    from cdcmart.sources.tables import TableSource

    if args.command == "day":
        from cdcmart.plans.daily import run_day

        report = run_day(spark, TableSource(spark, args.source), args.folder, args.interval_start, args.output,
                         as_of=args.as_of, resume=args.resume)
        for name, r in report.merges.items():
            print(f"{name}: staging_count={r.staging_count} query_count={r.query_count}")
        for r in report.mart:
            print(f"mart {r.started_at}: mart_count={r.mart_count} query_count={r.query_count}")
        return 0

    start = datetime.fromisoformat(args.interval_start)
    run_spec_folder(spark, args.folder, TableSource(spark, args.source), start, args.output, args.resume).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

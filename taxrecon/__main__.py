"""Run one job from the command line and write its result.

    python -m taxrecon list
    python -m taxrecon run icms_subsidy_by_year /data/tables /data/out/by_year --format csv
    python -m taxrecon reports /data/tables /data/out/reports

The result goes to the output folder as Parquet (default) or CSV with a header.
Spark settings come from the usual places (spark-submit, spark-defaults.conf);
``--master`` only matters for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from taxrecon.plans import claims, company_reports, dimensions, exclusions, inputs, quality, subsidy, uploads

MODULES = [subsidy, exclusions, inputs, quality, dimensions, company_reports, claims, uploads]


def jobs() -> dict:
    """Every public job of the plans: functions taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _session(master: str | None, name: str):
    from pyspark.sql import SparkSession
    from taxrecon.session import build_session
    if master:
        return build_session(master)
    return SparkSession.builder.appName(f"taxrecon-{name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m taxrecon")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None)
    reports = sub.add_parser("reports", help="write every recovery report of one upload")
    reports.add_argument("tables_dir")
    reports.add_argument("out_root")
    reports.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34} {summary}")
        return 0
    if args.command == "reports":
        from taxrecon.plans.reports import run_reports
        written = run_reports(_session(args.master, "reports"), args.tables_dir, args.out_root)
        for name, where in written.items():
            print(name, where)
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = _session(args.master, args.job)
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())

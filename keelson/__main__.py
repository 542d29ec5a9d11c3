"""Run one keelson job from the command line.

    python -m keelson payroll_summary /data/tables --out /data/reports/payroll_summary
    python -m keelson --list

Batch jobs take the folder of ``<table>.parquet`` files; the result is shown,
or written as Parquet with ``--out``.  Session settings (master, work folder,
shuffle partitions) come from the usual ``spark-submit`` / ``--conf`` options.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from keelson.plans import (
    absences,
    approx,
    changes,
    hierarchy,
    limits,
    loads,
    month_close,
    payruns,
    reports,
    risk,
    sites,
    spatial,
    totals,
)

MODULES = [reports, loads, changes, sites, totals, limits, hierarchy, spatial, approx, risk, month_close, payruns, absences]


def batch_jobs() -> dict:
    """Public job functions taking ``(spark, base)`` first, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keelson", description="Run a keelson job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()

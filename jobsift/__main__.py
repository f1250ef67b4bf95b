"""Run one batch job over a folder of intake tables.

    python -m jobsift --list
    python -m jobsift salary_range_by_classcode /data/intake-tables --out /published/pay
    spark-submit --py-files jobsift.zip jobsift/__main__.py salary_range_by_classcode /data/intake-tables

Without ``--out`` the first rows are shown. The session comes from ``getOrCreate()``, so
cluster settings (master, memory, ``spark.checkpoint.dir``) are whatever the launcher gives.
"""

from __future__ import annotations

import argparse
import inspect

from jobsift.plans import jobs


def available_jobs() -> dict:
    """Public ``(spark, tables_dir)`` jobs of :mod:`jobsift.plans.jobs`, by name."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and name not in ("bulletins", "current"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="jobsift", description="Run a jobsift batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet intake tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job!r}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"jobsift-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

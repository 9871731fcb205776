"""Run one job from the command line, for example under spark-submit:

    spark-submit staylens/cli.py price_by_type_country /data/listings_tables --output /out/prices
    python -m staylens.cli --list

Without ``--output`` the first rows are shown. The session is whatever
spark-submit (or the local default) provides; jobs that write tables need
``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def available_jobs() -> dict:
    """Jobs of ``staylens.jobs`` and the per-operation queries, by name."""
    from staylens import jobs
    from staylens.plans import operations

    found = {}
    for module in (operations, jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staylens", description="Run a staylens job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding listings.parquet, listing_scrapes.parquet, ...")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}{'  ' + doc[0] if doc else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job and a tables folder, or --list")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"staylens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m loko JOB TABLES_DIR [--out PATH] [--show N]
    spark-submit --py-files loko.zip -m loko ...   (on a cluster)

``--out`` writes the result as Parquet to a folder that must not exist yet;
otherwise the first ``--show`` rows are printed. ``python -m loko --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loko.plans import export_jobs, jobs
from loko.session import configure, local_session


def available_jobs() -> dict:
    """Every ``(spark, tables_dir)`` job of ``loko.plans.jobs`` and ``loko.plans.export_jobs``."""
    found = {}
    for module in (jobs, export_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loko", description="Run one loko job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. build_sensor_data")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")

    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None else local_session()
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m dockpulse JOB TABLES_DIR [OUTPUT]

JOB is a function of ``dockpulse.plans.jobs`` (for example
``station_performance``).  With OUTPUT, the result is written there as
Parquet (overwriting it); without, its first rows are printed.  The exit code
is 1 if a job that runs the data checks reports a failing one, so a scheduler
sees the failure after the report was written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dockpulse.plans import jobs


#: Rows of a job's result that mean that a data check has failed.
FAILURES = {
    "check_suite": "failures > 0",
    "daily_refresh": "failed_checks > 0",
    "full_run": "layer = 'failed_checks' and row_count > 0",
    "rerun_after_stop": "layer = 'failed_checks' and row_count > 0",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dockpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. station_performance")
    parser.add_argument("tables_dir", help="folder holding the source tables")
    parser.add_argument("output", nargs="?", help="Parquet path for the result")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without OUTPUT")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"dockpulse-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        result = spark.read.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return int(args.job in FAILURES and not result.where(FAILURES[args.job]).isEmpty())


if __name__ == "__main__":
    sys.exit(main())

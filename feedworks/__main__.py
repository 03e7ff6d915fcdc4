"""Run one job from the command line and write its rows to a table at a path, or run the file feeds.

    python -m feedworks JOB BASE_DIR OUTPUT [--format parquet]
    python -m feedworks feeds INPUT OUTPUT [--only fires|meetings|population] [--csv-files 1]
    python -m feedworks --list

``BASE_DIR`` holds the input tables as ``<name>.parquet``, ``INPUT`` the raw files
(see ``feedworks.plans.file_feeds``).  The session comes
from the usual ``spark-submit``/``SparkSession`` configuration; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedworks.jobs import fires, meetings, population, scores
from feedworks.plans import file_feeds

_HELPERS = {
    "raw_meetings", "feed_table", "latest_table", "raw_population", "viirs_table",
    "modis_table", "current_scores", "incoming_scores",
}


def available_jobs() -> dict:
    """Every job function of ``feedworks.jobs``, by name."""
    found = {}
    for module in (fires, meetings, population, scores):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and report the rows written; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m feedworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--only", choices=file_feeds.FEEDS, help="run this feed alone")
    parser.add_argument("--csv-files", type=int, default=1, help="number of CSV files of high-confidence fires")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.base_dir and args.output) or args.job not in [*jobs, "feeds"]:
        parser.print_usage()
        return 2
    from pyspark.sql import SparkSession

    from feedworks import sinks

    spark = SparkSession.builder.appName(f"feedworks-{args.job}").getOrCreate()
    if args.job == "feeds":
        file_feeds.run_feeds(spark, args.base_dir, args.output, args.only, args.csv_files)
        return 0
    rows = sinks.overwrite_table(jobs[args.job](spark, args.base_dir), args.output, args.format)
    print(f"{args.job}: {rows} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

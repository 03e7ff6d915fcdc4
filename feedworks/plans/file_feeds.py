"""The three file feeds and the meeting reports in one run, from raw files to finished tables.

The input folder holds ``viirs`` and ``modis`` (ZIP archives of CSV files),
``meetings`` (JSON Lines) and ``population.csv``.  Every feed replaces its own
folders below the output folder, so a run can be repeated.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from feedworks import sinks
from feedworks.plans import fires, meetings, population

log = logging.getLogger(__name__)


def run_fires(spark: SparkSession, source: str, output: str, csv_files: int = 1) -> None:
    """Both instruments' archives to ``fires_parquet`` and ``high_confidence_fires_csv``."""
    fires.export_from_archives(spark, f"{source}/viirs", f"{source}/modis", output, csv_files)


def run_meetings(spark: SparkSession, source: str, output: str, csv_files: int = 1) -> None:
    """The meeting export to ``meetings``, and the two reports from that table."""
    feed = meetings.meeting_feed_from_json(spark, f"{source}/meetings", f"{output}/meetings", time_zone="UTC")
    sinks.overwrite_table(meetings.meetings_per_department(feed), f"{output}/meetings_per_department")
    sinks.overwrite_table(meetings.meetings_per_author_type(feed), f"{output}/meetings_per_author_type")


def run_population(spark: SparkSession, source: str, output: str, csv_files: int = 1) -> None:
    """The department table to ``population``."""
    population.population_feed_from_csv(spark, f"{source}/population.csv", f"{output}/population")


FEEDS = {"fires": run_fires, "meetings": run_meetings, "population": run_population}


def run_feeds(spark: SparkSession, source: str, output: str, only: str | None = None, csv_files: int = 1) -> None:
    """Run all feeds, or ``only`` one; the high-confidence fires go to ``csv_files`` files.

    Ends with the first feed that fails, and names it in the error.
    """
    for name in [only] if only else FEEDS:
        log.info("feed %s: %s to %s", name, source, output)
        try:
            FEEDS[name](spark, source.rstrip("/"), output.rstrip("/"), csv_files)
        except Exception as error:
            raise RuntimeError(f"the feed {name} failed: {error}") from error

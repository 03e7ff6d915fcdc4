"""Keyed score table jobs over ``scores_current`` (the target) and ``scores_incoming``.

The database-backed jobs (keyed append through JDBC, parallel JDBC scans)
live in :mod:`feedworks.plans.scores`; they need a database URL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import sinks
from feedworks.plans import scores as plan
from feedworks.session import materialize, scratch_root, table_path


def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed score table as it stands."""
    return spark.read.parquet(table_path(base_dir, "scores_current"))


def incoming_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows waiting to be appended, with their ``batch``."""
    return spark.read.parquet(table_path(base_dir, "scores_incoming"))


def catalog_score_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite a managed catalog table twice; ``SELECT *`` shows only the second batch."""
    database = "feedworks_scores"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sinks.quote_identifier(database)} "
        f"LOCATION '{scratch_root(spark)}/catalog/{database}.db'"
    )
    name = f"{database}.scores_{uuid.uuid4().hex[:12]}"
    sinks.overwrite_catalog_table(plan.score_columns(current_scores(spark, base_dir)), name)
    sinks.overwrite_catalog_table(plan.score_columns(incoming_scores(spark, base_dir)), name)
    return sinks.select_all_sql(spark, name)


def scores_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming keys that would break the target's primary key."""
    return plan.conflicts(current_scores(spark, base_dir), incoming_scores(spark, base_dir))


def scores_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target with incoming rows merged in, last batch winning, written as the table's next version.

    Merging the same incoming rows into the result again gives the same rows.
    """
    merged = plan.upserted(current_scores(spark, base_dir), incoming_scores(spark, base_dir))
    return materialize(merged, "scores-keyed")


# Raw input tables whose sizes the row-count report lists.
RAW_TABLES = [
    "viirs_detections",
    "modis_detections",
    "meetings",
    "population_dept",
    "scores_current",
    "scores_incoming",
]


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each raw input table, all-NULL and repeated rows included."""
    parts = [
        spark.read.parquet(table_path(base_dir, t)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "rows")
        for t in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each job returns, stated over the raw tables.

CATALOG_SCORE_OVERWRITE_SQL = "SELECT fname, lname, id, score FROM scores_incoming"

SCORES_KEY_CONFLICTS_SQL = """
SELECT i.id, c.id IS NOT NULL AS in_target, i.n AS incoming_rows, i.batches
FROM (SELECT id, count(*) AS n, list_sort(list(DISTINCT batch)) AS batches
      FROM scores_incoming GROUP BY id) i
LEFT JOIN (SELECT DISTINCT id FROM scores_current) c ON i.id = c.id
WHERE c.id IS NOT NULL OR i.n > 1"""

SCORES_UPSERT_SQL = """
WITH w AS (
  SELECT fname, lname, id, score FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY batch DESC, score DESC, fname DESC, lname DESC) AS rn
    FROM scores_incoming) WHERE rn = 1)
SELECT fname, lname, id, score FROM scores_current WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT fname, lname, id, score FROM w"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES
)

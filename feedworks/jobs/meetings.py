"""Meeting jobs: each reads the raw ``meetings`` table from ``base_dir`` and returns a DataFrame.

Jobs that hand data on through a table write it under a fresh folder of the
session's shared scratch area (``spark.checkpoint.dir``) and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import sinks
from feedworks.jobs._sql import (
    FEED_CTE,
    LATEST_CTE,
    MEETING_COLUMNS,
    POPULATION_CTE,
)
from feedworks.jobs._sql import clean_zip as _clean_zip_sql
from feedworks.jobs._sql import lenient_int as _lenient_int_sql
from feedworks.functions.parsing import clean_zip, lenient_int, zip_department
from feedworks.plans import meetings as plan
from feedworks.plans import population as population_plan
from feedworks.session import materialize, new_work_dir, table_path

def raw_meetings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw meetings table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "meetings"))


def feed_table(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the cleaned feed to a fresh table and return the table read back."""
    path = new_work_dir(spark, "meeting-feed")
    plan.write_meeting_feed(raw_meetings(spark, base_dir), path, fmt)
    return sinks.read_table(spark, path, fmt)


def lenient_int_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw postal code text with its lenient integer parse."""
    codes = raw_meetings(spark, base_dir).select(F.col("authorZipCode").alias("raw"))
    distinct = codes.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", lenient_int("raw").alias("value"))


def zip_to_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw postal code text with its valid postal code and department."""
    codes = raw_meetings(spark, base_dir).select(F.col("authorZipCode").alias("raw"))
    distinct = codes.where(F.col("raw").isNotNull()).distinct()
    cleaned = distinct.select("raw", clean_zip("raw").alias("zip_code"))
    return cleaned.withColumn("dept", zip_department("zip_code"))


def meeting_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned meeting feed, written to a table at a path and read back."""
    return feed_table(spark, base_dir)


def meetings_table_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned feed to a table twice; a new session reads the latest state once."""
    path = new_work_dir(spark, "meeting-table")
    raw = raw_meetings(spark, base_dir)
    for _ in range(2):
        plan.write_meeting_feed(raw, path)
    return sinks.read_table(spark.newSession(), path)


def meetings_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 departments with the most meetings, from the feed table."""
    return plan.meetings_per_department(feed_table(spark, base_dir))


def meetings_per_author_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meetings per organiser type as written, the first 25 types by name."""
    return plan.meetings_per_author_type(feed_table(spark, base_dir))


def meetings_per_author_type_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meetings per organiser type, spelling variants folded together."""
    return plan.meetings_per_author_type_normalized(plan.clean_meetings(raw_meetings(spark, base_dir)))


def latest_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meeting at its latest version: first announcements, then changed ones merged in."""
    feed = plan.clean_meetings(raw_meetings(spark, base_dir))
    changed = F.coalesce(F.col("updatedAt") > F.col("createdAt"), F.lit(False))
    table = materialize(plan.merge_versions(None, feed.where(~changed)), "meeting-latest")
    return materialize(plan.merge_versions(table, feed.where(changed)), "meeting-latest")


def _latest_columns(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Some columns of each meeting's latest version; no others are read or moved."""
    version = ["id", "createdAt", "updatedAt"]
    feed = plan.clean_meetings(raw_meetings(spark, base_dir)).select(*dict.fromkeys([*version, *columns]))
    return plan.latest_versions(feed)


def meetings_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per meeting id at its latest version."""
    return latest_table(spark, base_dir)


def meetings_enabled_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of meetings still enabled per department, from latest versions."""
    return plan.enabled_by_department(_latest_columns(spark, base_dir, "authorDept", "enabled"))


def meetings_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned duration statistics per organiser type, from latest versions."""
    return plan.duration_stats(_latest_columns(spark, base_dir, "authorType", "startAt", "endAt"))


def meetings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows breaking a validation rule, with reasons; passing rows go to the clean table."""
    root = new_work_dir(spark, "meeting-quarantine")
    plan.split_quarantine(raw_meetings(spark, base_dir), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def meetings_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meeting: versions delivered, first and last version time, and what changed."""
    return plan.version_history(plan.clean_meetings(raw_meetings(spark, base_dir)))


def meeting_cleaning_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many postal codes cleaning turns into NULL, by cause."""
    return plan.zip_loss_counts(raw_meetings(spark, base_dir))


def meetings_per_department_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct meetings per department and start week."""
    return plan.meetings_per_department_week(plan.clean_meetings(raw_meetings(spark, base_dir)))


def meetings_top_organizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 organiser accounts with the most distinct meetings."""
    return plan.top_organizers(raw_meetings(spark, base_dir))


def meetings_approx_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct organisers per department."""
    return plan.approx_distinct_authors(plan.clean_meetings(raw_meetings(spark, base_dir)))


def meetings_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any 20 rows of the cleaned feed."""
    return plan.clean_meetings(raw_meetings(spark, base_dir)).limit(20)


def _population_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(base_dir, "population_dept"))
    return population_plan.clean_population(raw)


def meetings_department_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned meeting with its department's name and region (left join).

    The department table has about a hundred rows, so Spark broadcasts it by
    its size and the meetings are never shuffled.
    """
    feed = plan.clean_meetings(raw_meetings(spark, base_dir)).select("id", "authorDept")
    depts = _population_feed(spark, base_dir).select(
        F.col("dept_code").alias("_code"), "dept_name", "region_code", "region_name"
    )
    joined = feed.join(depts, feed["authorDept"] == depts["_code"], "left")
    return joined.select("id", "authorDept", "dept_name", "region_code", "region_name")


def meetings_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct meetings per region, through the department table; unmatched meetings in NULL.

    Departments map to regions once each (Corsica's two rows share code 20
    and one region), so no meeting is counted twice.
    """
    regions = (
        _population_feed(spark, base_dir)
        .select(F.col("dept_code").alias("authorDept"), "region_code", "region_name")
        .dropDuplicates(["authorDept"])
    )
    feed = plan.clean_meetings(raw_meetings(spark, base_dir)).where(F.col("id").isNotNull())
    joined = feed.select("id", "authorDept").join(regions, "authorDept", "left")
    return (
        joined.select("region_code", "region_name", "id")
        .distinct()
        .groupBy("region_code", "region_name")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def meetings_per_100k_inhabitants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct meetings per 100,000 inhabitants for each (folded) department."""
    population = population_plan.population_by_folded_department(_population_feed(spark, base_dir))
    feed = plan.clean_meetings(raw_meetings(spark, base_dir))
    meetings = (
        feed.where(F.col("id").isNotNull() & F.col("authorDept").isNotNull())
        .select(F.col("authorDept").alias("dept"), "id")
        .dropDuplicates(["dept", "id"])
        .groupBy("dept")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )
    # One row per department on the right: the count side is tiny after the aggregate.
    joined = population.join(meetings, "dept", "left")
    m = F.coalesce(F.col("meetings"), F.lit(0)).cast("long")
    return joined.select(
        "dept",
        m.alias("meetings"),
        F.col("population").cast("long").alias("population"),
        F.try_divide(m * F.lit(100000.0), F.col("population")).alias("per_100k"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each job returns, stated over the raw tables.


LENIENT_INT_PARSE_SQL = f"""
SELECT raw, {_lenient_int_sql('raw')} AS value
FROM (SELECT DISTINCT authorZipCode AS raw FROM meetings WHERE authorZipCode IS NOT NULL)"""

ZIP_TO_DEPARTMENT_SQL = f"""
SELECT raw, {_clean_zip_sql('raw')} AS zip_code, CAST({_clean_zip_sql('raw')} // 1000 AS INTEGER) AS dept
FROM (SELECT DISTINCT authorZipCode AS raw FROM meetings WHERE authorZipCode IS NOT NULL)"""

MEETING_FEED_SQL = f"WITH {FEED_CTE} SELECT * FROM feed"

MEETINGS_PER_DEPARTMENT_SQL = f"""WITH {FEED_CTE}
SELECT authorDept, count(*) AS count FROM feed GROUP BY authorDept
ORDER BY count DESC, authorDept ASC NULLS LAST LIMIT 25"""

MEETINGS_PER_AUTHOR_TYPE_SQL = f"""WITH {FEED_CTE}
SELECT authorType, count(*) AS count FROM feed GROUP BY authorType
ORDER BY authorType ASC NULLS LAST LIMIT 25"""

MEETINGS_PER_AUTHOR_TYPE_NORMALIZED_SQL = f"""WITH {FEED_CTE}
SELECT lower(trim(authorType)) AS authorType, count(*) AS count FROM feed GROUP BY 1"""

MEETINGS_LATEST_VERSION_SQL = f"WITH {FEED_CTE}, {LATEST_CTE} SELECT * FROM latest"

MEETINGS_ENABLED_BY_DEPARTMENT_SQL = f"""WITH {FEED_CTE}, {LATEST_CTE}
SELECT authorDept, count(*) AS meetings,
       count(*) FILTER (WHERE enabled) AS enabled,
       count(*) FILTER (WHERE NOT enabled) AS disabled,
       count(*) FILTER (WHERE enabled IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE enabled) AS DOUBLE) / count(*) AS enabled_share
FROM latest GROUP BY authorDept"""

MEETINGS_DURATION_STATS_SQL = f"""WITH {FEED_CTE}, {LATEST_CTE}, d AS (
  SELECT authorType,
         CASE WHEN endAt >= startAt THEN (epoch_us(endAt) - epoch_us(startAt)) / 60000000.0 END AS m
  FROM latest)
SELECT authorType, count(*) AS meetings, count(m) AS timed, avg(m) AS mean_minutes,
       CAST(trunc(max(m)) AS BIGINT) AS max_minutes
FROM d GROUP BY authorType"""

MEETINGS_QUARANTINE_SQL = f"""
SELECT {MEETING_COLUMNS}, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN id IS NULL THEN 'missing_id' END,
      CASE WHEN authorId IS NULL THEN 'missing_author' END,
      CASE WHEN createdAt IS NULL THEN 'missing_created' END,
      CASE WHEN startAt IS NULL THEN 'missing_start' END,
      CASE WHEN endAt < startAt THEN 'end_before_start' END,
      CASE WHEN authorZipCode IS NOT NULL AND {_clean_zip_sql('authorZipCode')} IS NULL
           THEN 'bad_zip' END], lambda x: x IS NOT NULL) AS reasons
  FROM meetings) WHERE len(reasons) > 0"""

MEETING_CLEANING_LOSS_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE authorZipCode IS NULL) AS zip_missing,
       count(*) FILTER (WHERE authorZipCode IS NOT NULL AND {_lenient_int_sql('authorZipCode')} IS NULL)
         AS zip_unparsable,
       count(*) FILTER (WHERE {_lenient_int_sql('authorZipCode')} NOT BETWEEN 1000 AND 99998)
         AS zip_out_of_range,
       count(*) FILTER (WHERE {_clean_zip_sql('authorZipCode')} IS NULL) AS dept_null
FROM meetings"""

MEETINGS_PER_DEPARTMENT_WEEK_SQL = f"""WITH {FEED_CTE}
SELECT authorDept,
       CAST(date_trunc('week', CAST(startAt AS DATE)) AS DATE) AS week_start,
       count(DISTINCT id) AS meetings
FROM feed WHERE id IS NOT NULL GROUP BY 1, 2"""

MEETINGS_TOP_ORGANIZERS_SQL = """
SELECT authorId, count(DISTINCT id) AS meetings FROM meetings
WHERE id IS NOT NULL AND authorId IS NOT NULL GROUP BY authorId
ORDER BY meetings DESC, authorId ASC LIMIT 25"""

MEETINGS_DEPARTMENT_ENRICH_SQL = f"""WITH {FEED_CTE}, {POPULATION_CTE}
SELECT feed.id, feed.authorDept, pop.dept_name, pop.region_code, pop.region_name
FROM feed LEFT JOIN pop ON feed.authorDept = pop.dept_code"""

MEETINGS_PER_100K_INHABITANTS_SQL = f"""WITH {FEED_CTE}, {POPULATION_CTE},
d AS (SELECT CASE WHEN dept_code >= 100 THEN dept_code // 10 ELSE dept_code END AS dept,
             CAST(sum(pop_total) AS BIGINT) AS population FROM pop GROUP BY 1),
m AS (SELECT authorDept AS dept, count(DISTINCT id) AS meetings FROM feed
      WHERE id IS NOT NULL AND authorDept IS NOT NULL GROUP BY 1)
SELECT d.dept, coalesce(m.meetings, 0) AS meetings, d.population,
       coalesce(m.meetings, 0) * 100000.0::DOUBLE / d.population AS per_100k
FROM d LEFT JOIN m ON d.dept = m.dept"""

MEETINGS_PER_REGION_SQL = f"""WITH {FEED_CTE}, {POPULATION_CTE},
r AS (SELECT DISTINCT ON (dept_code) dept_code, region_code, region_name FROM pop ORDER BY dept_code)
SELECT r.region_code, r.region_name, count(DISTINCT feed.id) AS meetings
FROM feed LEFT JOIN r ON feed.authorDept = r.dept_code
WHERE feed.id IS NOT NULL GROUP BY ALL"""

MEETINGS_VERSION_HISTORY_SQL = f"""WITH {FEED_CTE}
SELECT id, count(DISTINCT coalesce(updatedAt, createdAt)) AS versions,
       min(coalesce(updatedAt, createdAt)) AS first_version,
       max(coalesce(updatedAt, createdAt)) AS last_version,
       count(DISTINCT title) > 1 AS title_changed,
       count(DISTINCT enabled) > 1 AS enabled_changed
FROM feed WHERE id IS NOT NULL GROUP BY id"""


MEETING_WORDS_PER_DEPARTMENT_SQL = f"""
WITH {FEED_CTE}, used AS (
  SELECT DISTINCT id, authorDept, lower(unnest(regexp_extract_all(concat_ws(' ', title, body), '\\p{{L}}+'))) AS word
  FROM feed WHERE id IS NOT NULL),
sizes AS (SELECT authorDept, count(DISTINCT id) AS size FROM feed WHERE id IS NOT NULL GROUP BY ALL),
every AS (SELECT word, count(DISTINCT id) AS n FROM used GROUP BY word),
total AS (SELECT count(DISTINCT id) AS n FROM feed)
SELECT u.authorDept, word, count(*) AS meetings, count(*) / any_value(size) / (any_value(every.n) / any_value(total.n)) AS lift
FROM used u JOIN sizes s ON u.authorDept IS NOT DISTINCT FROM s.authorDept JOIN every USING (word), total
GROUP BY u.authorDept, word"""


def meeting_words_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each department's meetings and how much more common they are there than overall."""
    return plan.department_words(plan.clean_meetings(raw_meetings(spark, base_dir)))

"""The public-meeting feed and its reports.

The feed arrives as JSON Lines exported from a consultation site.  Cleaning
turns the free-typed postal code into an int and derives the department from
it; every row is kept, including repeats, later versions and malformed lines
(which read as all-NULL rows).  Reports then count meetings by department,
organiser type, week and organiser, or keep each meeting's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedworks import sinks
from feedworks.functions.parsing import clean_zip, lenient_int, zip_department
from feedworks.operators.keyed import latest_per_key
from feedworks.operators.summaries import count_by, flag_reasons, top_k, with_reasons
from feedworks.sources.files import read_json_lines

# The export's declared fields.  createdAt, startAt, id and authorId are
# declared required, but the JSON reader cannot enforce it.
MEETING_SCHEMA = StructType(
    [
        StructField("id", StringType(), False),
        StructField("authorId", StringType(), False),
        StructField("authorType", StringType()),
        StructField("authorZipCode", StringType()),
        StructField("body", StringType()),
        StructField("createdAt", TimestampType(), False),
        StructField("enabled", BooleanType()),
        StructField("endAt", TimestampType()),
        StructField("fullAddress", StringType()),
        StructField("lat", DoubleType()),
        StructField("link", StringType()),
        StructField("lng", DoubleType()),
        StructField("startAt", TimestampType(), False),
        StructField("title", StringType()),
        StructField("updatedAt", TimestampType()),
        StructField("url", StringType()),
    ]
)

# Timestamps in the export are written to the second.
MEETING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def clean_meetings(raw: DataFrame) -> DataFrame:
    """The cleaned feed: ``authorZipCode`` as a valid int in place, ``authorDept`` appended.

    No row is dropped.  An unparsable or out-of-range code becomes NULL and so
    does its department.
    """
    cols = [
        clean_zip("authorZipCode").alias("authorZipCode") if c == "authorZipCode" else F.col(c)
        for c in raw.columns
    ]
    cleaned = raw.select(*cols)
    return cleaned.withColumn("authorDept", zip_department("authorZipCode"))


def write_meeting_feed(raw: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Clean the feed and replace the table at ``path``; returns the rows written."""
    return sinks.overwrite_table(clean_meetings(raw), path, fmt)


def meeting_feed_from_json(
    spark: SparkSession, source: str, table: str, fmt: str = "parquet", time_zone: str | None = None
) -> DataFrame:
    """The whole feed: the JSON Lines export cleaned into the table at ``table``, replaced and read back."""
    write_meeting_feed(read_meeting_export(spark, source, time_zone=time_zone), table, fmt)
    return sinks.read_table(spark, table, fmt)


def meetings_per_department(feed: DataFrame, limit: int | None = 25) -> DataFrame:
    """Meetings per department, largest first, ties by department with NULL last."""
    counts = count_by(feed, "authorDept")
    return top_k(counts, [F.col("count").desc(), F.col("authorDept").asc_nulls_last()], limit)


def meetings_per_author_type(feed: DataFrame, limit: int | None = 25) -> DataFrame:
    """Meetings per organiser type as written, in name order with NULL last."""
    counts = count_by(feed, "authorType")
    return top_k(counts, [F.col("authorType").asc_nulls_last()], limit)


def normalize_author_type(c: str = "authorType"):
    """Organiser type trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(c)))


def meetings_per_author_type_normalized(feed: DataFrame) -> DataFrame:
    """Meetings per organiser type with spelling variants folded together."""
    return count_by(feed.select(normalize_author_type().alias("authorType")), "authorType")


def version_time():
    """When a meeting row was last changed: ``updatedAt``, else ``createdAt``."""
    return F.coalesce(F.col("updatedAt"), F.col("createdAt"))


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per non-NULL meeting id: its latest version (NULL version time lowest)."""
    keyed = feed.where(F.col("id").isNotNull())
    return latest_per_key(keyed, ["id"], version_time())


def merge_versions(current: DataFrame | None, feed: DataFrame) -> DataFrame:
    """The next state of a table keyed by meeting id: ``current`` with a delivery merged in.

    The latest version of each meeting stays, whichever delivery brought it, so
    deliveries may be split, repeated or late without changing the result.
    """
    return latest_versions(feed if current is None else current.unionByName(feed))


def version_history(feed: DataFrame) -> DataFrame:
    """Per meeting id: how many versions were delivered, when, and what changed.

    ``versions`` counts distinct version times; ``title_changed`` and
    ``enabled_changed`` tell whether the meeting came with more than one
    non-NULL title or enabled flag.  Partial aggregates are combined before
    the shuffle on id.
    """
    v = version_time()
    return (
        feed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct(v).alias("versions"),
            F.min(v).alias("first_version"),
            F.max(v).alias("last_version"),
            F.coalesce(F.min("title") != F.max("title"), F.lit(False)).alias("title_changed"),
            F.coalesce(F.min("enabled") != F.max("enabled"), F.lit(False)).alias("enabled_changed"),
        )
    )


def zip_loss_counts(raw: DataFrame) -> DataFrame:
    """Why postal codes are lost in cleaning: one row of counts by cause."""
    raw_zip = F.col("authorZipCode")
    parsed = lenient_int(raw_zip)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(raw_zip.isNull()).alias("zip_missing"),
        F.count_if(raw_zip.isNotNull() & parsed.isNull()).alias("zip_unparsable"),
        F.count_if(parsed.isNotNull() & ~parsed.between(1000, 99998)).alias("zip_out_of_range"),
        F.count_if(zip_department(clean_zip(raw_zip)).isNull()).alias("dept_null"),
    )


def meeting_rules() -> list[tuple[str, object]]:
    """Validation rules for raw meeting rows, in reporting order."""
    return [
        ("missing_id", F.col("id").isNull()),
        ("missing_author", F.col("authorId").isNull()),
        ("missing_created", F.col("createdAt").isNull()),
        ("missing_start", F.col("startAt").isNull()),
        (
            "end_before_start",
            F.col("endAt").isNotNull() & F.col("startAt").isNotNull()
            & (F.col("endAt") < F.col("startAt")),
        ),
        ("bad_zip", F.col("authorZipCode").isNotNull() & clean_zip("authorZipCode").isNull()),
    ]


def quarantine_meetings(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the names of the rules each breaks, in rule order."""
    return with_reasons(raw, meeting_rules())


def split_quarantine(
    raw: DataFrame, clean_path: str, quarantine_path: str, fmt: str = "parquet"
) -> tuple[int, int]:
    """Write passing rows (cleaned) to one table and failing rows with reasons to another.

    Returns the (passed, quarantined) row counts.
    """
    checked = flag_reasons(raw, meeting_rules())
    passed = clean_meetings(checked.where(F.size("reasons") == 0).drop("reasons"))
    failed = checked.where(F.size("reasons") > 0)
    return (
        sinks.overwrite_table(passed, clean_path, fmt),
        sinks.overwrite_table(failed, quarantine_path, fmt),
    )


def week_start_utc(ts: str):
    """Monday (UTC) on or before the UTC date of timestamp column ``ts``."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))
    return F.date_sub(utc_day, (F.dayofweek(utc_day) + 5) % 7)


def meetings_per_department_week(feed: DataFrame) -> DataFrame:
    """Distinct meetings per department and start week (Monday, UTC)."""
    keyed = feed.where(F.col("id").isNotNull()).select(
        "authorDept", week_start_utc("startAt").alias("week_start"), "id"
    )
    # Dropping repeats first keeps the distinct count a plain count after one shuffle.
    return (
        keyed.dropDuplicates(["authorDept", "week_start", "id"])
        .groupBy("authorDept", "week_start")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def top_organizers(raw: DataFrame, limit: int = 25) -> DataFrame:
    """Organiser accounts with the most distinct meetings, ties by account id."""
    pairs = raw.where(F.col("id").isNotNull() & F.col("authorId").isNotNull()).select(
        "authorId", "id"
    )
    counts = (
        pairs.dropDuplicates(["authorId", "id"])
        .groupBy("authorId")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )
    return top_k(counts, [F.col("meetings").desc(), F.col("authorId").asc()], limit)


def approx_distinct_authors(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct organisers per department (HyperLogLog++, ``rsd`` error)."""
    return (
        feed.where(F.col("authorId").isNotNull())
        .groupBy("authorDept")
        .agg(F.approx_count_distinct("authorId", rsd).alias("authors"))
    )


def enabled_by_department(latest: DataFrame) -> DataFrame:
    """Per department: meetings, enabled / disabled / unknown counts and the enabled share."""
    e = F.col("enabled")
    return (
        latest.groupBy("authorDept")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count_if(e).alias("enabled"),
            F.count_if(~e).alias("disabled"),
            F.count_if(e.isNull()).alias("unknown"),
        )
        .withColumn("enabled_share", F.col("enabled") / F.col("meetings"))
    )


def duration_stats(latest: DataFrame) -> DataFrame:
    """Per organiser type: meetings, timed meetings, mean and longest duration in minutes."""
    both = F.col("endAt").isNotNull() & F.col("startAt").isNotNull() & (F.col("endAt") >= F.col("startAt"))
    seconds = F.unix_micros(F.col("endAt")) - F.unix_micros(F.col("startAt"))
    minutes = F.when(both, seconds / 60_000_000)
    return latest.groupBy("authorType").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(minutes).alias("timed"),
        F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).cast("long").alias("max_minutes"),
    )


def read_meeting_export(spark: SparkSession, path: str, *, time_zone: str | None = None) -> DataFrame:
    """The JSON Lines export, read with the declared schema and second-precision timestamps."""
    return read_json_lines(
        spark, path, MEETING_SCHEMA, timestamp_format=MEETING_TIMESTAMP_FORMAT, time_zone=time_zone
    )


def department_words(feed: DataFrame) -> DataFrame:
    """How much more common each word is in a department's meetings than in all meetings.

    Words are runs of letters of any script in title and body, in lower case.  A
    meeting is an ``id``; it uses a word of a department if one of its rows with
    that ``authorDept`` (NULL is a department too) has it.  Returns ``authorDept``,
    ``word``, ``meetings`` and ``lift``: the share of the department's meetings
    that use the word, divided by that of all meetings.

    Each row's words are reduced to distinct ones before they move, and counts are
    combined within tasks, so a very common word costs one row a task.
    """
    found = F.regexp_extract_all(F.concat_ws(" ", "title", "body"), F.lit(r"\p{L}+"), F.lit(0))
    rows = feed.where("id IS NOT NULL").select("id", "authorDept", F.array_distinct(F.transform(found, F.lower)).alias("_words"))
    used = rows.select("id", "authorDept", F.explode("_words").alias("word")).distinct()
    sizes = rows.select("id", "authorDept").distinct().groupBy("authorDept").agg(F.count("*").alias("_size"))
    overall = used.select("id", "word").distinct().groupBy("word").agg(F.count("*").alias("_all"))
    everyone = rows.select("id").distinct().agg(F.count("*")).scalar()
    local = used.groupBy("authorDept", "word").agg(F.count("*").alias("meetings")).join(overall, "word")
    met = local.join(sizes.withColumnRenamed("authorDept", "_dept"), F.col("authorDept").eqNullSafe(F.col("_dept")))
    return met.select("authorDept", "word", "meetings", (F.col("meetings") / F.col("_size") / (F.col("_all") / everyone)).alias("lift"))

"""Satellite fire detections: normalise two feeds, export them, and report on them.

Two instruments report fires with different columns: VIIRS labels its
confidence, MODIS gives a percentage.  Normalising assembles the detection
time, names the confidence ``confidence_level`` and pads each feed with the
other's brightness columns as typed NULLs, so the two can be unioned by name
and exported.  The reports work on *detections*: rows that repeat a
``detection_id`` are exact copies and count once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from feedworks import sinks
from feedworks.functions.fires import (
    assemble_datetime,
    datetime_text,
    modis_level,
    modis_level_corrected,
    viirs_level,
)
from feedworks.operators.summaries import count_by, shares
from feedworks.session import materialize
from feedworks.sources.archives import read_zipped_csv
from feedworks.sources.files import read_csv_tree

log = logging.getLogger(__name__)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in spec])


# Columns of a VIIRS CSV file, in file order.
VIIRS_FILE_SCHEMA = _fields(
    [
        ("detection_id", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
        ("bright_ti4", DoubleType()), ("scan", DoubleType()), ("track", DoubleType()),
        ("acq_date", DateType()), ("acq_time", IntegerType()), ("satellite", StringType()),
        ("instrument", StringType()), ("confidence", StringType()), ("version", StringType()),
        ("bright_ti5", DoubleType()), ("frp", DoubleType()), ("daynight", StringType()),
        ("type", IntegerType()), ("country", StringType()),
    ]
)

# Columns of a MODIS CSV file, in file order.
MODIS_FILE_SCHEMA = _fields(
    [
        ("detection_id", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
        ("brightness", DoubleType()), ("scan", DoubleType()), ("track", DoubleType()),
        ("acq_date", DateType()), ("acq_time", IntegerType()), ("satellite", StringType()),
        ("instrument", StringType()), ("confidence", IntegerType()), ("version", StringType()),
        ("bright_t31", DoubleType()), ("frp", DoubleType()), ("daynight", StringType()),
        ("type", IntegerType()), ("country", StringType()),
    ]
)

# Detection rows as loaded: file columns plus the member file they came from.
VIIRS_SCHEMA = StructType(VIIRS_FILE_SCHEMA.fields + [StructField("member", StringType())])
MODIS_SCHEMA = StructType(MODIS_FILE_SCHEMA.fields + [StructField("member", StringType())])


def read_feed_files(
    spark: SparkSession, root: str, file_schema: StructType, folders: list[str] | None = None
) -> DataFrame:
    """Every ``.csv`` file under ``root`` (case-sensitive), with ``member`` its relative path.

    ``folders`` names the feed's top-level folders when several feeds share
    one tree.  Each file's header must match ``file_schema``.
    """
    return read_csv_tree(
        spark, root, file_schema, glob="*.csv", path_column="member", folders=folders
    )


def csv_members_only(raw: DataFrame) -> DataFrame:
    """Rows of members whose name ends in ``.csv`` exactly (``.CSV`` is skipped)."""
    return raw.where(F.col("member").endswith(".csv"))


def _normalize(raw: DataFrame, drop: set[str], rename: dict[str, str],
               appended: list[Column]) -> DataFrame:
    kept = [F.col(c).alias(rename.get(c, c)) for c in raw.columns if c not in drop]
    return raw.select(*kept, *appended)


def acq_datetime_text() -> Column:
    """The export's ``acq_datetime`` text column, from ``acq_date`` and ``acq_time``."""
    return datetime_text(assemble_datetime("acq_date", "acq_time")).alias("acq_datetime")


def normalize_viirs(raw: DataFrame, *, map_labels: bool = False) -> DataFrame:
    """VIIRS rows in export layout.

    Drops ``acq_date``/``acq_time``, renames ``confidence`` to
    ``confidence_level`` in place (text unchanged unless ``map_labels``), and
    appends ``acq_datetime`` text and NULL ``brightness``/``bright_t31``.
    """
    df = raw.withColumn("confidence", viirs_level("confidence")) if map_labels else raw
    return _normalize(
        df,
        {"acq_date", "acq_time"},
        {"confidence": "confidence_level"},
        [
            acq_datetime_text(),
            F.lit(None).cast("double").alias("brightness"),
            F.lit(None).cast("double").alias("bright_t31"),
        ],
    )


def normalize_modis(raw: DataFrame, *, corrected: bool = False) -> DataFrame:
    """MODIS rows in export layout.

    Drops ``acq_date``/``acq_time``/``confidence`` and appends ``acq_datetime``
    text, the banded ``confidence_level`` (default bands, or corrected ones)
    and NULL ``bright_ti4``/``bright_ti5``.
    """
    band = modis_level_corrected if corrected else modis_level
    return _normalize(
        raw,
        {"acq_date", "acq_time", "confidence"},
        {},
        [
            acq_datetime_text(),
            band("confidence").alias("confidence_level"),
            F.lit(None).cast("double").alias("bright_ti4"),
            F.lit(None).cast("double").alias("bright_ti5"),
        ],
    )


def union_feeds(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by column name in ``first``'s order; differing column sets are an error."""
    a, b = set(first.columns), set(second.columns)
    if a != b:
        raise ValueError(
            f"feeds differ in columns: only first {sorted(a - b)}, only second {sorted(b - a)}"
        )
    return first.unionByName(second)


def high_confidence(union: DataFrame, level: str = "high") -> DataFrame:
    """Rows whose ``confidence_level`` is exactly ``level`` (case-sensitive, untrimmed)."""
    return union.where(F.col("confidence_level") == level)


def export_wildfires(
    spark: SparkSession, union: DataFrame, parquet_path: str, csv_path: str, csv_files: int = 1
) -> DataFrame:
    """Write the union as Parquet and its ``high`` rows as one CSV file (or ``csv_files``); return the union.

    The CSV export and the returned rows read the Parquet copy, so the source
    files are parsed once however many outputs follow.
    """
    sinks.overwrite_table(union, parquet_path, "parquet")
    written = spark.read.parquet(parquet_path)
    sinks.write_single_csv(high_confidence(written), csv_path, files=csv_files)
    return written


def export_from_archives(
    spark: SparkSession, viirs_archives: str | list[str], modis_archives: str | list[str], output: str, csv_files: int = 1
) -> DataFrame:
    """The whole export: both feeds' zipped CSV archives to ``output``'s Parquet and CSV folders.

    Writes ``fires_parquet`` with all rows and ``high_confidence_fires_csv`` with
    the ``high`` ones, replacing both, logs each feed's confidence distribution,
    and returns the Parquet rows.  An archive that cannot be read fails the
    export, named in the error, before anything is replaced.
    """
    viirs = materialize(normalize_viirs(read_zipped_csv(spark, viirs_archives, VIIRS_SCHEMA)), "viirs")
    modis = materialize(normalize_modis(read_zipped_csv(spark, modis_archives, MODIS_SCHEMA)), "modis")
    for name, feed in (("VIIRS", viirs), ("MODIS", modis)):
        # A handful of levels each; MODIS adds at most one per odd percentage.
        levels = confidence_shares(feed).orderBy(F.desc("count")).limit(20).collect()
        log.info("%s confidence: %s", name, ", ".join(f"{r.confidence_level} {r.pct}%" for r in levels))
    return export_wildfires(spark, union_feeds(viirs, modis), f"{output}/fires_parquet", f"{output}/high_confidence_fires_csv", csv_files)


def partitioned_export(
    spark: SparkSession, union: DataFrame, path: str
) -> DataFrame:
    """Write the union partitioned by instrument and acquisition month; read it back.

    Spark gathers each instrument-month in one writer and splits only those
    that exceed its advisory partition size, so small months make one file.
    The declared types are read back: an instrument named ``01`` stays text.
    """
    month = F.trunc(F.to_date(F.col("acq_datetime")), "month")
    with_month = union.withColumn("acq_month", month)
    clustered = with_month.hint("rebalance", "instrument", "acq_month")
    sinks.overwrite_table(clustered, path, "parquet", partition_by=["instrument", "acq_month"])
    back = spark.read.schema(with_month.schema).parquet(path)
    return back.select(*with_month.columns)


def confidence_shares(normalized: DataFrame) -> DataFrame:
    """Rows per exact ``confidence_level`` and its percentage share (``pct``)."""
    return shares(count_by(normalized, "confidence_level"))


def compare_distributions(viirs_shares: DataFrame, modis_shares: DataFrame) -> DataFrame:
    """Both feeds' level counts and shares side by side; 0 where a level is absent.

    Levels are matched with NULL-safe equality, so the NULL level lines up.
    """
    v = viirs_shares.select(
        F.col("confidence_level").alias("_lv"), F.col("count").alias("viirs_count"),
        F.col("pct").alias("viirs_pct"),
    )
    m = modis_shares.select(
        F.col("confidence_level").alias("_lm"), F.col("count").alias("modis_count"),
        F.col("pct").alias("modis_pct"),
    )
    joined = v.join(m, v["_lv"].eqNullSafe(m["_lm"]), "full")
    return joined.select(
        F.when(F.col("viirs_count").isNotNull(), F.col("_lv"))
        .otherwise(F.col("_lm")).alias("confidence_level"),
        F.coalesce("viirs_count", F.lit(0)).cast("long").alias("viirs_count"),
        F.coalesce("viirs_pct", F.lit(0.0)).alias("viirs_pct"),
        F.coalesce("modis_count", F.lit(0)).cast("long").alias("modis_count"),
        F.coalesce("modis_pct", F.lit(0.0)).alias("modis_pct"),
    )


# ---------------------------------------------------------------------------
# Reports over detections (repeats counted once)


def detections(viirs: DataFrame, modis: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct detections of both feeds, carrying only ``columns``.

    Repeated rows are exact copies, so distinct rows of the needed columns
    are one row per ``detection_id``; ids never coincide across the feeds.
    A distinct over plain columns is a hash aggregate, combined map-side, and
    only the needed columns cross the shuffle.
    """
    cols = ["detection_id"] + [c for c in columns if c != "detection_id"]
    both = viirs.select(*cols).unionByName(modis.select(*cols))
    return both.distinct()


def fires_per_country(dets: DataFrame) -> DataFrame:
    """Detections per country with the share of all detections as ``pct``."""
    counts = dets.groupBy("country").agg(F.count(F.lit(1)).alias("detections"))
    return shares(counts, "detections")


def fires_per_country_day(dets: DataFrame) -> DataFrame:
    """Detections per country, date and instrument."""
    return dets.groupBy("country", "acq_date", "instrument").agg(
        F.count(F.lit(1)).alias("detections")
    )


def daily_frp(dets: DataFrame) -> DataFrame:
    """Per date and instrument: detections and radiative power sum, max and mean."""
    return dets.groupBy("acq_date", "instrument").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count("frp").alias("frp_detections"),
        F.sum("frp").alias("frp_sum"),
        F.max("frp").alias("frp_max"),
        F.avg("frp").alias("frp_mean"),
    )


def top_countries_daily(dets: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with the most detections on each date, ties by country name.

    The window ranks the per-(date, country) counts, one row per pair, so
    each date's partition holds at most one row per country.
    """
    daily = (
        dets.where(F.col("acq_date").isNotNull())
        .groupBy("acq_date", "country")
        .agg(F.count(F.lit(1)).alias("detections"))
    )
    w = Window.partitionBy("acq_date").orderBy(F.col("detections").desc(), F.col("country").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("acq_date", "rank", "country", "detections")


def grid_cells(dets: DataFrame) -> DataFrame:
    """Detections and summed radiative power per one-degree cell (floor of each coordinate)."""
    return dets.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lng"),
    ).agg(F.count(F.lit(1)).alias("detections"), F.sum("frp").alias("frp_sum"))


def day_night_split(dets: DataFrame) -> DataFrame:
    """Day (``D``), night (``N``) and other detections per country."""
    dn = F.col("daynight")
    return dets.groupBy("country").agg(
        F.count_if(dn == "D").alias("day"),
        F.count_if(dn == "N").alias("night"),
        F.count_if(dn.isNull() | ~dn.isin("D", "N")).alias("unknown"),
        F.count(F.lit(1)).alias("total"),
    )


def repeat_report(raw: DataFrame, feed: str) -> DataFrame:
    """Detections delivered more than once: copies and how many member files hold them."""
    return (
        raw.groupBy("detection_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("member").alias("member_count"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(feed).alias("feed"), "detection_id", "copies", "member_count")
    )


def dedup_detections(raw: DataFrame) -> DataFrame:
    """One row per detection; repeats are exact copies, so distinct rows are detections."""
    return raw.distinct()


def month_over_month(dets: DataFrame) -> DataFrame:
    """Monthly detections per country, gaps filled with 0, and the change from last month.

    Each country spans its first to last month with detections.  After the
    monthly aggregate there is one row per country-month, so the window per
    country sorts only months.
    """
    monthly = (
        dets.where(F.col("acq_date").isNotNull())
        .groupBy("country", F.trunc("acq_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("detections"))
    )
    spans = monthly.groupBy("country").agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    calendar = spans.select(
        "country", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = calendar.join(monthly, ["country", "month"], "left").select(
        "country", "month", F.coalesce("detections", F.lit(0)).cast("long").alias("detections")
    )
    w = Window.partitionBy("country").orderBy("month")
    return filled.withColumn("change", F.col("detections") - F.lag("detections").over(w))


def frp_quantiles(dets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``frp`` per instrument.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``) and merges partial sketches across tasks.
    """
    with_frp = dets.where(F.col("frp").isNotNull())
    q = F.percentile_approx("frp", [0.5, 0.9, 0.99], accuracy)
    return with_frp.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "instrument", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def hashed_sample(raw: DataFrame, fraction: float, seed: int, key: str = "detection_id") -> DataFrame:
    """Keep each distinct ``key`` with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the key and the seed, never on partitioning,
    so the same seed gives the same sample on any cluster.  Copies of a key
    are dropped after sampling, when only the sample is shuffled.
    """
    u = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return raw.where(u < fraction).distinct()


def cell_run_lengths(dets: DataFrame) -> DataFrame:
    """Per 0.1-degree cell: active days, longest streak of consecutive days and its start.

    Only the distinct (cell, date) pairs matter, so repeated detections need
    no separate de-duplication.

    A streak is found with the gaps-and-islands rule: within a cell, dates
    minus their rank are constant along a run.  The window per cell sorts its
    distinct dates only, at most one row per calendar day.
    """
    def cell(c: str) -> Column:
        return F.floor(F.round(F.col(c), 5).cast("decimal(18,5)") * 10).cast("int")

    days = (
        dets.where(F.col("acq_date").isNotNull())
        .select(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lng"), "acq_date")
        .distinct()
    )
    w = Window.partitionBy("cell_lat", "cell_lng").orderBy("acq_date")
    islands = days.withColumn("_grp", F.date_sub("acq_date", F.row_number().over(w)))
    runs = islands.groupBy("cell_lat", "cell_lng", "_grp").agg(
        F.count(F.lit(1)).alias("_len"), F.min("acq_date").alias("_start")
    )
    return runs.groupBy("cell_lat", "cell_lng").agg(
        F.sum("_len").cast("int").alias("active_days"),
        F.max("_len").cast("int").alias("longest_run"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("run_start"),
    )

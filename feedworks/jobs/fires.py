"""Fire jobs over the ``viirs_detections`` and ``modis_detections`` tables in ``base_dir``.

Tables hold the rows of every member file of the feeds, with ``member``
naming the file.  Jobs that follow the export keep only ``.csv`` members, as
the export's file listing does; detection reports count every member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.fires import (
    assemble_datetime,
    epoch_datetime_text,
    modis_level,
    modis_level_corrected,
    viirs_level,
)
from feedworks.jobs._sql import (
    DETECTIONS_CTE,
    MODIS_NORMALIZED_CTE,
    UNION_CTE,
    VIIRS_NORMALIZED_CTE,
    round2,
    shares_sql,
)
from feedworks.jobs._sql import modis_level as _modis_level_sql
from feedworks.jobs._sql import viirs_level as _viirs_level_sql
from feedworks.operators import clustering
from feedworks.plans import fire_matches
from feedworks.plans import fires as plan
from feedworks.session import table_path


def viirs_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw VIIRS detections table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "viirs_detections"))


def modis_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw MODIS detections table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "modis_detections"))


def _detections(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return plan.detections(viirs_table(spark, base_dir), modis_table(spark, base_dir), columns)


def modis_confidence_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct MODIS confidence with its level under the default bands."""
    values = modis_table(spark, base_dir).select("confidence").distinct()
    return values.select("confidence", modis_level("confidence").alias("confidence_level"))


def modis_confidence_band_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct MODIS confidence with its level under the corrected bands."""
    values = modis_table(spark, base_dir).select("confidence").distinct()
    return values.select("confidence", modis_level_corrected("confidence").alias("confidence_level"))


def viirs_label_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct VIIRS confidence text with its mapped level."""
    values = viirs_table(spark, base_dir).select("confidence").distinct()
    return values.select("confidence", viirs_level("confidence").alias("confidence_level"))


def fire_datetime_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detection's acquisition time as a ``timestamp_ntz``."""
    dets = _detections(spark, base_dir, ["acq_date", "acq_time"])
    return dets.select("detection_id", assemble_datetime("acq_date", "acq_time").alias("acq_datetime"))


def fire_datetime_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detection's time assembled zone-free and by the epoch round trip, and whether they agree.

    Older exports computed the time through epoch seconds in the session time
    zone; this lists both texts so rows that differ (daylight-saving gaps and
    overlaps) can be found.
    """
    dets = _detections(spark, base_dir, ["acq_date", "acq_time"])
    assembled = plan.acq_datetime_text()
    epoch = epoch_datetime_text("acq_date", "acq_time").alias("epoch_datetime")
    both = dets.select("detection_id", assembled, epoch)
    return both.withColumn("agrees", F.col("acq_datetime").eqNullSafe(F.col("epoch_datetime")))


def _viirs_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.normalize_viirs(plan.csv_members_only(viirs_table(spark, base_dir)))


def _modis_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.normalize_modis(plan.csv_members_only(modis_table(spark, base_dir)))


def viirs_confidence_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """VIIRS confidence levels as exported: count and percentage share."""
    return plan.confidence_shares(_viirs_normalized(spark, base_dir))


def modis_confidence_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """MODIS banded confidence levels: count and percentage share."""
    return plan.confidence_shares(_modis_normalized(spark, base_dir))


def fire_confidence_shares_combined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confidence levels over the union of both normalised feeds."""
    union = plan.union_feeds(_viirs_normalized(spark, base_dir), _modis_normalized(spark, base_dir))
    return plan.confidence_shares(union)


def confidence_distribution_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """VIIRS and MODIS level distributions side by side."""
    return plan.compare_distributions(
        viirs_confidence_shares(spark, base_dir), modis_confidence_shares(spark, base_dir)
    )


def fires_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per country with each country's share."""
    return plan.fires_per_country(_detections(spark, base_dir, ["country"]))


def fires_per_country_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per country, date and instrument."""
    return plan.fires_per_country_day(
        _detections(spark, base_dir, ["country", "acq_date", "instrument"])
    )


def fire_top_countries_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three countries with the most detections each day."""
    return plan.top_countries_daily(_detections(spark, base_dir, ["acq_date", "country"]))


def fire_daily_frp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radiative power statistics per date and instrument."""
    return plan.daily_frp(_detections(spark, base_dir, ["acq_date", "instrument", "frp"]))


def fire_grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections and radiative power per one-degree cell."""
    return plan.grid_cells(_detections(spark, base_dir, ["latitude", "longitude", "frp"]))


def fire_day_night_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day and night detections per country."""
    return plan.day_night_split(_detections(spark, base_dir, ["country", "daynight"]))


def fire_repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections delivered more than once, per feed."""
    return plan.repeat_report(viirs_table(spark, base_dir), "viirs").unionByName(
        plan.repeat_report(modis_table(spark, base_dir), "modis")
    )


def viirs_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The VIIRS table without repeated rows."""
    return plan.dedup_detections(viirs_table(spark, base_dir))


def fires_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly detections per country with the change from the previous month."""
    return plan.month_over_month(_detections(spark, base_dir, ["country", "acq_date"]))


def frp_approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate radiative power percentiles per instrument."""
    return plan.frp_quantiles(_detections(spark, base_dir, ["instrument", "frp"]))


# Seed of the inspection sample; changing it draws another sample.
SAMPLE_SEED = 42


def fire_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1% sample of distinct VIIRS detections."""
    return plan.hashed_sample(viirs_table(spark, base_dir), 0.01, SAMPLE_SEED)


def fire_cell_run_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest streak of consecutive detection days per 0.1-degree cell."""
    cols = ["latitude", "longitude", "acq_date"]
    both = viirs_table(spark, base_dir).select(*cols).unionByName(modis_table(spark, base_dir).select(*cols))
    return plan.cell_run_lengths(both)


def _event_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detections(
        spark, base_dir, ["latitude", "longitude", "acq_date", "frp", "country"]
    ).where(F.col("acq_date").isNotNull())


def fire_event_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detection with its fire event: chains of detections close in space and time."""
    return clustering.fire_event_ids(_event_input(spark, base_dir))


def fire_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fire event: detections, first and last date, days, radiative power, main country."""
    return clustering.event_summary(clustering.fire_events(_event_input(spark, base_dir)))


def fire_hotspot_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection locations assigned to k hotspot regions by k-means."""
    dets = _detections(spark, base_dir, ["latitude", "longitude"])
    return clustering.hotspots(dets, k=clustering.DEFAULT_HOTSPOTS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each job returns, stated over the raw tables.

MODIS_CONFIDENCE_BAND_SQL = f"""
SELECT confidence, {_modis_level_sql()} AS confidence_level
FROM (SELECT DISTINCT confidence FROM modis_detections)"""

MODIS_CONFIDENCE_BAND_CORRECTED_SQL = """
SELECT confidence, CASE WHEN confidence <= 40 THEN 'low' WHEN confidence < 100 THEN 'nominal'
                        WHEN confidence >= 100 THEN 'high' END AS confidence_level
FROM (SELECT DISTINCT confidence FROM modis_detections)"""

VIIRS_LABEL_NORMALIZE_SQL = f"""
SELECT confidence, {_viirs_level_sql()} AS confidence_level
FROM (SELECT DISTINCT confidence FROM viirs_detections)"""

FIRE_DATETIME_ASSEMBLY_SQL = f"""WITH {DETECTIONS_CTE}
SELECT detection_id,
       CAST(acq_date AS TIMESTAMP) + to_minutes(CAST((acq_time // 100) * 60 + acq_time % 100 AS BIGINT))
         AS acq_datetime
FROM dets"""

VIIRS_CONFIDENCE_SHARES_SQL = shares_sql(VIIRS_NORMALIZED_CTE, "vn")

MODIS_CONFIDENCE_SHARES_SQL = shares_sql(MODIS_NORMALIZED_CTE, "mn")

FIRE_CONFIDENCE_SHARES_COMBINED_SQL = shares_sql(
    f"{VIIRS_NORMALIZED_CTE}, {MODIS_NORMALIZED_CTE}, {UNION_CTE}", "un"
)

CONFIDENCE_DISTRIBUTION_COMPARE_SQL = f"""
WITH v AS ({VIIRS_CONFIDENCE_SHARES_SQL}), m AS ({MODIS_CONFIDENCE_SHARES_SQL})
SELECT CASE WHEN v.count IS NOT NULL THEN v.confidence_level ELSE m.confidence_level END
         AS confidence_level,
       coalesce(v.count, 0) AS viirs_count, coalesce(v.pct, 0.0) AS viirs_pct,
       coalesce(m.count, 0) AS modis_count, coalesce(m.pct, 0.0) AS modis_pct
FROM v FULL OUTER JOIN m ON v.confidence_level IS NOT DISTINCT FROM m.confidence_level"""

FIRES_PER_COUNTRY_SQL = f"""WITH {DETECTIONS_CTE},
c AS (SELECT country, count(*) AS detections FROM dets GROUP BY country)
SELECT country, detections,
       {round2('CAST(100 AS DOUBLE) / CAST((SELECT sum(detections) FROM c) AS DOUBLE) * detections')} AS pct
FROM c"""

FIRES_PER_COUNTRY_DAY_SQL = f"""WITH {DETECTIONS_CTE}
SELECT country, acq_date, instrument, count(*) AS detections FROM dets GROUP BY ALL"""

FIRE_DAILY_FRP_SQL = f"""WITH {DETECTIONS_CTE}
SELECT acq_date, instrument, count(*) AS detections, count(frp) AS frp_detections,
       sum(frp) AS frp_sum, max(frp) AS frp_max, avg(frp) AS frp_mean
FROM dets GROUP BY ALL"""

FIRE_GRID_CELLS_SQL = f"""WITH {DETECTIONS_CTE}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lng,
       count(*) AS detections, sum(frp) AS frp_sum
FROM dets GROUP BY ALL"""

FIRE_DAY_NIGHT_SPLIT_SQL = f"""WITH {DETECTIONS_CTE}
SELECT country, count(*) FILTER (WHERE daynight = 'D') AS day,
       count(*) FILTER (WHERE daynight = 'N') AS night,
       count(*) FILTER (WHERE daynight IS NULL OR daynight NOT IN ('D', 'N')) AS unknown,
       count(*) AS total
FROM dets GROUP BY country"""

FIRE_REPEAT_REPORT_SQL = """
SELECT 'viirs' AS feed, detection_id, count(*) AS copies, count(DISTINCT member) AS member_count
FROM viirs_detections GROUP BY detection_id HAVING count(*) > 1
UNION ALL
SELECT 'modis', detection_id, count(*), count(DISTINCT member)
FROM modis_detections GROUP BY detection_id HAVING count(*) > 1"""

VIIRS_DEDUP_SQL = "SELECT DISTINCT * FROM viirs_detections"

FIRES_MONTH_OVER_MONTH_SQL = f"""WITH {DETECTIONS_CTE},
m AS (SELECT country, CAST(date_trunc('month', acq_date) AS DATE) AS month, count(*) AS detections
      FROM dets WHERE acq_date IS NOT NULL GROUP BY ALL),
span AS (SELECT country, min(month) AS a, max(month) AS b FROM m GROUP BY country),
cal AS (SELECT country, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month
        FROM span)
SELECT cal.country, cal.month, coalesce(m.detections, 0) AS detections,
       coalesce(m.detections, 0)
         - lag(coalesce(m.detections, 0)) OVER (PARTITION BY cal.country ORDER BY cal.month)
         AS change
FROM cal LEFT JOIN m ON cal.country = m.country AND cal.month = m.month"""


def _cell_sql(c: str) -> str:
    return f"CAST(floor(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,12)), 5) * 10) AS INTEGER)"


FIRE_CELL_RUN_LENGTHS_SQL = f"""WITH {DETECTIONS_CTE},
d AS (SELECT DISTINCT {_cell_sql('latitude')} AS cell_lat, {_cell_sql('longitude')} AS cell_lng,
             acq_date FROM dets WHERE acq_date IS NOT NULL),
g AS (SELECT *, acq_date - CAST(row_number() OVER (PARTITION BY cell_lat, cell_lng ORDER BY acq_date)
                               AS INTEGER) AS grp FROM d),
r AS (SELECT cell_lat, cell_lng, grp, count(*) AS len, min(acq_date) AS start FROM g GROUP BY ALL),
r2 AS (SELECT *, max(len) OVER (PARTITION BY cell_lat, cell_lng) AS mx FROM r)
SELECT cell_lat, cell_lng, CAST(sum(len) AS INTEGER) AS active_days,
       CAST(max(len) AS INTEGER) AS longest_run, min(start) FILTER (WHERE len = mx) AS run_start
FROM r2 GROUP BY cell_lat, cell_lng"""


def _units_sql(c: str) -> str:
    return f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,12)), 5) * 100000 AS BIGINT)"


# Events by brute force: every linked pair, then labels spread along links.
_EVENTS_CTE = f"""{DETECTIONS_CTE},
p AS (SELECT detection_id AS id, {_units_sql('latitude')} AS la, {_units_sql('longitude')} AS lo,
             acq_date AS d
      FROM dets WHERE acq_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
links AS (SELECT a.id AS x, b.id AS y FROM p a JOIN p b
          ON b.d BETWEEN a.d - 1 AND a.d + 1 AND b.la BETWEEN a.la - 2000 AND a.la + 2000
          AND b.lo BETWEEN a.lo - 2000 AND a.lo + 2000 AND a.id <> b.id),
reach(id, label) AS (
  SELECT id, id FROM p
  UNION
  SELECT links.x, reach.label FROM reach JOIN links ON reach.id = links.y),
ev AS (SELECT id AS detection_id, min(label) AS event_id FROM reach GROUP BY id)"""

FIRE_EVENT_CLUSTERS_SQL = f"WITH RECURSIVE {_EVENTS_CTE} SELECT detection_id, event_id FROM ev"

FIRE_EVENT_SUMMARY_SQL = f"""WITH RECURSIVE {_EVENTS_CTE},
j AS (SELECT ev.event_id, dets.* FROM ev JOIN dets ON ev.detection_id = dets.detection_id),
c AS (SELECT event_id, country, count(*) AS n FROM j GROUP BY ALL),
m AS (SELECT event_id, first(country ORDER BY n DESC, country ASC) AS country FROM c GROUP BY event_id)
SELECT j.event_id, count(*) AS detections, min(acq_date) AS first_date, max(acq_date) AS last_date,
       CAST(max(acq_date) - min(acq_date) + 1 AS INTEGER) AS days, sum(frp) AS frp_sum, m.country
FROM j JOIN m ON j.event_id = m.event_id GROUP BY j.event_id, m.country"""

FIRE_TOP_COUNTRIES_DAILY_SQL = f"""WITH {DETECTIONS_CTE},
c AS (SELECT acq_date, country, count(*) AS detections FROM dets
      WHERE acq_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY acq_date ORDER BY detections DESC, country ASC)
        AS rank FROM c)
SELECT acq_date, CAST(rank AS INTEGER) AS rank, country, detections FROM r WHERE rank <= 3"""


FIRE_FEED_MATCHES_SQL = """
WITH points AS (
  SELECT DISTINCT 'm' AS feed, detection_id, latitude, longitude, acq_date, acq_time FROM modis_detections
  UNION ALL SELECT DISTINCT 'v', detection_id, latitude, longitude, acq_date, acq_time FROM viirs_detections),
placed AS (
  SELECT feed, detection_id, CAST(round(round(latitude, 5) * 100000) AS BIGINT) AS y, CAST(round(round(longitude, 5) * 100000) AS BIGINT) AS x,
         date_diff('day', DATE '1970-01-01', acq_date) * 1440 + acq_time // 100 * 60 + acq_time % 100 AS t
  FROM points)
SELECT m.detection_id, count(v.detection_id) AS viirs_matches, CAST(min(abs(m.t - v.t)) AS INTEGER) AS nearest_minutes
FROM (SELECT * FROM placed WHERE feed = 'm') m LEFT JOIN (SELECT * FROM placed WHERE feed = 'v') v
  ON abs(m.y - v.y) <= 5000 AND abs(m.x - v.x) <= 5000 AND abs(m.t - v.t) <= 720
GROUP BY m.detection_id"""


def fire_feed_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many VIIRS detections near each MODIS detection confirm it, and the nearest in time."""
    return fire_matches.confirmations(modis_table(spark, base_dir), viirs_table(spark, base_dir))

"""Fragments for the jobs' reference SQL (DuckDB dialect, tables as views under their names).

The reference SQL states independently what each job returns, so tests can
compare a job's rows with another engine's.
"""

from __future__ import annotations

# The lenient integer pattern in RE2 syntax (same text as the Spark one).
LENIENT_INT_RE2 = r"^[\x00-\x20\x7f]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*$"


def lenient_int(x: str) -> str:
    """SQL for the lenient integer parse of expression ``x``."""
    p = LENIENT_INT_RE2
    return (
        f"(CASE WHEN regexp_matches({x}, '{p}') THEN TRY_CAST("
        f"regexp_extract({x}, '{p}', 1) || '0' || regexp_extract({x}, '{p}', 2) AS INTEGER) END)"
    )


def clean_zip(x: str) -> str:
    """SQL for a postal code kept only when it parses and lies in 1000..99998."""
    z = lenient_int(x)
    return f"(CASE WHEN {z} BETWEEN 1000 AND 99998 THEN {z} END)"


def round2(x: str) -> str:
    """Half-up rounding of a double to 2 places, through its shortest decimal text."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE)"


def utc_plain(c: str) -> str:
    """A time-zoned timestamp as a plain UTC timestamp (what Spark returns in a UTC session)."""
    return f"CAST(timezone('UTC', {c}) AS TIMESTAMP)"


MEETING_COLUMNS = (
    f"id, authorId, authorType, authorZipCode, body, {utc_plain('createdAt')} AS createdAt, "
    f"enabled, {utc_plain('endAt')} AS endAt, fullAddress, lat, link, lng, "
    f"{utc_plain('startAt')} AS startAt, title, {utc_plain('updatedAt')} AS updatedAt, url"
)

# The cleaned meeting feed as a CTE named ``feed``.
FEED_CTE = f"""feed AS (
  SELECT id, authorId, authorType, {clean_zip('authorZipCode')} AS authorZipCode, body,
         {utc_plain('createdAt')} AS createdAt, enabled, {utc_plain('endAt')} AS endAt,
         fullAddress, lat, link, lng, {utc_plain('startAt')} AS startAt, title,
         {utc_plain('updatedAt')} AS updatedAt, url,
         CAST({clean_zip('authorZipCode')} // 1000 AS INTEGER) AS authorDept
  FROM meetings)"""

# Latest version per meeting id, from ``feed``, as a CTE named ``latest``.
LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY coalesce(updatedAt, createdAt) DESC NULLS LAST) AS _rn
    FROM feed WHERE id IS NOT NULL) WHERE _rn = 1)"""


def recode_department(x: str) -> str:
    """SQL for a department code as int, ``2A``/``2B`` as 20."""
    return lenient_int(f"(CASE WHEN {x} IN ('2A', '2B') THEN '20' ELSE {x} END)")


def grouped_int(x: str) -> str:
    """SQL for a comma-grouped number as int."""
    return lenient_int(f"replace({x}, ',', '')")


# The cleaned population table as a CTE named ``pop``.
POPULATION_CTE = f"""pop AS (
  SELECT region_code, region_name, {recode_department('dept_code')} AS dept_code, dept_name,
         n_arrondissements, n_cantons, n_communes,
         {grouped_int('pop_municipal')} AS pop_municipal, {grouped_int('pop_total')} AS pop_total
  FROM population_dept)"""

# Distinct detections of both fire tables, as a CTE named ``dets``.
DETECTIONS_CTE = """dets AS (
  SELECT DISTINCT ON (detection_id) detection_id, latitude, longitude, acq_date, acq_time,
         instrument, frp, daynight, country
  FROM (SELECT detection_id, latitude, longitude, acq_date, acq_time, instrument, frp, daynight,
               country FROM viirs_detections
        UNION ALL
        SELECT detection_id, latitude, longitude, acq_date, acq_time, instrument, frp, daynight,
               country FROM modis_detections))"""


def acq_datetime_text() -> str:
    """SQL for the detection time text from ``acq_date`` and HHMM ``acq_time``."""
    return (
        "strftime(CAST(acq_date AS TIMESTAMP) + to_minutes(CAST((acq_time // 100) * 60 "
        "+ acq_time % 100 AS BIGINT)), '%Y-%m-%d %H:%M:%S')"
    )


def modis_level(c: str = "confidence") -> str:
    """SQL for the historical MODIS confidence bands."""
    return (
        f"CASE WHEN {c} <= 40 THEN 'low' WHEN {c} > 40 AND {c} < 100 THEN 'nominal' "
        f"WHEN {c} IS NULL THEN 'high' ELSE CAST({c} AS VARCHAR) END"
    )


def viirs_level(c: str = "confidence") -> str:
    """SQL for VIIRS labels mapped onto the three level names."""
    k = f"lower(trim({c}))"
    return (
        f"CASE WHEN {k} IN ('h', 'high') THEN 'high' WHEN {k} IN ('n', 'nominal') THEN 'nominal' "
        f"WHEN {k} IN ('l', 'low') THEN 'low' END"
    )


VIIRS_NORMALIZED_CTE = f"""vn AS (
  SELECT detection_id, latitude, longitude, bright_ti4, scan, track, satellite, instrument,
         confidence AS confidence_level, version, bright_ti5, frp, daynight, type, country, member,
         {acq_datetime_text()} AS acq_datetime,
         CAST(NULL AS DOUBLE) AS brightness, CAST(NULL AS DOUBLE) AS bright_t31
  FROM viirs_detections WHERE member LIKE '%.csv')"""

MODIS_NORMALIZED_CTE = f"""mn AS (
  SELECT detection_id, latitude, longitude, brightness, scan, track, satellite, instrument,
         version, bright_t31, frp, daynight, type, country, member,
         {acq_datetime_text()} AS acq_datetime, {modis_level()} AS confidence_level,
         CAST(NULL AS DOUBLE) AS bright_ti4, CAST(NULL AS DOUBLE) AS bright_ti5
  FROM modis_detections WHERE member LIKE '%.csv')"""

EXPORT_COLUMNS = (
    "detection_id, latitude, longitude, bright_ti4, scan, track, satellite, instrument, "
    "confidence_level, version, bright_ti5, frp, daynight, type, country, member, acq_datetime, "
    "brightness, bright_t31"
)

UNION_CTE = f"""un AS (
  SELECT {EXPORT_COLUMNS} FROM vn UNION ALL SELECT {EXPORT_COLUMNS} FROM mn)"""


def shares_sql(source_cte: str, source: str) -> str:
    """Count per ``confidence_level`` of ``source`` with its rounded percentage share."""
    return f"""WITH {source_cte}, c AS (
  SELECT confidence_level, count(*) AS count FROM {source} GROUP BY confidence_level)
SELECT confidence_level, count,
       {round2('CAST(100 AS DOUBLE) / CAST((SELECT sum(count) FROM c) AS DOUBLE) * count')} AS pct
FROM c"""

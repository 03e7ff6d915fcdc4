"""Column expressions for satellite fire detections.

Detection time arrives as a date plus an HHMM number, and confidence either as
a percentage (MODIS) or as a label (VIIRS).  These helpers turn both into the
shared export layout with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assemble_datetime(acq_date: Column | str, acq_time: Column | str) -> Column:
    """Midnight of ``acq_date`` plus HHMM as hours and minutes, a ``timestamp_ntz``.

    HHMM is not validated: 2400 rolls into the next day and 1275 gives 13:15.
    The result is a wall-clock time, so it does not depend on the session zone.
    NULL when either input is NULL.
    """
    t = _col(acq_time).cast("long")
    hours = (t / 100).cast("long")  # truncating, like int(t / 100)
    minutes = t % 100
    return F.timestamp_add(
        "MINUTE", hours * 60 + minutes, _col(acq_date).cast("timestamp_ntz")
    )


def datetime_text(ts: Column | str) -> Column:
    """A whole-second ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text.

    A plain cast is used rather than ``date_format``: it never consults the
    session time zone.
    """
    return _col(ts).cast("string")


def epoch_datetime_text(acq_date: Column | str, acq_time: Column | str) -> Column:
    """Detection time the epoch way: seconds of the date plus HHMM, printed back as text.

    Both conversions use the session time zone, so around a daylight-saving
    change the text can differ from :func:`assemble_datetime`.
    """
    t = _col(acq_time).cast("long")
    seconds = (
        F.unix_timestamp(_col(acq_date).cast("timestamp"))
        + (t / 100).cast("long") * 3600
        + (t % 100) * 60
    )
    return F.from_unixtime(seconds)


# MODIS confidence bands: up to 40 is low, below 100 is nominal.
MODIS_LOW = 40
MODIS_HIGH = 100


def modis_level(confidence: Column | str) -> Column:
    """Band a MODIS percentage the way the export has always done it.

    ``<= 40`` is ``low``, ``40 < c < 100`` is ``nominal``, NULL is ``high`` and
    anything else (100 or more) falls through as its own number as text, so a
    confidence of 100 is *not* ``high``.  Kept for compatibility; see
    :func:`modis_level_corrected`.
    """
    c = _col(confidence)
    return (
        F.when(c <= MODIS_LOW, F.lit("low"))
        .when((c > MODIS_LOW) & (c < MODIS_HIGH), F.lit("nominal"))
        .when(c.isNull(), F.lit("high"))
        .otherwise(c.cast("string"))
    )


def modis_level_corrected(confidence: Column | str) -> Column:
    """MODIS bands with 100 or more as ``high`` and a missing value left NULL."""
    c = _col(confidence)
    return (
        F.when(c <= MODIS_LOW, F.lit("low"))
        .when(c < MODIS_HIGH, F.lit("nominal"))
        .when(c >= MODIS_HIGH, F.lit("high"))
    )


# VIIRS labels, full and abbreviated, mapped onto the three level names.
VIIRS_LABELS = {
    "h": "high", "high": "high",
    "n": "nominal", "nominal": "nominal",
    "l": "low", "low": "low",
}


def viirs_level(label: Column | str) -> Column:
    """Map a VIIRS label onto ``low``/``nominal``/``high`` ignoring case and outer spaces.

    Anything else, and NULL, gives NULL.
    """
    key = F.lower(F.trim(_col(label)))
    expr = None
    for raw, level in VIIRS_LABELS.items():
        expr = F.when(key == raw, F.lit(level)) if expr is None else expr.when(key == raw, F.lit(level))
    return expr

"""Confirmation of one fire feed by the other: detections near each other in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.fires import assemble_datetime

#: A match is at most so far away, in hundred-thousandths of a degree and in minutes.
REACH, MINUTES = 5_000, 12 * 60


def _units(degrees: str) -> Column:
    return (F.round(degrees, 5).cast("decimal(18,5)") * 100_000).cast("long")


def _placed(raw: DataFrame) -> DataFrame:
    """Distinct detections as whole numbers; the minute is NULL without a date or time."""
    minute = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), assemble_datetime("acq_date", "acq_time"))
    return raw.select("detection_id", _units("latitude").alias("y"), _units("longitude").alias("x"), minute.alias("t")).distinct()


def confirmations(asked: DataFrame, others: DataFrame, reach: int = REACH, minutes: int = MINUTES) -> DataFrame:
    """For each detection of ``asked``, how many of ``others`` lie near it, and the nearest in time.

    Near means that latitude, longitude and time each differ by at most the given
    reach.  Both are raw feeds; repeated rows count once.  Returns
    ``detection_id``, ``viirs_matches`` and ``nearest_minutes`` (NULL without any).

    Space and time are cut into boxes of twice the reach, so that all matches of a
    detection lie in two boxes a side: it is sent to those eight, the others to the
    one they are in.  Others of one place and minute travel as one row with their
    number.  Pairs are summed where they meet; no list of pairs is kept.
    """
    wide, long = 2 * reach, 2 * minutes
    points = _placed(asked)
    near = _placed(others).where("t IS NOT NULL").groupBy("y", "x", "t").agg(F.count("*").alias("n"))
    boxes = [F.floor(F.col(c) / size).alias(f"_{c}") for c, size in (("y", wide), ("x", wide), ("t", long))]
    held = near.select(*boxes, F.col("y").alias("y2"), F.col("x").alias("x2"), F.col("t").alias("t2"), "n")

    def two(c: str, size: int) -> Column:
        first = F.floor((F.col(c) - size // 2) / size)
        return F.explode(F.array(first, first + 1)).alias(f"_{c}")

    sent = points.where("t IS NOT NULL").select("*", two("y", wide)).select("*", two("x", wide)).select("*", two("t", long))
    close = [F.abs(F.col(c) - F.col(f"{c}2")) <= limit for c, limit in (("y", reach), ("x", reach), ("t", minutes))]
    met = sent.join(held, ["_y", "_x", "_t"]).where(close[0] & close[1] & close[2])
    found = met.groupBy("detection_id").agg(F.sum("n").alias("_n"), F.min(F.abs(F.col("t") - F.col("t2"))).cast("int").alias("nearest_minutes"))
    return points.select("detection_id").join(found, "detection_id", "left").select("detection_id", F.coalesce("_n", F.lit(0)).cast("long").alias("viirs_matches"), "nearest_minutes")

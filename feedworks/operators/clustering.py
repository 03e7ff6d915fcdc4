"""Spatial-temporal grouping of fire detections.

Fire events
-----------
Two detections are linked when their dates differ by at most one day and
their latitudes and longitudes (rounded to 5 decimals) each differ by at most
0.02 degrees; an event is a connected set of detections.  Comparing every pair
is quadratic, so the plan works on grid cells instead:

* Coordinates become integers in units of 1e-5 degree, so the link distance
  is 2000 units, and each detection falls in a cell of 2000 x 2000 units on
  one day.  Any two detections of one cell are linked: a cell is a clique and
  becomes one graph node, named by its smallest detection id.
* Links can only join neighbouring cells (one step in each of latitude,
  longitude and day).  Every detection in the next or previous day's cell at
  the same place is in range, so those cells are linked outright.  For the
  others each cell is reduced to its envelope -- per latitude value the
  extreme longitudes, at most 2000 rows per cell whatever its size.  No pairs of
  detections are ever formed.
* Links are found and joined within tiles, blocks of neighbouring cells whose
  size is bounded by the grid.  What remains is a graph of connected parts with
  the links between tiles, whose components Spark finds by joins.

Hotspots
--------
k-means on detection locations with Spark MLlib (k-means|| seeding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators import tiles
from feedworks.operators.components import connected_components
from feedworks.session import materialize

# Link distance in 1e-5 degree units (0.02 degree) and the cell size.
LINK_UNITS = 2000
DEFAULT_HOTSPOTS = 8


def _units(c: str) -> Column:
    """Coordinate rounded to 5 decimals, as an exact integer count of 1e-5 degree."""
    return (F.round(F.col(c), 5).cast("decimal(18,5)") * 100000).cast("long")


def _cells(dets: DataFrame) -> DataFrame:
    pts = dets.select(
        "detection_id",
        _units("latitude").alias("la"),
        _units("longitude").alias("lo"),
        F.unix_date("acq_date").alias("d"),
    ).where(F.col("la").isNotNull() & F.col("lo").isNotNull() & F.col("d").isNotNull())
    return pts.select(
        "*",
        F.floor(F.col("la") / LINK_UNITS).alias("cla"),
        F.floor(F.col("lo") / LINK_UNITS).alias("clo"),
    )


_CELL = ["cla", "clo", "d"]


def _tiles_around(cell: str, size: int, steps: tuple[int, ...]) -> Column:
    """The tiles, along one axis, of the cells that lie ``steps`` from this one."""
    return F.explode(F.array_distinct(F.array(*[F.floor((F.col(cell) + s) / size) for s in steps])))


def cell_graph(dets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detections with their connected part of a tile, and the links between parts.

    The integer points and the tiles' parts are materialised: both feed several
    branches of the plan, and a written table keeps lineage short.
    """
    pts = materialize(_cells(dets), "event-points")
    envelope = pts.groupBy(*_CELL, "la").agg(
        F.min("lo").alias("lo_min"), F.max("lo").alias("lo_max"), F.min("detection_id").alias("node")
    )
    # A cell is linked to cells north of it or level with it, so tiles need no cells south of them.
    tiled = envelope.withColumn("tile_la", _tiles_around("cla", tiles.SIDE, (-1, 0)))
    tiled = tiled.withColumn("tile_lo", _tiles_around("clo", tiles.SIDE, (-1, 0, 1)))
    tiled = tiled.withColumn("tile_d", _tiles_around("d", tiles.DAYS, (-1, 0, 1))).drop("cla", "clo")
    sorted_tiles = tiled.repartition(*tiles.TILE).sortWithinPartitions(*tiles.TILE)
    found = materialize(sorted_tiles.mapInArrow(tiles.tile_linker(LINK_UNITS), tiles.FOUND), "event-parts")
    cells, leaving = found.where("d IS NOT NULL"), found.where("d IS NULL")
    edges = leaving.select("node", F.col("part").alias("a")).join(cells.select("node", F.col("part").alias("b")), "node")
    members = pts.select("detection_id", *_CELL).join(cells.select(*_CELL, "part"), _CELL).select("detection_id", "part")
    return members, edges.select("a", "b").distinct()


def fire_event_ids(dets: DataFrame) -> DataFrame:
    """``detection_id`` and ``event_id``, the smallest id in the detection's event.

    ``dets`` holds distinct detections with ``detection_id``, ``latitude``,
    ``longitude`` and a non-NULL ``acq_date``.
    """
    members, edges = cell_graph(dets)
    labels = connected_components(edges)
    return members.join(labels.withColumnRenamed("node", "part"), "part", "left").select(
        "detection_id", F.coalesce("component", "part").alias("event_id")
    )


def fire_events(dets: DataFrame) -> DataFrame:
    """Detections (with their columns) plus ``event_id``, the smallest id in their event."""
    return dets.join(fire_event_ids(dets), "detection_id")


def event_summary(events: DataFrame) -> DataFrame:
    """Per event: detections, first and last date, days, summed power and main country.

    The main country is the most frequent one, ties to the smallest name; all
    comes from one row per event and country, never from an event's rows
    gathered together.
    """
    by_country = events.groupBy("event_id", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("acq_date").alias("first"),
        F.max("acq_date").alias("last"),
        F.sum("frp").alias("frp"),
    )
    return by_country.groupBy("event_id").agg(
        F.sum("n").alias("detections"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        (F.datediff(F.max("last"), F.min("first")) + 1).alias("days"),
        F.sum("frp").alias("frp_sum"),
        F.min_by("country", F.struct(-F.col("n"), F.col("country"))).alias("country"),
    )


def hotspots(dets: DataFrame, k: int = DEFAULT_HOTSPOTS, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Assign each detection to one of ``k`` hotspot regions with MLlib k-means.

    Returns ``detection_id``, ``latitude``, ``longitude``, ``hotspot`` and the
    hotspot's centre.  Training runs distributed (k-means|| seeding, Lloyd
    iterations as aggregations); only the ``k`` centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from pyspark import StorageLevel

    located = dets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located)
    # Each Lloyd iteration is a pass over the points: keep them (memory, then
    # disk) instead of recomputing the de-duplication every time.
    points = features.select("detection_id", "latitude", "longitude", "features").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="hotspot").fit(points)
    centres = model.clusterCenters()
    spark = dets.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "hotspot int, centre_lat double, centre_lng double",
    )
    points.unpersist()
    assigned = model.transform(features).select("detection_id", "latitude", "longitude", "hotspot")
    # k centres: a fixed, tiny table.
    return assigned.join(F.broadcast(centre_df), "hotspot").select(
        "detection_id", "latitude", "longitude", "hotspot", "centre_lat", "centre_lng"
    )

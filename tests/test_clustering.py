"""Fire events against a brute-force union-find over all pairs, on small inputs."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from feedworks.jobs import fires
from feedworks.operators import clustering
from tests.compare import data_dir

SCHEMA = "detection_id long, latitude double, longitude double, acq_date date, frp double, country string"


def _units(x: float) -> int:
    return int(Decimal(repr(x)).quantize(Decimal("0.00001"), ROUND_HALF_UP) * 100000)


def brute_force_events(rows):
    """event id (smallest id) per detection, by testing every pair."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pts = [(r[0], _units(r[1]), _units(r[2]), r[3].toordinal()) for r in rows]
    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            a, b = pts[i], pts[j]
            if abs(a[3] - b[3]) <= 1 and abs(a[1] - b[1]) <= 2000 and abs(a[2] - b[2]) <= 2000:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    out = {}
    for r in rows:
        out[r[0]] = find(r[0])
    # Relabel by the smallest id in each component.
    smallest = {}
    for k, root in out.items():
        smallest[root] = min(smallest.get(root, k), k)
    return {k: smallest[root] for k, root in out.items()}


def _events(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = clustering.fire_events(df).select("detection_id", "event_id").collect()
    return {r.detection_id: r.event_id for r in got}


def test_edge_cases(spark):
    day = dt.date(2021, 3, 28)
    nxt = day + dt.timedelta(days=1)
    later = day + dt.timedelta(days=2)
    # Made-up detections placed on and just past the link distance.
    rows = [
        (10, 10.0, 20.0, day, 1.0, "A"),
        (11, 10.02, 20.0, day, 1.0, "A"),        # exactly 0.02 north: linked
        (12, 10.04001, 20.0, day, 1.0, "A"),     # 0.02001 past 11: not linked
        (13, 10.02, 20.02, nxt, 1.0, "A"),       # diagonal, next day: linked to 11
        (14, 10.0, 20.0, later, 1.0, "B"),       # two days after 10: not linked to 10
        (15, 10.0, 19.98, later, 1.0, "B"),      # linked to 14 across a cell edge
        (16, -0.01, -0.01, day, 2.0, "C"),       # around the origin, negative cells
        (17, 0.01, 0.01, day, 2.0, "C"),
        (18, 0.01, -0.01, day, 2.0, "C"),
        (19, 45.01999, 7.00001, day, 1.0, "D"),  # north-west diagonal neighbour pair
        (20, 45.03999, 6.98001, day, 1.0, "D"),
        (21, 45.0, 7.0, day, 1.0, "E"),          # near but not linked diagonally
        (22, 45.02001, 7.02001, day, 1.0, "E"),
    ]
    assert _events(spark, rows) == brute_force_events(rows)


def test_random_clustered_points(spark):
    rnd = random.Random(5)
    rows = []
    base = dt.date(2021, 1, 1)
    for i in range(600):
        cx, cy = rnd.choice([(1.0, 1.0), (1.05, 1.03), (-3.0, 50.0), (12.3, -7.7)])
        rows.append((
            1000 + i,
            round(cx + rnd.uniform(-0.06, 0.06), 5),
            round(cy + rnd.uniform(-0.06, 0.06), 5),
            base + dt.timedelta(days=rnd.randint(0, 6)),
            rnd.random(),
            rnd.choice(["A", "B"]),
        ))
    assert _events(spark, rows) == brute_force_events(rows)


def test_events_on_smallest_tables(spark):
    base = data_dir("sf0.001")
    dets = fires._event_input(spark, base)
    rows = [tuple(r) for r in dets.select(*SCHEMA_COLUMNS).collect()]
    got = {r.detection_id: r.event_id for r in fires.fire_event_clusters(spark, base).collect()}
    assert got == brute_force_events(rows)


SCHEMA_COLUMNS = ["detection_id", "latitude", "longitude", "acq_date", "frp", "country"]


def test_event_summary_totals(spark):
    base = data_dir("sf0.001")
    summary = fires.fire_event_summary(spark, base)
    events = fires.fire_event_clusters(spark, base)
    assert summary.agg(F.sum("detections")).first()[0] == events.count()
    assert summary.count() == events.select("event_id").distinct().count()
    assert summary.where("days < 1 OR last_date < first_date").count() == 0


@pytest.mark.parametrize("k", [3, 8])
def test_hotspots_assign_every_located_detection(spark, k):
    base = data_dir("sf0.001")
    dets = fires._detections(spark, base, ["latitude", "longitude"])
    out = clustering.hotspots(dets, k=k)
    assert out.count() == dets.count()
    assert out.select("hotspot").distinct().count() <= k


def test_linked_neighbours_are_joined_before_the_graph_is_built(spark):
    """A burning region whose every cell has a detection on every day: few links may remain."""
    cells = spark.range(24 * 24 * 20).select(
        (F.col("id") + 1).alias("detection_id"),
        (F.col("id") % 24 * 0.02 + 0.01).alias("latitude"),
        (F.floor(F.col("id") / 24) % 24 * 0.02 + 0.01).alias("longitude"),
        F.date_add(F.lit(dt.date(2021, 1, 1)), F.floor(F.col("id") / 576).cast("int")).alias("acq_date"),
    )
    assert clustering.cell_graph(cells)[1].count() < 500
    assert [tuple(r) for r in clustering.fire_event_ids(cells).groupBy("event_id").count().collect()] == [(1, 24 * 24 * 20)]

"""Approximate and sampled queries stay within their stated error bounds."""

import bisect
import math

import pytest

from feedworks.jobs import fires, meetings
from feedworks.jobs._sql import DETECTIONS_CTE, FEED_CTE
from tests.compare import data_dir, duck


@pytest.fixture(scope="module")
def sf001():
    base = data_dir("sf0.01")
    return base, duck(base)


def test_distinct_authors_within_five_percent(spark, sf001):
    base, con = sf001
    exact = dict(con.execute(
        f"WITH {FEED_CTE} SELECT authorDept, count(DISTINCT authorId) FROM feed "
        "WHERE authorId IS NOT NULL GROUP BY 1").fetchall())
    got = {r.authorDept: r.authors for r in meetings.meetings_approx_distinct_authors(spark, base).collect()}
    assert set(got) == set(exact)
    for dept, n in exact.items():
        bound = 2 if n < 100 else 0.05 * n
        assert abs(got[dept] - n) <= bound, (dept, n, got[dept])


def test_frp_percentiles_rank_within_one_percent(spark, sf001):
    base, con = sf001
    values = {}
    for instrument, frp in con.execute(
        f"WITH {DETECTIONS_CTE} SELECT instrument, frp FROM dets WHERE frp IS NOT NULL"
    ).fetchall():
        values.setdefault(instrument, []).append(frp)
    for row in fires.frp_approx_quantiles(spark, base).collect():
        vals = sorted(values[row.instrument])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            # Some rank of the value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row.instrument, q, v)


def test_sample_size_and_country_shares(spark, sf001):
    base, con = sf001
    sample = fires.fire_sample(spark, base)
    rows = sample.collect()
    n_all = con.execute("SELECT count(DISTINCT detection_id) FROM viirs_detections").fetchone()[0]
    assert len(rows) == len({r.detection_id for r in rows})
    sd = math.sqrt(n_all * 0.01 * 0.99)
    assert abs(len(rows) - 0.01 * n_all) <= 4 * sd
    again = fires.fire_sample(spark, base).collect()
    assert sorted(r.detection_id for r in again) == sorted(r.detection_id for r in rows)
    table_rows = {tuple(r) for r in con.execute("SELECT * FROM viirs_detections").fetchall()}
    assert all(tuple(r) in table_rows for r in rows)

"""Longest streaks of active days per cell against a plain-Python count."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.plans import fires as plan

DAY0 = dt.date(2021, 1, 1)


def python_runs(rows):
    cells = {}
    for lat, lng, day in rows:
        key = (int((lat * 10) // 1), int((lng * 10) // 1))
        cells.setdefault(key, set()).add(day)
    out = {}
    for key, days in cells.items():
        ordered = sorted(days)
        best_len, best_start, start, length = 0, None, ordered[0], 0
        prev = None
        for d in ordered:
            if prev is not None and (d - prev).days == 1:
                length += 1
            else:
                start, length = d, 1
            if length > best_len:
                best_len, best_start = length, start
            prev = d
        out[key] = (len(ordered), best_len, best_start)
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(
    st.tuples(st.sampled_from([0.05, 0.15, -0.05]), st.sampled_from([1.01, 1.12]),
              st.integers(0, 20)),
    min_size=1, max_size=60,
))
def test_run_lengths_match_a_direct_count(spark, picks):
    rows = [(lat, lng, DAY0 + dt.timedelta(days=d)) for lat, lng, d in picks]
    df = spark.createDataFrame(rows, "latitude double, longitude double, acq_date date")
    got = {
        (r.cell_lat, r.cell_lng): (r.active_days, r.longest_run, r.run_start)
        for r in plan.cell_run_lengths(df).collect()
    }
    assert got == python_runs(rows)

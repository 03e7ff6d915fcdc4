"""Intermediate tables: which stay and which are deleted."""

import os

from feedworks.session import materialize, materialize_only, scratch_root


def _folders(spark):
    root = scratch_root(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_only_the_result_of_a_job_stays(spark):
    before = _folders(spark)

    def job():
        first = materialize(spark.range(10), "first")
        inner = materialize_only(lambda: materialize(first, "inner-step").where("id > 2"), "inner")
        return materialize(inner, "second").where("id % 2 = 0")

    found = materialize_only(job, "result")
    assert sorted(r.id for r in found.collect()) == [4, 6, 8]
    assert [f.rsplit("-", 1)[0] for f in _folders(spark) - before] == ["result"]


def test_a_failed_job_leaves_no_trace_on_later_ones(spark):
    try:
        materialize_only(lambda: spark.range(3).selectExpr("raise_error('no')"), "failed")
    except Exception:
        pass
    table = materialize(spark.range(3), "later")
    assert table.count() == 3

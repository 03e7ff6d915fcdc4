"""Meeting feed plans on generated and hand-made rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pyspark.sql.types import StructField, StructType

from feedworks.plans import meetings as plan

# The export's fields as they arrive: declared NOT NULL fields can still be missing.
AS_READ = StructType([StructField(f.name, f.dataType, True) for f in plan.MEETING_SCHEMA.fields])

ZIPS = st.one_of(
    st.none(), st.sampled_from(["75001", "01000", " 13002 ", "999", "99999", "n/a", "", "1e3", "97400.5"]),
    st.integers(-10, 200000).map(str),
)
TYPES = st.one_of(st.none(), st.sampled_from(["citizen", "Citizen", " citizen", "elected", "organization"]))


def _meetings(spark, rows):
    base = dt.datetime(2019, 1, 7, 10, 0)
    full = [
        (f"m{i}", f"a{i % 3}", t, z, None, base, True, None, None, None, None, None,
         base + dt.timedelta(days=i % 9), None, None, None)
        for i, (t, z) in enumerate(rows)
    ]
    return spark.createDataFrame(full, AS_READ)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TYPES, ZIPS), max_size=40))
def test_cleaning_keeps_rows_and_counts_add_up(spark, rows):
    raw = _meetings(spark, rows)
    feed = plan.clean_meetings(raw)
    assert feed.count() == len(rows)
    by_dept = plan.meetings_per_department(feed, None)
    assert (by_dept.agg(F.sum("count")).first()[0] or 0) == len(rows)
    doubled = plan.meetings_per_department(feed.unionByName(feed), None)
    single = {r.authorDept: r["count"] for r in by_dept.collect()}
    assert {r.authorDept: r["count"] for r in doubled.collect()} == {k: 2 * v for k, v in single.items()}
    bad = plan.zip_loss_counts(raw).first()
    assert bad.dept_null == bad.zip_missing + bad.zip_unparsable + bad.zip_out_of_range


def test_author_types_in_name_order_with_null_last(spark):
    rows = [("elected", "75001"), (None, "75001"), ("Citizen", "75001"), (" citizen", "75001"),
            ("citizen", "75001"), ("citizen", "01000")]
    got = plan.meetings_per_author_type(plan.clean_meetings(_meetings(spark, rows))).collect()
    assert [(r.authorType, r["count"]) for r in got] == [
        (" citizen", 1), ("Citizen", 1), ("citizen", 2), ("elected", 1), (None, 1)]
    folded = plan.meetings_per_author_type_normalized(plan.clean_meetings(_meetings(spark, rows)))
    assert sorted((r.authorType or "~", r["count"]) for r in folded.collect()) == [
        ("citizen", 4), ("elected", 1), ("~", 1)]


def test_tied_departments_by_code_with_null_last(spark):
    rows = [(None, "13001"), (None, "13002"), (None, "75001"), (None, "75002"),
            (None, "n/a"), (None, None), (None, "01000")]
    got = plan.meetings_per_department(plan.clean_meetings(_meetings(spark, rows))).collect()
    assert [(r.authorDept, r["count"]) for r in got] == [(13, 2), (75, 2), (None, 2), (1, 1)]


def test_quarantine_reasons(spark):
    base = dt.datetime(2019, 1, 7, 10, 0)
    # Made-up meeting rows, each breaking a different rule.
    rows = [
        ("ok", "a", None, "75001", None, base, True, base + dt.timedelta(hours=2), None, None, None,
         None, base, None, None, None),
        (None, None, None, "n/a", None, None, None, base - dt.timedelta(hours=1), None, None, None,
         None, base, None, None, None),
    ]
    got = plan.quarantine_meetings(spark.createDataFrame(rows, AS_READ)).collect()
    assert [r.reasons for r in got] == [
        ["missing_id", "missing_author", "missing_created", "end_before_start", "bad_zip"]]


def test_quarantine_splits_all_rows_between_two_tables(spark, tmp_path):
    ok = dt.datetime(2021, 1, 2)
    rows = [dict.fromkeys(AS_READ.fieldNames()) | {"id": str(i), "authorId": "a", "createdAt": ok, "startAt": ok} for i in range(5)]
    rows += [dict.fromkeys(AS_READ.fieldNames()) for _ in range(2)]
    raw = spark.createDataFrame([tuple(r[c] for c in AS_READ.fieldNames()) for r in rows], AS_READ)
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    assert plan.split_quarantine(raw, clean, bad) == (5, 2)
    assert spark.read.parquet(clean).count() == 5 and spark.read.parquet(bad).count() == 2


def test_merging_deliveries_in_any_split_gives_one_table(spark):
    at = lambda day: dt.datetime(2021, 1, day)
    blank = dict.fromkeys(AS_READ.fieldNames())
    rows = [blank | {"id": str(i % 4), "title": f"t{i}", "createdAt": at(1), "updatedAt": at(1 + i)} for i in range(12)]
    feed = spark.createDataFrame([tuple(r[c] for c in AS_READ.fieldNames()) for r in rows], AS_READ)
    want = sorted(r.title for r in plan.merge_versions(None, feed).collect())
    late = plan.merge_versions(None, feed.where("title > 't5'"))
    both = plan.merge_versions(plan.merge_versions(late, feed.where("title <= 't5'")), feed.where("title > 't5'"))
    assert want == sorted(r.title for r in both.collect()) == ["t10", "t11", "t8", "t9"]

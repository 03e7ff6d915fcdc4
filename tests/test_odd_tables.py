"""Jobs over the odd tables (NULLs, repeated rows and keys) keep their invariants."""

import pytest
from pyspark.sql import functions as F

from feedworks.jobs import fires, meetings, population, scores
from tests.compare import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _raw(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet")


def test_feed_keeps_every_row_and_counts_add_up(spark, odd):
    raw = _raw(spark, odd, "meetings")
    feed = meetings.meeting_feed(spark, odd)
    assert feed.count() == raw.count()
    by_dept = meetings.plan.meetings_per_department(feed, None)
    assert by_dept.agg(F.sum("count")).first()[0] == raw.count()
    normalized = meetings.meetings_per_author_type_normalized(spark, odd)
    assert normalized.agg(F.sum("count")).first()[0] == raw.count()
    loss = meetings.meeting_cleaning_loss(spark, odd).first()
    assert loss.dept_null == loss.zip_missing + loss.zip_unparsable + loss.zip_out_of_range


def test_latest_versions_one_row_per_id(spark, odd):
    latest = meetings.meetings_latest_version(spark, odd)
    ids = _raw(spark, odd, "meetings").where("id IS NOT NULL").select("id").distinct().count()
    assert latest.count() == ids == latest.select("id").distinct().count()


def test_detection_reports_count_each_detection_once(spark, odd):
    ids = (
        _raw(spark, odd, "viirs_detections").select("detection_id")
        .union(_raw(spark, odd, "modis_detections").select("detection_id")).distinct().count()
    )
    assert fires.fires_per_country(spark, odd).agg(F.sum("detections")).first()[0] == ids
    assert fires.fire_grid_cells(spark, odd).agg(F.sum("detections")).first()[0] == ids
    assert fires.fire_day_night_split(spark, odd).agg(F.sum("total")).first()[0] == ids
    assert fires.fire_datetime_assembly(spark, odd).count() == ids


def test_shares_cover_every_normalized_row(spark, odd):
    v = _raw(spark, odd, "viirs_detections").where(F.col("member").endswith(".csv")).count()
    shares = fires.viirs_confidence_shares(spark, odd)
    assert shares.agg(F.sum("count")).first()[0] == v
    assert abs(shares.agg(F.sum("pct")).first()[0] - 100) < 0.05 * shares.count()


def test_population_keeps_both_corsican_rows(spark, odd):
    feed = population.population_feed(spark, odd)
    assert feed.count() == _raw(spark, odd, "population_dept").count()
    assert "_c9" not in feed.columns


def test_upsert_keeps_one_row_per_key(spark, odd):
    up = scores.scores_upsert(spark, odd)
    keys = (
        _raw(spark, odd, "scores_current").select("id")
        .union(_raw(spark, odd, "scores_incoming").select("id")).distinct().count()
    )
    assert up.count() == keys == up.select("id").distinct().count()


def test_run_lengths_do_not_exceed_active_days(spark, odd):
    runs = fires.fire_cell_run_lengths(spark, odd)
    assert runs.where("longest_run > active_days OR longest_run < 1").count() == 0


def test_datetime_audit_agrees_in_utc(spark, odd):
    audit = fires.fire_datetime_audit(spark, odd)
    assert audit.where("NOT agrees").count() == 0
    assert audit.count() == fires.fire_datetime_assembly(spark, odd).count()


def test_upsert_rerun_changes_nothing(spark, odd):
    once = scores.scores_upsert(spark, odd)
    again = scores.plan.upserted(once, _raw(spark, odd, "scores_incoming"))
    assert sorted(again.collect()) == sorted(once.collect())

"""Physical plans: pruned scans, pushed filters, top-k, no Python and no pair-forming joins."""

import pytest

from feedworks.jobs import fires, meetings, population, scores
from feedworks.plans import meetings as meeting_plan
from tests.compare import data_dir


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_top_departments_use_top_k_over_a_pruned_scan(spark, base):
    plan = planned(meetings.meetings_per_department(spark, base))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<authorDept:int>" in plan


def test_export_filter_reaches_the_scan(spark, base):
    plan = planned(fires.viirs_confidence_shares(spark, base))
    assert "StringEndsWith(member,.csv)" in plan
    assert "ReadSchema: struct<confidence:string,member:string>" in plan


def test_shares_total_reuses_the_group_counts(spark, base):
    plan = executed_plan(fires.fires_per_country(spark, base))
    assert "ReusedExchange" in plan
    for bad in ("Window", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_detection_reports_read_only_needed_columns(spark, base):
    plan = planned(fires.fire_day_night_split(spark, base))
    assert "ReadSchema: struct<detection_id:bigint,daynight:string,country:string>" in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("job", [
    meetings.meeting_cleaning_loss, meetings.meetings_per_department_week,
    meetings.meetings_top_organizers, meetings.zip_to_department, population.population_check,
    fires.fire_grid_cells, fires.fires_month_over_month, fires.fire_cell_run_lengths,
    fires.confidence_distribution_compare, scores.scores_upsert, scores.scores_key_conflicts,
])
def test_reports_stay_in_the_jvm_without_pair_joins(spark, base, job):
    plan = planned(job(spark, base))
    for bad in ("Python", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_department_join_broadcasts_the_fixed_table(spark, base):
    plan = planned(meetings.meetings_department_enrich(spark, base))
    assert "BroadcastHashJoin" in plan


def _partial_before_shuffle(plan: str, partial: str) -> bool:
    """A partial aggregate appears below (after, in the text) an Exchange."""
    lines = plan.split("\n")
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    return any(partial in line for line in lines[first_exchange:])


def _latest(spark, base):
    raw = meetings.raw_meetings(spark, base)
    return meeting_plan.latest_versions(meeting_plan.clean_meetings(raw))


@pytest.mark.parametrize("build,partial", [
    (meetings.meetings_per_department, "partial_count"),
    (_latest, "partial_max_by"),
    (meetings.meetings_top_organizers, "HashAggregate(keys=[authorId"),
    (fires.fire_repeat_report, "partial_count"),
])
def test_hot_keys_are_combined_before_the_shuffle(spark, base, build, partial):
    assert _partial_before_shuffle(planned(build(spark, base)), partial)

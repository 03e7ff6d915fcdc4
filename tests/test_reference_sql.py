"""Each job's rows equal those of its reference SQL, run by DuckDB over the same tables."""

import pytest

from feedworks.jobs import fires, meetings, population, scores
from tests.compare import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "lenient_int_parse": (meetings.lenient_int_parse, meetings.LENIENT_INT_PARSE_SQL, False),
    "zip_to_department": (meetings.zip_to_department, meetings.ZIP_TO_DEPARTMENT_SQL, False),
    "meeting_feed": (meetings.meeting_feed, meetings.MEETING_FEED_SQL, False),
    "meetings_table_overwrite": (meetings.meetings_table_overwrite, meetings.MEETING_FEED_SQL, False),
    "meetings_per_department": (
        meetings.meetings_per_department, meetings.MEETINGS_PER_DEPARTMENT_SQL, True),
    "meetings_per_author_type": (
        meetings.meetings_per_author_type, meetings.MEETINGS_PER_AUTHOR_TYPE_SQL, True),
    "meetings_per_author_type_normalized": (
        meetings.meetings_per_author_type_normalized,
        meetings.MEETINGS_PER_AUTHOR_TYPE_NORMALIZED_SQL, False),
    "meetings_latest_version": (
        meetings.meetings_latest_version, meetings.MEETINGS_LATEST_VERSION_SQL, False),
    "meetings_enabled_by_department": (
        meetings.meetings_enabled_by_department, meetings.MEETINGS_ENABLED_BY_DEPARTMENT_SQL, False),
    "meetings_duration_stats": (
        meetings.meetings_duration_stats, meetings.MEETINGS_DURATION_STATS_SQL, False),
    "meetings_quarantine": (meetings.meetings_quarantine, meetings.MEETINGS_QUARANTINE_SQL, False),
    "meeting_cleaning_loss": (meetings.meeting_cleaning_loss, meetings.MEETING_CLEANING_LOSS_SQL, False),
    "meetings_per_department_week": (
        meetings.meetings_per_department_week, meetings.MEETINGS_PER_DEPARTMENT_WEEK_SQL, False),
    "meetings_top_organizers": (
        meetings.meetings_top_organizers, meetings.MEETINGS_TOP_ORGANIZERS_SQL, True),
    "meetings_department_enrich": (
        meetings.meetings_department_enrich, meetings.MEETINGS_DEPARTMENT_ENRICH_SQL, False),
    "meetings_version_history": (
        meetings.meetings_version_history, meetings.MEETINGS_VERSION_HISTORY_SQL, False),
    "fire_top_countries_daily": (
        fires.fire_top_countries_daily, fires.FIRE_TOP_COUNTRIES_DAILY_SQL, False),
    "meetings_per_region": (meetings.meetings_per_region, meetings.MEETINGS_PER_REGION_SQL, False),
    "meetings_per_100k_inhabitants": (
        meetings.meetings_per_100k_inhabitants, meetings.MEETINGS_PER_100K_INHABITANTS_SQL, False),
    "dept_code_recode": (population.dept_code_recode, population.DEPT_CODE_RECODE_SQL, False),
    "grouped_number_parse": (
        population.grouped_number_parse, population.GROUPED_NUMBER_PARSE_SQL, False),
    "population_feed": (population.population_feed, population.POPULATION_FEED_SQL, False),
    "population_region_totals": (
        population.population_region_totals, population.POPULATION_REGION_TOTALS_SQL, False),
    "population_region_shares": (
        population.population_region_shares, population.POPULATION_REGION_SHARES_SQL, False),
    "population_check": (population.population_check, population.POPULATION_CHECK_SQL, False),
    "modis_confidence_band": (fires.modis_confidence_band, fires.MODIS_CONFIDENCE_BAND_SQL, False),
    "modis_confidence_band_corrected": (
        fires.modis_confidence_band_corrected, fires.MODIS_CONFIDENCE_BAND_CORRECTED_SQL, False),
    "viirs_label_normalize": (fires.viirs_label_normalize, fires.VIIRS_LABEL_NORMALIZE_SQL, False),
    "fire_datetime_assembly": (fires.fire_datetime_assembly, fires.FIRE_DATETIME_ASSEMBLY_SQL, False),
    "viirs_confidence_shares": (
        fires.viirs_confidence_shares, fires.VIIRS_CONFIDENCE_SHARES_SQL, False),
    "modis_confidence_shares": (
        fires.modis_confidence_shares, fires.MODIS_CONFIDENCE_SHARES_SQL, False),
    "fire_confidence_shares_combined": (
        fires.fire_confidence_shares_combined, fires.FIRE_CONFIDENCE_SHARES_COMBINED_SQL, False),
    "confidence_distribution_compare": (
        fires.confidence_distribution_compare, fires.CONFIDENCE_DISTRIBUTION_COMPARE_SQL, False),
    "fires_per_country": (fires.fires_per_country, fires.FIRES_PER_COUNTRY_SQL, False),
    "fires_per_country_day": (fires.fires_per_country_day, fires.FIRES_PER_COUNTRY_DAY_SQL, False),
    "fire_daily_frp": (fires.fire_daily_frp, fires.FIRE_DAILY_FRP_SQL, False),
    "fire_grid_cells": (fires.fire_grid_cells, fires.FIRE_GRID_CELLS_SQL, False),
    "fire_day_night_split": (fires.fire_day_night_split, fires.FIRE_DAY_NIGHT_SPLIT_SQL, False),
    "fire_repeat_report": (fires.fire_repeat_report, fires.FIRE_REPEAT_REPORT_SQL, False),
    "viirs_dedup": (fires.viirs_dedup, fires.VIIRS_DEDUP_SQL, False),
    "fires_month_over_month": (fires.fires_month_over_month, fires.FIRES_MONTH_OVER_MONTH_SQL, False),
    "fire_event_clusters": (fires.fire_event_clusters, fires.FIRE_EVENT_CLUSTERS_SQL, False),
    "fire_event_summary": (fires.fire_event_summary, fires.FIRE_EVENT_SUMMARY_SQL, False),
    "fire_cell_run_lengths": (fires.fire_cell_run_lengths, fires.FIRE_CELL_RUN_LENGTHS_SQL, False),
    "catalog_score_overwrite": (scores.catalog_score_overwrite, scores.CATALOG_SCORE_OVERWRITE_SQL, False),
    "scores_key_conflicts": (scores.scores_key_conflicts, scores.SCORES_KEY_CONFLICTS_SQL, False),
    "scores_upsert": (scores.scores_upsert, scores.SCORES_UPSERT_SQL, False),
    "table_row_counts": (scores.table_row_counts, scores.TABLE_ROW_COUNTS_SQL, False),
}


@pytest.fixture(scope="module")
def sf001():
    base = data_dir("sf0.01")
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    base, con = sf001
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(con, sql), ordered=ordered)

"""Plan checks: Python runs only where bytes must be fetched or decoded, no
cartesian products, and filters and column choices reach the Parquet scan."""

import pytest

from tableworks.plans import (basics, crew, directory, games, gradebook, metro, pitching, prices, responses,
                              roster, storage)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
# Jobs that join a one-row aggregate (histogram bounds, period totals) to every row.
ONE_ROW_JOINS = {"era_histogram", "players_in_all_seasons", "answer_sheet_report", "indicator_flag",
                 "price_areas_in_all_periods"}

JOBS = [
    gradebook.student_totals_report, gradebook.major_averages_report, gradebook.item_type_totals_report,
    gradebook.state_test_averages_report, gradebook.students_without_grades_report, gradebook.item_averages_report,
    games.string_concat, games.team_wins_by_season, games.duplicate_row_count, games.season_points_report,
    roster.major_categories, roster.major_non_null_counts,
    pitching.answer_sheet_report, pitching.null_counts_report, pitching.era_histogram, pitching.era_age_shape,
    pitching.column_profile_report, pitching.approx_column_profile_report, pitching.approx_era_quantiles,
    pitching.players_in_all_seasons,
    crew.json_status_gate, crew.crew_completeness, crew.crew_membership_changes, crew.crew_stays,
    directory.venues_by_type_region, directory.json_array_records, directory.rest_paged_scan,
    prices.price_sector_averages, prices.price_areas_in_all_periods, prices.price_revisions,
    responses.response_errors, responses.ingest_completeness, metro.file_manifest,
    basics.inner_join, basics.star_join, basics.union_all, basics.indicator_flag, basics.head_rows,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan
    if job.__name__ not in ONE_ROW_JOINS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(gradebook.state_test_averages_for_major_report(spark, small_dir))
    assert "EqualTo(major,Data Science)" in plan
    assert "ReadSchema: struct<student_id:bigint,test1:int,test2:int,test3:int,final_exam:int>" in plan
    plan = _plan(pitching.clean_season_stats(spark.read.parquet(f"{small_dir}/pitching_seasons.parquet"), 2022, 2024))
    assert "GreaterThanOrEqual(season,2022)" in plan and "LessThanOrEqual(season,2024)" in plan


def test_python_only_where_bytes_are_decoded(spark, small_dir):
    assert "MapInPandas" in _plan(metro.candidates(spark.read.parquet(f"{small_dir}/landed_files.parquet")))
    assert "MapInPandas" not in _plan(storage.parquet_round_trip(spark, small_dir))

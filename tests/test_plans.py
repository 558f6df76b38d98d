"""Tests for scans and shuffles in query plans, and for job output on empty tables."""

from __future__ import annotations

import re

import pytest

from gridlake.operators.joins import build_range_filter
from gridlake.operators.profile import column_profile
from gridlake.plans.drivers import driver_win_rates
from gridlake.plans.loads import filter_by_season
from gridlake.plans.master import load_master
from gridlake.plans.profiling import podium_counts
from gridlake.plans.summaries import team_averages
from gridlake.registry import jobs
from gridlake.session import temporary_settings
from gridlake.sources.catalog import DATASET_KEYS, load_table
from gridlake.workspace import checkpointed, written
from tests.support import only_scalable_plans, physical_plan, write_tables


def get_scanned_columns(df):
    scans = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [{field.partition(":")[0] for field in scan.split(",")} for scan in scans]


def test_team_averages_scans_only_key_and_aggregated_columns(spark, small_dir):
    summary = team_averages(spark, small_dir)
    keys = {"team", "circuit"}.union(*DATASET_KEYS.values())
    assert set().union(*get_scanned_columns(summary)) == keys | {"position", "points"}
    assert "IsNotNull(position)" in physical_plan(summary)


def test_latest_result_selection_prunes_unused_columns(spark, small_dir):
    assert get_scanned_columns(driver_win_rates(spark, small_dir)) == [
        {"race_id", "driver_name", "published_at", "race_date", "position"}
    ]


def test_podium_counts_joins_only_duplicate_keys(spark, small_dir):
    plan = (
        podium_counts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert (
        plan.count("Join LeftOuter")
        == len(re.findall(r"Filter \(\w+#\d+L > 1\)", plan))
        == 5
    )


def test_season_and_race_range_filters_are_pushed_down(spark, small_dir):
    def get_pushed_filters(df):
        return re.search(r"PushedFilters: (.*)", physical_plan(df))[1]

    results = load_table(spark, small_dir, "race_results")
    assert "GreaterThanOrEqual(race_date,2024-01-01)" in get_pushed_filters(
        filter_by_season(results, 2024)
    )
    assert "IsNull(race_date)" in get_pushed_filters(filter_by_season(results, 0))
    in_ranges = build_range_filter(
        spark.sql("SELECT explode(array(5L, 9000L, 9001L)) AS id"), "id"
    )
    filters = get_pushed_filters(results.filter(in_ranges("race_id")))
    assert (
        "LessThanOrEqual(race_id,5)" in filters
        and "GreaterThanOrEqual(race_id,9000)" in filters
    )


@pytest.mark.parametrize("store", [checkpointed, written])
def test_cross_join_is_detected_in_materialized_step(spark, store):
    pairs = spark.range(2).toDF("a").crossJoin(spark.range(2))
    with only_scalable_plans(), pytest.raises(
        AssertionError, match="BroadcastNestedLoopJoin"
    ):
        store(pairs)


def test_column_profile_scans_table_once(spark, small_dir):
    assert (
        len(
            get_scanned_columns(
                column_profile(load_table(spark, small_dir, "race_results"))
            )
        )
        == 1
    )


def test_load_master_reuses_partitioning_without_forcing_broadcast(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(load_master(spark, small_dir))
    assert "Broadcast" not in plan
    # Each of the six tables is shuffled once by race. The circuit and career tables each need
    # three earlier shuffles, over only a few columns, to look up their race IDs.
    assert plan.count("hashpartitioning") == 6 + 2 * 3


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("bronze_ingest", 0),
        ("correlation_matrix", 49 * 49),
        ("driver_summary", 0),
        ("driver_team_effects", 0),
        ("driver_tiers", 0),
        ("join_coverage", 5),
        ("join_row_check", 7),
        ("numeric_describe", 49),
        ("podium_model_backtest", 0),
        ("standings_leakage_audit", 5),
        ("stream_current_results", 0),
        ("teammate_groups", 0),
        ("win_rate_forecast", 0),
    ],
)
def test_job_returns_expected_row_count_for_empty_tables(spark, tmp_path, name, n_rows):
    assert len(jobs()[name](spark, write_tables(tmp_path)).collect()) == n_rows

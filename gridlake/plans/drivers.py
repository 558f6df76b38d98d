"""Driver performance metrics: consistency, win rates, DNF ratios and teammate comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import derive
from gridlake.operators.distributions import describe_counts
from gridlake.operators.graphs import member_pairs
from gridlake.operators.sequences import Sequences
from gridlake.operators.summaries import summarize
from gridlake.plans.racing import (
    ENTRY_KEY,
    ON_PODIUM,
    SEASON,
    get_latest_entries,
    load_current_results,
    load_results_with_qualifying,
)
from gridlake.sources.catalog import load_table


def driver_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's spread of finishing positions and longest points streak."""
    race_results = load_table(spark, data_dir, "race_results")
    results = get_latest_entries(race_results).select(*ENTRY_KEY, "position", "points")

    # Gaps and islands: results in one streak share the same running count of non-scoring races.
    streak_groups = Sequences.of(race_results, ["driver_name"], "race_id").running(
        results, {"run": ("sum", "if(points > 0, 0, 1)")}, include_current=True
    )
    longest_streaks = (
        streak_groups.groupBy("driver_name", "run")
        .agg(*aliased_exprs(n_results="count(*)", streak="count_if(points > 0)"))
        .groupBy("driver_name")
        .agg(
            *aliased_exprs(
                n_results="sum(n_results)", longest_points_streak="max(streak)"
            )
        )
    )
    finish_counts = summarize(
        derive(results, value="position"), ["driver_name", "value"], n="count(*)"
    )
    finish_stats = describe_counts(finish_counts, ["driver_name"])
    return longest_streaks.join(finish_stats, "driver_name", "left").selectExpr(
        "driver_name",
        "n_results",
        "coalesce(n_values, 0) AS n_classified",
        "std AS std_finish",
        "p50 AS median_finish",
        "p75 - p25 AS iqr_finish",
        "longest_points_streak",
    )


def driver_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's win and podium rates per season, and cumulative career win rate."""
    season_stats = summarize(
        derive(load_current_results(spark, data_dir), season=SEASON),
        ["driver_name", "season"],
        entries="count(*)",
        wins="count_if(position = 1)",
        win_rate="count_if(position = 1) / count(*)",
        podium_rate=f"count_if({ON_PODIUM}) / count(*)",
    )
    # Window partitions stay small: one row per season, however many results a driver has.
    career_window = "OVER (PARTITION BY driver_name ORDER BY season)"
    return derive(
        season_stats,
        career_entries=f"sum(entries) {career_window}",
        career_win_rate=f"sum(wins) {career_window} / sum(entries) {career_window}",
    )


def dnf_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of starts that ended in a DNF per driver, team and circuit, and overall."""
    levels = "'driver', driver_name, 'team', team, 'circuit', circuit, 'all', 'all'"
    starts = (
        derive(
            load_current_results(spark, data_dir), status="upper(trim(finish_status))"
        )
        .filter("status != 'DNS'")
        .selectExpr(
            "*", "status = 'DNF' AS dnf", f"stack(4, {levels}) AS (level, name)"
        )
    )
    return summarize(
        starts,
        ["level", "name"],
        starts="count(*)",
        dnfs="count_if(dnf)",
        dnf_ratio="count_if(dnf) / count(*)",
        avg_laps_at_dnf="avg(if(dnf, laps_completed, NULL))",
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of two teammates beat the other, in qualifying and in the race."""
    entries = (
        load_results_with_qualifying(spark, data_dir)
        .filter("team IS NOT NULL")
        .select(*ENTRY_KEY, "team", "position", "qualifying_position")
    )
    return (
        member_pairs(entries, ["race_id", "team"], "driver_name")
        .groupBy(*aliased_exprs(driver_a="a.driver_name", driver_b="b.driver_name"))
        .agg(
            *aliased_exprs(
                n_races="count(*)",
                a_finished_ahead="count_if(a.position < b.position)",
                b_finished_ahead="count_if(b.position < a.position)",
                a_qualified_ahead="count_if(a.qualifying_position < b.qualifying_position)",
                b_qualified_ahead="count_if(b.qualifying_position < a.qualifying_position)",
            )
        )
    )

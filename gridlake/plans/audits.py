"""Reconciliation and consistency checks within and across records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import literal, aliased_exprs
from gridlake.functions.statistics import pearson
from gridlake.operators.columns import reindex_by_columns, nan_to_null
from gridlake.operators.joins import keyed_join, with_group_aggregates
from gridlake.operators.sequences import Sequences
from gridlake.operators.summaries import summarize
from gridlake.plans.racing import (
    ENTRY_KEY,
    ON_PODIUM,
    load_current_results,
    race_championships,
)
from gridlake.plans.standings import with_previous_standing
from gridlake.sources.catalog import load_table

TEAM_RACE_KEY = ["race_round", "constructor"]

# SQL expression for one result's contribution to each total in the driver standings.
RECOMPUTED_MEASURES = {
    "total_points": "points",
    "wins": "int(position = 1)",
    "podiums": f"int({ON_PODIUM})",
    "races_completed": "1",
}

# Maps each team total to the driver standings column that should sum to it.
TEAM_TOTALS = {
    "total_points": "total_points",
    "wins": "wins",
    "podiums": "podiums",
    "pole_positions": "pole_positions",
    "fastest_laps": "fastest_laps",
    "dnfs": "dnfs",
    "races_entered": "races_completed",
}

STANDING_FEATURES = ("position", "total_points", "wins", "podiums", "points_per_race")

# Rates are published to two decimals, so allow slightly more than the 0.005 rounding error.
RATE_TOLERANCE = 0.006

# Validation rules for career records. Each SQL condition is true when the rule is violated.
CAREER_RULES = {
    "too_many_titles": "championships > career_length_years",
    "wins_over_podiums": "race_wins > podiums",
    "podiums_over_starts": "podiums > estimated_race_starts",
    "wrong_length": "career_length_years != last_active_year - debut_year + 1",
    "wrong_win_rate": f"""abs(win_rate_percent
        - try_divide(100D * race_wins, estimated_race_starts)) > {RATE_TOLERANCE}D""",
    "wrong_podium_rate": f"""abs(podium_rate_percent
        - try_divide(100D * podiums, estimated_race_starts)) > {RATE_TOLERANCE}D""",
}


def driver_standings_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between official driver standings and totals recomputed from results."""
    results = load_current_results(spark, data_dir)
    increments = results.selectExpr(
        *ENTRY_KEY,
        *[f"{RECOMPUTED_MEASURES[name]} AS sum_{name}" for name in RECOMPUTED_MEASURES],
    )
    standings = load_table(spark, data_dir, "driver_standings").selectExpr(
        "race_round AS race_id",
        "driver_name",
        "true AS is_listed",
        *RECOMPUTED_MEASURES,
    )
    combined = increments.unionByName(standings, allowMissingColumns=True)
    entries = combined.groupBy(*ENTRY_KEY).agg(
        *aliased_exprs(
            **{
                name: f"max({name})"
                for name in combined.columns
                if name not in ENTRY_KEY
            }
        )
    )
    season_window = Sequences.of(
        load_table(spark, data_dir, "race_results"),
        ["championship_id", "driver_name"],
        "race_id",
    )
    recomputed = season_window.running(
        keyed_join(entries, race_championships(results), ["race_id"]),
        {
            f"sum_{name}": ("sum", f"coalesce(sum_{name}, 0)")
            for name in RECOMPUTED_MEASURES
        },
        include_current=True,
    )
    return (
        recomputed.filter("is_listed")
        .selectExpr(
            "race_id AS race_round",
            "driver_name",
            _unpivot_measures(RECOMPUTED_MEASURES, "recounted"),
        )
        .filter("published IS DISTINCT FROM recounted")
    )


def constructor_standings_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between a team's official totals and the sum of its drivers' totals."""
    sum_exprs = {
        f"sum_{team_col}": f"if(count({driver_col}) = count(*), sum({driver_col}), NULL)"
        for team_col, driver_col in TEAM_TOTALS.items()
    }
    driver_totals = (
        load_table(spark, data_dir, "driver_standings")
        .selectExpr(
            "race_round", "team AS constructor", "driver_name", *TEAM_TOTALS.values()
        )
        .distinct()
        .groupBy(*TEAM_RACE_KEY)
        .agg(*aliased_exprs(n_drivers="count(*)", **sum_exprs))
    )
    return (
        load_table(spark, data_dir, "constructor_standings")
        .select(*TEAM_RACE_KEY, *TEAM_TOTALS)
        .distinct()
        .join(driver_totals, TEAM_RACE_KEY)
        .selectExpr(
            *TEAM_RACE_KEY, _unpivot_measures(TEAM_TOTALS, "drivers_sum"), "n_drivers"
        )
        .filter("published != drivers_sum")
    )


def _unpivot_measures(measures: Mapping[str, str], sum_alias: str) -> str:
    """Return a SQL expression that unpivots each measure's published value and sum into a row."""
    stack_args = ", ".join(f"{literal(name)}, {name}, sum_{name}" for name in measures)
    return f"stack({len(measures)}, {stack_args}) AS (measure, published, {sum_alias})"


def standings_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage of the podium label into the post-race standings features.

    A feature leaks the target if its change over the race correlates with the label.
    """
    race_results = load_table(spark, data_dir, "race_results")
    standings = nan_to_null(load_table(spark, data_dir, "driver_standings")).select(
        "race_round", "driver_name", *STANDING_FEATURES
    )
    post_race_standings = standings.distinct().selectExpr(
        "race_round AS race_id",
        "driver_name",
        f"struct({', '.join(STANDING_FEATURES)}) AS same",
    )
    results = (
        load_current_results(spark, data_dir)
        .filter("position IS NOT NULL")
        .selectExpr(*ENTRY_KEY, "championship_id", f"double({ON_PODIUM}) AS label")
        .join(post_race_standings, ENTRY_KEY)
    )
    joined = with_previous_standing(
        results, race_results, standings, "driver_name", "previous"
    )

    stack_args = ", ".join(
        f"{column_no}, double(same.{name}), double(previous.{name})"
        for column_no, name in enumerate(STANDING_FEATURES)
    )
    features = joined.selectExpr(
        "label",
        f"stack({len(STANDING_FEATURES)}, {stack_args}) AS (column_no, after, before)",
    )
    correlations = summarize(
        features.dropna(),
        ["column_no"],
        n_rows="count(*)",
        corr_same=pearson("label", "after"),
        corr_previous=pearson("label", "before"),
        corr_change=pearson("label", "after - before"),
    )
    report = reindex_by_columns(correlations, STANDING_FEATURES, n_rows=0).drop(
        "column_no"
    )
    return report.withColumnRenamed("column_name", "feature")


def career_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag impossible career totals. A rule passes if any of its inputs is missing."""
    violation_exprs = ", ".join(
        f"if({condition}, {literal(rule)}, NULL)"
        for rule, condition in CAREER_RULES.items()
    )
    return (
        nan_to_null(load_table(spark, data_dir, "historical_drivers"))
        .selectExpr("driver_name", f"explode(array({violation_exprs})) AS rule")
        .filter("rule IS NOT NULL")
        .groupBy("driver_name", "rule")
        .agg(*aliased_exprs(n_rows="count(*)"))
    )


def race_classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each race's positions are consecutive from 1, with no gaps or duplicates."""
    position_counts = (
        load_current_results(spark, data_dir)
        .groupBy("race_id", "position")
        .agg(*aliased_exprs(holders="count(*)", points="sum(points)"))
    )
    aggs = {
        "n_entries": "sum(holders)",
        "n_classified": "sum(if(position IS NULL, 0, holders))",
        "n_shared": "count_if(position IS NOT NULL AND holders > 1)",
        "n_podiums": f"sum(if({ON_PODIUM}, holders, 0))",
        "sum_points": "coalesce(sum(points), 0)",
    }
    return (
        with_group_aggregates(position_counts, ["race_id"], **aggs)
        .groupBy("race_id", *aggs)
        .agg(
            *aliased_exprs(
                n_gaps="n_classified - count_if(position BETWEEN 1 AND n_classified)"
            )
        )
        .selectExpr(
            "race_id",
            "n_entries",
            "n_classified",
            "n_shared",
            "n_gaps",
            "n_podiums",
            "sum_points",
            "n_classified > 0 AND n_gaps = 0 AS ok",
        )
    )


def lineup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's listed line-up with the drivers who raced for it."""
    standings = load_table(spark, data_dir, "constructor_standings")
    lineups = standings.filter("driver_lineup IS NOT NULL")
    listed = (
        lineups.selectExpr(*TEAM_RACE_KEY, "explode(split(driver_lineup, '/')) AS name")
        .selectExpr(*TEAM_RACE_KEY, "trim(name) AS driver_name", "true AS is_listed")
        .filter("driver_name != ''")
    )
    raced = load_current_results(spark, data_dir).selectExpr(
        "race_id AS race_round",
        "team AS constructor",
        "trim(driver_name) AS driver_name",
        "false AS is_listed",
    )
    side_expr = """CASE WHEN every(is_listed) THEN 'listed_only'
                   WHEN NOT any(is_listed) THEN 'raced_only' END"""
    drivers = (
        listed.unionByName(raced)
        .groupBy(*TEAM_RACE_KEY, "driver_name")
        .agg(*aliased_exprs(side=side_expr))
    )
    common_keys = lineups.select(*TEAM_RACE_KEY).intersect(
        raced.select(*TEAM_RACE_KEY).distinct()
    )
    return keyed_join(drivers.filter("side IS NOT NULL"), common_keys, TEAM_RACE_KEY)

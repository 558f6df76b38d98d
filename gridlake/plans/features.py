"""Model features. Lookback features use only races with a lower id or an earlier date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, count

from gridlake.functions.expressions import aliased_exprs
from gridlake.functions.lap_times import parse_lap_time_millis
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join
from gridlake.operators.sequences import Sequences
from gridlake.operators.summaries import summarize
from gridlake.plans.racing import (
    ENTRY_KEY,
    ON_PODIUM,
    get_latest_entries,
    load_current_results,
    load_results_with_qualifying,
)
from gridlake.sources.catalog import load_table
from gridlake.workspace import checkpointed

FORM_RACES = 5
TEAM_FORM_DAYS = 90


def with_form(
    results: DataFrame, sequences: Sequences, **aggregates: Column
) -> DataFrame:
    """Add rolling aggregates over the five results preceding each result."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-FORM_RACES, -1)
        return {
            name: aggregate.over(lookback_window)
            for name, aggregate in aggregates.items()
        }

    return sequences.nearby(results, FORM_RACES, build_rolling_columns)


def aggregate_prior_races(
    results: DataFrame, sequences: Sequences, **aggregates: str
) -> DataFrame:
    """Compute additive SQL aggregates per key and race, over the key's results in earlier races.

    Results are pre-aggregated per race, which prevents leakage between results of the same race.
    """
    race_totals = summarize(results, [*sequences.keys, "race_id"], **aggregates)
    return sequences.running(
        race_totals, {name: ("sum", name) for name in aggregates}, include_current=False
    )


def driver_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each result, compute the driver's rolling averages over the previous five races."""
    by_driver = Sequences.of(
        load_table(spark, data_dir, "race_results"), ["driver_name"], "race_id"
    )
    aggregates = {
        "n_previous": count("*"),
        "form_finish": avg("position"),
        "form_qualifying": avg("qualifying_position"),
        "form_points": avg("points"),
    }
    results = load_results_with_qualifying(spark, data_dir)
    return with_form(results, by_driver, **aggregates).select(*ENTRY_KEY, *aggregates)


def qualifying_delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive pace gaps from the qualifying times, and the places gained in the race."""
    qualifying_versions = load_table(spark, data_dir, "qualifying_results").select(
        *ENTRY_KEY,
        "published_at",
        "team",
        "qualifying_position",
        *aliased_exprs(
            q1=parse_lap_time_millis("q1_time"),
            q2=parse_lap_time_millis("q2_time"),
            q3=parse_lap_time_millis("q3_time"),
        ),
    )
    laps = checkpointed(
        derive(get_latest_entries(qualifying_versions), best="least(q1, q2, q3)")
    )
    fastest_laps = laps.groupBy("race_id").agg(*aliased_exprs(fastest="min(best)"))
    # Spark applies the top-2 limit before the shuffle, however many cars a team has.
    ranked_laps = derive(
        laps.filter("best IS NOT NULL"),
        rank="row_number() OVER (PARTITION BY race_id, team ORDER BY best)",
    )
    team_best_laps = summarize(
        ranked_laps.filter("rank <= 2"),
        ["race_id", "team"],
        team_best="min(best)",
        team_second="max(if(rank = 2, best, NULL))",
    )
    results = load_current_results(spark, data_dir).select(*ENTRY_KEY, "position")
    entries = keyed_join(
        laps.join(results, ENTRY_KEY, "left"), fastest_laps, ["race_id"]
    )
    return keyed_join(entries, team_best_laps, ["race_id", "team"], "left").selectExpr(
        *ENTRY_KEY,
        """CASE WHEN q3 IS NOT NULL THEN 3L WHEN q2 IS NOT NULL THEN 2L
                WHEN q1 IS NOT NULL THEN 1L ELSE 0L END AS last_session""",
        "q1 - best AS gain_ms",
        "100D * (best - fastest) / fastest AS gap_pct",
        "best - if(best = team_best, team_second, team_best) AS teammate_gap_ms",
        "qualifying_position - position AS grid_to_finish_delta",
    )


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form on every race day from its results in the previous 90 days.

    A driver's daily totals are added to the team's running totals the next day and subtracted once
    they expire. Every window partition has at most one row per calendar day, regardless of
    team size, and no set of distinct drivers is ever materialized.
    """
    aggregates = {
        "n_results": "count(*)",
        "n_podiums": f"count_if({ON_PODIUM})",
        "n_positions": "count(position)",
        "positions": "sum(position)",
        "n_points": "count(points)",
        "points": "sum(points)",
    }
    results = derive(load_current_results(spark, data_dir), day="unix_date(race_date)")
    driver_daily_totals = derive(
        summarize(results, ["team", "driver_name", "day"], **aggregates),
        next_day="lead(day) OVER (PARTITION BY team, driver_name ORDER BY day)",
    )
    # Count a driver until the results expire or the driver's next race day supersedes them.
    deltas = driver_daily_totals.selectExpr(
        "team",
        *aggregates,
        f"""stack(4,
            day, 0, 0,
            day + 1, 1, 1,
            day + {TEAM_FORM_DAYS} + 1, -1, 0,
            least(day + {TEAM_FORM_DAYS}, next_day) + 1, 0, -1) AS (day, sign, drivers)""",
    )
    daily_deltas = deltas.groupBy("team", "day").agg(
        *aliased_exprs(
            is_race_day="any(sign = 0 AND drivers = 0)",
            n_drivers="sum(drivers)",
            **{name: f"sum(sign * {name})" for name in aggregates},
        )
    )
    running_totals = {
        name: f"sum({name}) OVER (PARTITION BY team ORDER BY day)"
        for name in ("n_drivers", *aggregates)
    }
    return (
        derive(daily_deltas, **running_totals)
        .filter("is_race_day")
        .selectExpr(
            "team",
            "date_from_unix_date(day) AS race_date",
            "n_results",
            "n_podiums",
            "n_drivers",
            "try_divide(positions, n_positions) AS avg_finish",
            "try_divide(points, n_points) AS avg_points",
        )
    )


def circuit_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each result, derive the driver's circuit history and the circuit's mean position change."""
    race_results = load_table(spark, data_dir, "race_results")
    results = load_results_with_qualifying(spark, data_dir).filter(
        "circuit IS NOT NULL"
    )
    position_change = "abs(qualifying_position - position)"
    by_circuit, by_circuit_driver = Sequences.of_each(
        race_results, [["circuit"], ["circuit", "driver_name"]], "race_id"
    )
    circuit_history = aggregate_prior_races(
        results,
        by_circuit,
        n_results="count(*)",
        n_swings=f"count({position_change})",
        swings=f"sum({position_change})",
    )
    driver_history = by_circuit_driver.running(
        results.select(*ENTRY_KEY, "circuit", "position"),
        {
            "n_visits": ("sum", "1"),
            "n_positions": ("sum", "int(position IS NOT NULL)"),
            "positions": ("sum", "position"),
        },
        include_current=False,
    )
    return keyed_join(
        driver_history, circuit_history, ["circuit", "race_id"]
    ).selectExpr(
        *ENTRY_KEY,
        "circuit",
        "coalesce(n_results, 0) AS circuit_results",
        "try_divide(swings, n_swings) AS circuit_avg_swing",
        "coalesce(n_visits, 0) AS driver_visits",
        "try_divide(positions, n_positions) AS driver_avg_finish",
    )

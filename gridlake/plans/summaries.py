"""Driver, team and circuit rankings aggregated from the master table.

Averages are computed over master rows, so ``races`` counts rows rather than distinct races.
``copies`` is a SQL expression for each row's weight, i.e. the number of rows it represents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.columns import derive
from gridlake.operators.ordering import (
    row_number_expr,
    sort_by_metric,
    with_global_row_number,
)
from gridlake.operators.summaries import summarize, weighted_count, weighted_mean
from gridlake.plans.master import COPIES, load_weighted_results, with_places_gained

TOP_DRIVERS = 10


def drivers_by_finish(master: DataFrame, copies: str = "1L") -> DataFrame:
    """Compute per-driver averages, sorted by average finishing position (best first)."""
    driver_stats = summarize(
        master,
        ["driver_name"],
        avg_finish=weighted_mean("position", copies),
        avg_qualifying=weighted_mean("qualifying_position", copies),
        podium_rate=weighted_mean("is_podium", copies),
        avg_points=weighted_mean("points", copies),
        races=weighted_count("race_id IS NOT NULL", copies),
    )
    return sort_by_metric(driver_stats, "avg_finish", ["driver_name"])


def teams_by_points(master: DataFrame, copies: str = "1L") -> DataFrame:
    """Compute each team's per-car averages, sorted by average points descending."""
    team_stats = summarize(
        master,
        ["team"],
        avg_finish=weighted_mean("position", copies),
        avg_points=weighted_mean("points", copies),
        podium_rate=weighted_mean("is_podium", copies),
    )
    return sort_by_metric(team_stats, "avg_points", ["team"], descending=True)


def circuits_by_overtakes(master: DataFrame, copies: str = "1L") -> DataFrame:
    """Compute per-circuit averages, sorted by places gained from the grid descending."""
    circuit_stats = summarize(
        with_places_gained(master),
        ["circuit"],
        avg_finish=weighted_mean("position", copies),
        avg_overtakes=weighted_mean("grid_to_finish_delta", copies),
        races=weighted_count("race_id IS NOT NULL", copies),
    )
    return sort_by_metric(circuit_stats, "avg_overtakes", ["circuit"], descending=True)


def driver_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver averages sorted by average finishing position."""
    return drivers_by_finish(load_weighted_results(spark, data_dir, grid=True), COPIES)


def team_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team averages sorted by average points."""
    return teams_by_points(load_weighted_results(spark, data_dir), COPIES)


def circuit_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return circuit averages sorted by average places gained."""
    return circuits_by_overtakes(
        load_weighted_results(spark, data_dir, grid=True), COPIES
    )


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by average finishing position."""
    return with_global_row_number(driver_averages(spark, data_dir))


def constructor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by average points per entry."""
    return with_global_row_number(team_averages(spark, data_dir))


def circuit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank circuits by average places gained between grid and finish."""
    return with_global_row_number(circuit_averages(spark, data_dir))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten drivers by average finishing position, avoiding a full sort."""
    top_df = driver_averages(spark, data_dir).limit(TOP_DRIVERS)
    return derive(top_df, place=row_number_expr("avg_finish, driver_name"))

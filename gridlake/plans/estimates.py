"""Approximate profiling checks that trade a small, known error for a much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import sketches
from gridlake.operators.columns import derive
from gridlake.operators.profile import run_check_per_table
from gridlake.operators.summaries import summarize
from gridlake.plans.master import load_master, with_places_gained
from gridlake.plans.racing import SEASON
from gridlake.sources.catalog import load_datasets, load_table
from gridlake.sources.layer import Layer
from gridlake.workspace import output_folder

PERCENTILES = (1, 25, 50, 75, 99)
HOT_KEY_MIN_SHARE = 0.005


def circuit_driver_sketches(race_results: DataFrame) -> DataFrame:
    """Build an HLL sketch of drivers per circuit and season. A new season only appends rows."""
    return summarize(
        derive(race_results.filter("driver_name IS NOT NULL"), season=SEASON),
        ["circuit", "season"],
        n_rows="count(*)",
        drivers=sketches.distinct_sketch("driver_name"),
    )


def drivers_to_date(circuit_sketches: DataFrame) -> DataFrame:
    """Estimate each circuit's per-season and cumulative distinct drivers from sketches alone."""
    cumulative_sketch = (
        "hll_union_agg(drivers) OVER (PARTITION BY circuit ORDER BY season)"
    )
    return circuit_sketches.selectExpr(
        "circuit",
        "season",
        "n_rows",
        "hll_sketch_estimate(drivers) AS season_drivers",
        f"hll_sketch_estimate({cumulative_sketch}) AS drivers_to_date",
    )


def approx_circuit_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per circuit and season, then estimate distinct drivers from the sketches."""
    circuit_sketches = circuit_driver_sketches(
        load_table(spark, data_dir, "race_results")
    )
    layer = Layer(spark, output_folder(spark, "sketches"))
    return drivers_to_date(layer.save("circuit_drivers", circuit_sketches))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the six datasets."""
    return run_check_per_table(
        load_datasets(spark, data_dir), sketches.approx_cardinality
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of every numeric column in the master table."""
    return sketches.approx_quantiles(
        with_places_gained(load_master(spark, data_dir)), PERCENTILES
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the circuits, teams and driver names that account for at least 0.5% of the results."""
    race_results = load_table(spark, data_dir, "race_results")
    return sketches.frequent_values(
        race_results, ["circuit", "team", "driver_name"], HOT_KEY_MIN_SHARE
    )

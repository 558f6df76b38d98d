"""Individual pipeline steps that can be run in isolation to inspect their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.columns import (
    drop_columns,
    select_columns,
    nan_to_null,
    numeric_columns,
)
from gridlake.operators.joins import left_join
from gridlake.operators.ordering import head_rows, sort_by_metric
from gridlake.plans.master import (
    PLACES_GAINED,
    filter_classified,
    join_lookups,
    load_master,
    with_label,
    with_places_gained,
    with_race_round,
)
from gridlake.plans.racing import ENTRY_KEY
from gridlake.plans.silver import clean_dataset, fill_knock_out_times
from gridlake.sources.catalog import load_table
from gridlake.sources.layer import Layer
from gridlake.workspace import output_folder

PREVIEW_ROWS = 3

# Free-text and metadata columns excluded from the results sheet.
ADMINISTRATIVE_COLUMNS = ("steward_notes", "published_at", "file_id")


def stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw race results."""
    return load_table(spark, data_dir, "race_results")


def results_saved_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results to a layer as Parquet and read them back."""
    layer = Layer(spark, output_folder(spark, "layer"))
    return layer.save("race_results", stored_results(spark, data_dir))


def standings_saved_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team standings to a layer as CSV and read them back."""
    layer = Layer(spark, output_folder(spark, "layer"))
    name = "constructor_standings"
    return layer.save(name, load_table(spark, data_dir, name), "csv")


def qualifying_with_filled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in a placeholder time for the knockout sessions that drivers did not reach."""
    return fill_knock_out_times(
        nan_to_null(load_table(spark, data_dir, "qualifying_results"))
    )


def results_with_race_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standings join key, ``race_round``, to the results."""
    return with_race_round(stored_results(spark, data_dir))


def labelled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the podium label to every result, treating a null position as non-podium."""
    return with_label(stored_results(spark, data_dir))


def classified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the results that have no position."""
    return filter_classified(stored_results(spark, data_dir))


def results_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the administrative columns from the results, if present."""
    return drop_columns(stored_results(spark, data_dir), ADMINISTRATIVE_COLUMNS)


def results_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the results by points in descending order, nulls last."""
    return sort_by_metric(
        results_sheet(spark, data_dir), "points", ENTRY_KEY, descending=True
    )


def results_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three results, ordered by race and position."""
    order_by = ["race_id", "position", "driver_name", "published_at"]
    return head_rows(stored_results(spark, data_dir), PREVIEW_ROWS, order_by)


def results_with_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join qualifying, which has the same grain as the results."""
    return _join_results_with(spark, data_dir, "qualifying_results")


def results_with_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join circuit metadata, keeping the join key columns from both sides."""
    return _join_results_with(spark, data_dir, "circuits_metadata")


def results_with_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each driver's post-race standing."""
    return _join_results_with(spark, data_dir, "driver_standings")


def results_with_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's post-race standing."""
    return _join_results_with(spark, data_dir, "constructor_standings")


def results_with_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join career totals, which are missing for many drivers."""
    return _join_results_with(spark, data_dir, "historical_drivers")


def standings_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join driver standings to team standings, adding suffixes to overlapping column names."""
    drivers = nan_to_null(load_table(spark, data_dir, "driver_standings"))
    teams = load_table(spark, data_dir, "constructor_standings")
    join_keys = {"race_round": "race_round", "team": "constructor"}
    return left_join(drivers, teams, join_keys, ("_driver", "_team"))


def places_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the places gained from grid to finish for each result."""
    results = with_places_gained(results_with_qualifying(spark, data_dir))
    return select_columns(
        results, [*ENTRY_KEY, "qualifying_position", "position", PLACES_GAINED]
    )


def numeric_master_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the master table."""
    master = load_master(spark, data_dir)
    return select_columns(master, numeric_columns(master))


def _join_results_with(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    lookup = clean_dataset(dataset, load_table(spark, data_dir, dataset))
    return join_lookups(stored_results(spark, data_dir), {dataset: lookup})

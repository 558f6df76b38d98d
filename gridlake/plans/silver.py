"""Silver layer: the six datasets with standardized column names and missing values as null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.columns import (
    fill_missing,
    nan_to_null,
    try_cast_columns,
    standardize_columns,
)
from gridlake.sources.catalog import DATASETS
from gridlake.sources.layer import Layer
from gridlake.workspace import output_folder

# Placeholder time for a knockout session that the driver did not reach.
MISSING_TIME_PLACEHOLDER = "00:00.000"
KNOCK_OUT_TIMES = ("q2_time", "q3_time")

# Used in gold joins and arithmetic, so a malformed source value must not leave them as strings.
WHOLE_NUMBER_COLUMNS = (
    "race_id",
    "race_round",
    "position",
    "qualifying_position",
    "points",
)

# Gold joins on or fills these, and they are inferred as numeric when empty in the source data.
TEXT_COLUMNS = (
    "driver_name",
    "team",
    "constructor",
    "circuit",
    "circuit_name",
    *KNOCK_OUT_TIMES,
)

REQUIRED_TYPES = {
    **dict.fromkeys(WHOLE_NUMBER_COLUMNS, "bigint"),
    **dict.fromkeys(TEXT_COLUMNS, "string"),
}


def fill_knock_out_times(
    qualifying_results: DataFrame, fill_value: str = MISSING_TIME_PLACEHOLDER
) -> DataFrame:
    """Fill missing Q2 and Q3 times to mark sessions not reached. Missing Q1 times stay null."""
    return fill_missing(qualifying_results, dict.fromkeys(KNOCK_OUT_TIMES, fill_value))


def clean_dataset(name: str, table: DataFrame) -> DataFrame:
    """Clean a bronze table for the silver layer. This is idempotent and preserves all rows."""
    cleaned = try_cast_columns(nan_to_null(standardize_columns(table)), REQUIRED_TYPES)
    return fill_knock_out_times(cleaned) if name == "qualifying_results" else cleaned


def clean_datasets(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the bronze tables and return them keyed by dataset name."""
    return {name: clean_dataset(name, table) for name, table in bronze.items()}


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the six datasets, write them to the silver layer and return the qualifying table."""
    bronze = Layer(spark, data_dir, foreign=True)
    silver = Layer(spark, output_folder(spark))
    saved_tables = silver.save_all(
        clean_datasets({name: bronze.load(name) for name in DATASETS})
    )
    return saved_tables["qualifying_results"]

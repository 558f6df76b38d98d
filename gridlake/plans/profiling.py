"""Data quality checks for the six datasets and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.models.training import HELD_OUT_SEASON
from gridlake.operators import distributions, profile, summaries
from gridlake.operators.columns import derive
from gridlake.operators.drift import build_drift_report
from gridlake.plans.master import (
    COPIES,
    JOIN_KEY,
    LABEL,
    MASTER,
    build_master,
    load_master,
    load_weighted_results,
    with_places_gained,
)
from gridlake.plans.racing import ALLOWED_RANGES, ENTRY_KEY, SEASON, SEASON_OR_ZERO
from gridlake.sources.catalog import DATASET_KEYS, load_datasets

HISTOGRAM_BINS = 20


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of every dataset and of the master table."""
    datasets = load_datasets(spark, data_dir)
    n_cols = len(
        build_master({name: table.limit(0) for name, table in datasets.items()}).columns
    )
    shapes = {name: profile.shape(table) for name, table in datasets.items()}
    shapes[MASTER] = load_weighted_results(spark, data_dir).selectExpr(
        f"coalesce(sum({COPIES}), 0) AS n_rows", f"{n_cols}L AS n_columns"
    )
    return profile.union_reports(shapes)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each master column with its data type, non-null count and exact distinct count."""
    column_stats = profile.column_profile(load_master(spark, data_dir))
    return column_stats.select(
        "ordinal", "column_name", "data_type", "n_non_null", "n_distinct"
    )


def master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the master table, excluding first occurrences."""
    return profile.duplicate_rows(load_master(spark, data_dir), JOIN_KEY).select(
        "n_duplicates"
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in every dataset and in the master table."""
    source_report = profile.run_check_per_table(
        load_datasets(spark, data_dir), profile.duplicate_rows
    )
    master_report = profile.duplicate_rows(load_master(spark, data_dir), JOIN_KEY)
    return source_report.unionByName(profile.union_reports({MASTER: master_report}))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing values, to distinguish source nulls from join-introduced nulls."""
    master = load_master(spark, data_dir, gaps_only=True)
    tables = {**load_datasets(spark, data_dir), MASTER: master}
    return profile.run_check_per_table(tables, profile.missing_report)


def key_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct races and distinct drivers in the master table."""
    key_stats = profile.column_profile(
        load_weighted_results(spark, data_dir), ENTRY_KEY
    )
    return key_stats.select("column_name", "n_distinct")


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in every table with a histogram of rows per key."""
    reports = {
        name: profile.key_multiplicity(table, DATASET_KEYS[name])
        for name, table in load_datasets(spark, data_dir).items()
    }
    results = load_weighted_results(spark, data_dir)
    reports[MASTER] = profile.key_multiplicity(results, ENTRY_KEY, COPIES)
    return profile.union_reports(reports)


def position_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of the finishing and qualifying positions."""
    results = load_weighted_results(spark, data_dir, grid=True)
    return profile.value_ranges(results, ["position", "qualifying_position"])


def domain_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate positions and points against their allowed ranges, per season."""
    results = derive(
        load_weighted_results(spark, data_dir, grid=True), season=SEASON_OR_ZERO
    )
    return profile.range_check(results, ALLOWED_RANGES, ["season"], COPIES)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each master column between the training seasons and 2024."""
    dated_rows = with_places_gained(load_master(spark, data_dir)).filter(
        "race_date IS NOT NULL"
    )
    return build_drift_report(dated_rows, f"{SEASON} >= {HELD_OUT_SEASON}")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of every numeric column."""
    return distributions.describe(with_places_gained(load_master(spark, data_dir)))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for every numeric column."""
    master = with_places_gained(load_master(spark, data_dir))
    return distributions.histograms(master, HISTOGRAM_BINS)


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank string columns by cardinality to detect identifiers and dominant values."""
    return profile.categorical_cardinality(load_master(spark, data_dir))


def podium_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the podium and non-podium rows in the master table."""
    return summaries.class_counts(load_weighted_results(spark, data_dir), LABEL, COPIES)


def podium_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of podium and non-podium rows in the master table."""
    results = load_weighted_results(spark, data_dir)
    return summaries.class_shares(results, LABEL, copies=COPIES).drop("n_rows")


def podium_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the podium label, overall and per season."""
    scope_expr = f"explode(array('all', coalesce(string({SEASON}), 'unknown')))"
    results = derive(load_weighted_results(spark, data_dir), scope=scope_expr)
    return summaries.class_shares(results, LABEL, ["scope"], COPIES)

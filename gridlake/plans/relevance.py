"""Feature relevance to the podium label, and redundancy between master columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import columns, correlation, information
from gridlake.operators.ordering import row_number_expr
from gridlake.plans.master import LABEL, STANDINGS, load_master, with_places_gained
from gridlake.plans.silver import clean_datasets
from gridlake.plans.standings import build_pre_race_master
from gridlake.sources.catalog import DATASET_KEYS, load_datasets

REDUNDANT_CORRELATION = 0.9

OUTCOMES = ("position", "points", "laps_completed")
IDENTIFIERS = (
    "race_id",
    "race_round",
    "championship_id",
    "car_number",
    "car_number_qual",
)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features, with nulls filled with zero, and the podium label."""
    return columns.build_feature_matrix(_features(spark, data_dir), LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return correlation.correlation_matrix(_features(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by correlation with the label (descending) and position (ascending)."""
    matrix = correlation_matrix(spark, data_dir)
    scores = correlation.target_correlation(matrix, [LABEL, "position"])
    order_by = f"if(target = '{LABEL}', -corr, corr) NULLS LAST, column_name"
    return columns.derive(scores, place=row_number_expr(order_by, within="target"))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's rank correlation with the finishing position."""
    return correlation.rank_correlation(_features(spark, data_dir), "position")


def redundant_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated features so that one can be selected from each group."""
    matrix = correlation.correlation_matrix(_features(spark, data_dir), exclude=[LABEL])
    return correlation.find_redundant_groups(matrix, REDUNDANT_CORRELATION)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their mutual information with the podium label."""
    return information.mutual_information(_features(spark, data_dir), LABEL)


def pre_race_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank only pre-race features by mutual information, since outcome columns would dominate."""
    silver = clean_datasets(load_datasets(spark, data_dir))
    # Only numeric columns are scored; drop strings to avoid shuffling them twice and writing them.
    for name in STANDINGS:
        string_cols = columns.text_columns(silver[name], exclude=DATASET_KEYS[name])
        silver[name] = columns.drop_columns(silver[name], string_cols)
    master = build_pre_race_master(silver)
    # Career totals are a snapshot from the end of 2024, so they also leak the race outcome.
    career_cols = master.columns[master.columns.index("last_active_year") :]
    return information.mutual_information(
        master, LABEL, {*OUTCOMES, *IDENTIFIERS, *career_cols}
    )


def categorical_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the string columns by their mutual information with the podium label."""
    master = load_master(spark, data_dir)
    return information.categorical_mutual_information(master, LABEL, classes=(0, 1))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_places_gained(load_master(spark, data_dir))

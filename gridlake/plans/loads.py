"""Load race results into tables and export them as CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join
from gridlake.operators.skew import repeat_rows, repartition_if_small
from gridlake.plans.racing import (
    ENTRY_KEY,
    SEASON_OR_ZERO,
    get_latest_entries,
    in_range,
)
from gridlake.sources import files
from gridlake.sources.catalog import load_table
from gridlake.sources.csv_files import read_written_csv, write_csv
from gridlake.sources.layer import Layer
from gridlake.workspace import checkpointed, output_folder

RELOADED_SEASON = 2024

VERDICT_EXPR = f"""CASE
    WHEN driver_name IS NULL THEN 'no_driver'
    WHEN published_at < last_published THEN 'superseded'
    WHEN position IS NULL THEN 'no_position'
    WHEN NOT {in_range("position")} THEN 'bad_position'
    WHEN NOT {in_range("points")} THEN 'bad_points'
    WHEN circuit_name IS NULL THEN 'unknown_circuit'
    ELSE 'accepted' END"""


def load_valid_results(
    race_results: DataFrame, circuits: DataFrame, silver: Layer, quarantine: Layer
) -> tuple[DataFrame, DataFrame]:
    """Write the valid, current results to silver and quarantine all other rows.

    Returns both tables as read back. A quarantined row's ``verdict`` is the first check it fails,
    and all but one of a set of identical rows are marked ``duplicate``.
    """
    deduplicated = race_results.groupBy(*race_results.columns).agg(
        *aliased_exprs(copies="count(*)")
    )
    revised_entries = (
        race_results.groupBy(*ENTRY_KEY)
        .agg(
            *aliased_exprs(
                first_published="min(published_at)", last_published="max(published_at)"
            )
        )
        .filter("first_published < last_published")
    )
    validated = checkpointed(
        keyed_join(deduplicated, revised_entries, ENTRY_KEY, "left")
        .join(
            circuits.select("circuit_name").distinct(),
            expr("circuit = circuit_name"),
            "left",
        )
        .selectExpr(*race_results.columns, f"{VERDICT_EXPR} AS verdict", "copies")
    )
    duplicates = repeat_rows(derive(validated, verdict="'duplicate'"), "(copies - 1)")
    rejected = (
        validated.filter("verdict != 'accepted'").unionByName(duplicates).drop("copies")
    )
    accepted = validated.filter("verdict = 'accepted'").drop("verdict", "copies")
    return silver.save("race_results", accepted), quarantine.save(
        "race_results", rejected
    )


def write_partitioned_by_season(race_results: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the results partitioned by season; null dates go to season 0."""
    writer = derive(race_results, season=SEASON_OR_ZERO).write.partitionBy("season")
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")


def filter_by_season(race_results: DataFrame, season: int) -> DataFrame:
    """Return one season's rows, or undated rows for season 0. Supports predicate pushdown."""
    in_season = (
        f"race_date BETWEEN DATE '{season:04d}-01-01' AND DATE '{season:04d}-12-31'"
    )
    return race_results.filter(in_season if season else "race_date IS NULL")


def overwrite_season_partition(race_results: DataFrame, path: str, season: int) -> None:
    """Overwrite one season's partition with its current results. Other partitions are untouched.

    Rows are staged in a hidden directory, then swapped in; a failed write or move changes nothing.
    The old rows stay in a hidden backup directory for the table owner to restore or expire.
    """
    spark = race_results.sparkSession
    partition_path = f"{path}/season={season:d}"
    staging_path = f"{path}/.season={season:d}-{uuid.uuid4().hex}"
    get_latest_entries(filter_by_season(race_results, season)).write.parquet(
        f"{staging_path}/new"
    )
    files.replace_with_backup(
        spark, f"{staging_path}/new", partition_path, retired=f"{staging_path}/replaced"
    )


def validated_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the results into silver and quarantine, and return each row's validation outcome."""
    output_path = output_folder(spark)
    accepted, rejected = load_valid_results(
        load_table(spark, data_dir, "race_results"),
        load_table(spark, data_dir, "circuits_metadata"),
        Layer(spark, f"{output_path}/silver"),
        Layer(spark, f"{output_path}/quarantine"),
    )
    all_results = derive(accepted, verdict="'accepted'").unionByName(rejected)
    return all_results.select(
        *ENTRY_KEY, "published_at", "position", "points", "verdict"
    )


def season_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results by season, overwrite the 2024 partition, and summarize each championship."""
    race_results = load_table(spark, data_dir, "race_results")
    path = output_folder(spark, "results-by-season")
    write_partitioned_by_season(race_results, path)
    overwrite_season_partition(race_results, path, RELOADED_SEASON)
    stored_results = spark.read.schema(
        derive(race_results, season=SEASON_OR_ZERO).schema
    ).parquet(path)
    return stored_results.groupBy("season", "championship_id").agg(
        *aliased_exprs(
            n_rows="count(*)",
            n_races="count(DISTINCT race_id)",
            sum_points="coalesce(sum(points), 0)",
            last_published="max(published_at)",
        )
    )


def results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results as CSV and read them back. Lossless, except empty strings become null."""
    race_results = load_table(spark, data_dir, "race_results")
    path = output_folder(spark, "results-export")
    write_csv(repartition_if_small(race_results, by="race_id"), path)
    return read_written_csv(spark, path, race_results.schema)

"""Model-ready gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from gridlake.functions.expressions import quoted
from gridlake.operators.cleaning import apply_cleaning, build_cleaning_plan
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join
from gridlake.operators.profile import key_multiplicity, aggregate_per_column
from gridlake.operators.sequences import Sequences
from gridlake.plans.features import aggregate_prior_races, with_form
from gridlake.plans.master import (
    LABEL,
    MASTER,
    filter_classified,
    load_master,
    with_label,
)
from gridlake.plans.racing import ENTRY_KEY, SEASON, get_latest_entries, with_qualifying
from gridlake.sources.catalog import load_table
from gridlake.sources.layer import Layer
from gridlake.workspace import checkpointed, output_folder

PRE_RACE_FEATURES = (
    "qualifying_position",
    "gap_to_pole",
    "circuit_type",
    "circuit_length_km",
    "prior_races",
    "prior_win_rate",
    "prior_podium_rate",
    "form_finish",
    "team_prior_points",
)


class DuplicateEntriesError(ValueError):
    """Raised when a table that must be unique by race and driver has duplicate keys."""


def pre_race_features(
    race_results: DataFrame, qualifying_results: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Build pre-race features for every entry whose latest result is classified.

    In addition to :data:`PRE_RACE_FEATURES`, each row has ``form_qualifying``, ``season`` and the
    outcome columns: ``position`` and the label.
    """
    results = with_qualifying(
        filter_classified(get_latest_entries(race_results)), qualifying_results
    )
    results = with_label(results)
    driver_seqs, team_seqs = Sequences.of_each(
        race_results, [["driver_name"], ["team"]], "race_id"
    )
    career_aggs = {
        "races": ("sum", "1"),
        "wins": ("sum", "int(position = 1)"),
        "podiums": ("sum", LABEL),
    }
    entries = with_form(
        driver_seqs.running(results, career_aggs, include_current=False),
        driver_seqs,
        form_finish=avg("position"),
        form_qualifying=avg("qualifying_position"),
    )
    team_stats = aggregate_prior_races(
        results, team_seqs, team_points="sum(points)", team_results="count(points)"
    )
    circuit_lookup = circuits.selectExpr(
        "circuit_name AS circuit", "circuit_type", "circuit_length_km"
    )
    return derive(
        keyed_join(entries, team_stats, ["team", "race_id"], "left").join(
            circuit_lookup, "circuit", "left"
        ),
        prior_races="coalesce(races, 0)",
        prior_win_rate="wins / races",
        prior_podium_rate="podiums / races",
        team_prior_points="try_divide(team_points, team_results)",
        season=SEASON,
    ).select(
        *ENTRY_KEY, *PRE_RACE_FEATURES, "form_qualifying", "season", "position", LABEL
    )


def load_pre_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`pre_race_features` from the tables in ``data_dir``."""
    table_names = ("race_results", "qualifying_results", "circuits_metadata")
    return pre_race_features(
        *(load_table(spark, data_dir, name) for name in table_names)
    )


def store_feature_table(features: DataFrame, gold: Layer) -> DataFrame:
    """Validate that entry keys are unique, then overwrite the gold feature table."""
    features = checkpointed(features.select(*ENTRY_KEY, *PRE_RACE_FEATURES, LABEL))
    if not key_multiplicity(features, ENTRY_KEY).filter("rows_per_key > 1").isEmpty():
        raise DuplicateEntriesError("some race and driver has several rows of features")
    return gold.save("pre_race_features", features)


def clean_master(gold: Layer) -> tuple[DataFrame, DataFrame]:
    """Write a cleaned copy of the gold master table and its cleaning plan, and return both."""
    master = gold.load(MASTER)
    plan = gold.save("master_cleaning_plan", build_cleaning_plan(master))
    return gold.save("master_cleaned", apply_cleaning(master, plan)), plan


def pre_race_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table: one labelled row per entry, with pre-race features only."""
    gold = Layer(spark, output_folder(spark))
    return store_feature_table(load_pre_race_features(spark, data_dir), gold)


def master_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse and ID-like master columns, impute numeric nulls, and report the changes."""
    gold = Layer(spark, output_folder(spark))
    gold.save(MASTER, load_master(spark, data_dir))
    cleaned, plan = clean_master(gold)
    null_counts = aggregate_per_column(
        cleaned,
        cleaned.columns,
        lambda name: {"n_null_after": f"count(*) - count({quoted(name)})"},
    )
    return plan.join(null_counts, "column_name", "left")

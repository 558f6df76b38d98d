"""Gold master table: classified results joined to qualifying, circuit, standings and career data.

Joins use exact, null-safe key equality and do not deduplicate, so a duplicate key in any input
causes fan-out. The row count reconciliation and the join diagnostics exist to detect this.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import (
    alias_column,
    with_column_delta,
    derive,
    drop_missing_rows,
    to_null_mask,
    with_threshold_flag,
)
from gridlake.operators.joins import Lookup, left_join_all
from gridlake.operators.skew import is_broadcastable, repartition_if_small
from gridlake.plans.racing import ENTRY_KEY, PODIUM_PLACES
from gridlake.plans.silver import clean_datasets
from gridlake.sources.catalog import load_datasets
from gridlake.sources.layer import Layer
from gridlake.workspace import output_folder

log = logging.getLogger(__name__)

MASTER = "master_table"
ROW_CHECK = "master_row_check"
LABEL = "is_podium"
PLACES_GAINED = "grid_to_finish_delta"
STANDINGS = ("driver_standings", "constructor_standings")

# Result columns used by summaries, and the weight column (number of master rows per result).
SUMMARY_COLUMNS = (
    "race_id",
    "race_date",
    "circuit",
    "driver_name",
    "team",
    "position",
    "points",
)
COPIES = "copies"

# Partitioning key for a large master table.
JOIN_KEY = "race_id"

# Join spec per dataset: a mapping of result keys to dataset keys, and the suffixes for overlapping
# column names. The join order determines the output column names.
JOINS = {
    "qualifying_results": (
        {"race_id": "race_id", "driver_name": "driver_name"},
        ("", "_qual"),
    ),
    "circuits_metadata": ({"circuit": "circuit_name"}, ("_x", "_y")),
    "driver_standings": (
        {"race_id": "race_id", "driver_name": "driver_name"},
        ("", "_driver_standings"),
    ),
    "constructor_standings": (
        {"race_id": "race_id", "team": "constructor"},
        ("", "_constructor"),
    ),
    "historical_drivers": ({"driver_name": "driver_name"}, ("", "_career")),
}


class JoinFanOutError(ValueError):
    """Raised when the master joins produce more rows than there are classified results."""


def with_race_round(results: DataFrame) -> DataFrame:
    """Add ``race_round``, the alias of ``race_id`` used by the standings tables."""
    return alias_column(results, "race_id", "race_round")


def with_label(results: DataFrame) -> DataFrame:
    """Add the podium label."""
    return with_threshold_flag(results, "position", PODIUM_PLACES, LABEL)


def with_places_gained(master: DataFrame) -> DataFrame:
    """Add the places gained between qualifying and the finish."""
    return with_column_delta(master, "qualifying_position", "position", PLACES_GAINED)


def filter_classified(results: DataFrame) -> DataFrame:
    """Return the results that have a finishing position."""
    return drop_missing_rows(results, ["position"])


def master_lookups(silver: Mapping[str, DataFrame]) -> dict[str, Lookup]:
    """Build a ``Lookup`` for each dataset in ``silver`` that is joined to the results."""
    tables = {name: silver[name] for name in JOINS if name in silver}
    # The standings store the race id as race_round. Keep only one copy of that column.
    for index, name in enumerate(name for name in STANDINGS if name in tables):
        standings = alias_column(tables[name], "race_round", "race_id")
        tables[name] = standings.drop("race_round") if index else standings
    return {name: Lookup(table, *JOINS[name]) for name, table in tables.items()}


def join_lookups(results: DataFrame, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the results to every lookup dataset in ``silver``."""
    joined = left_join_all(
        results, list(master_lookups(silver).values()), group=JOIN_KEY
    )
    return with_race_round(joined) if "race_round" in joined.columns else joined


def build_master(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Build the master table from the six silver datasets.

    The standings are post-race, so they leak the race outcome. Train models on the pre-race
    feature table instead.
    """
    results = filter_classified(silver["race_results"])
    race_lookups = (
        lookup for lookup in master_lookups(silver).values() if JOIN_KEY in lookup.on
    )
    # A shuffle join on the race key would already repartition the results.
    if all(is_broadcastable(lookup.table) for lookup in race_lookups):
        results = repartition_if_small(results, by=JOIN_KEY)
    return with_label(join_lookups(results, silver))


def mask_passthrough_values(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace non-null values with 0 in the columns that the master build only passes through."""
    required_cols = {name: set(on.values()) for name, (on, _) in JOINS.items()}
    required_cols |= {name: {"race_round", *required_cols[name]} for name in STANDINGS}
    required_cols["race_results"] = {"position"}.union(
        *(on for on, _ in JOINS.values())
    )
    return {
        name: to_null_mask(
            table, (col for col in table.columns if col not in required_cols[name])
        )
        for name, table in silver.items()
    }


def load_master(
    spark: SparkSession, data_dir: str, *, gaps_only: bool = False
) -> DataFrame:
    """Load the master table from ``data_dir``, or build it lazily from the datasets if absent.

    With ``gaps_only``, the build preserves rows and nulls but masks pass-through values to avoid
    shuffling them.
    """
    layer = Layer(spark, data_dir, foreign=True)
    if layer.has(MASTER):
        return layer.load(MASTER)
    silver = clean_datasets(load_datasets(spark, data_dir))
    return build_master(mask_passthrough_values(silver) if gaps_only else silver)


def find_duplicate_keys(lookups: Mapping[str, Lookup]) -> list[Lookup]:
    """Return each lookup's duplicate keys, with row counts in a column named after the lookup."""
    duplicates = []
    for name, lookup in lookups.items():
        counts = lookup.table.groupBy(*lookup.on.values()).agg(
            *aliased_exprs(**{name: "count(*)"})
        )
        duplicates.append(
            Lookup(counts.filter(f"{name} > 1"), lookup.on, is_unique=True)
        )
    return duplicates


def load_weighted_results(
    spark: SparkSession, data_dir: str, *, grid: bool = False
) -> DataFrame:
    """Load the master table's summary columns and label, with a ``copies`` weight per row.

    A join that adds no required column only affects the output through fan-out, so only its few
    duplicate keys are joined. Set ``grid`` to include ``qualifying_position``.
    """
    if Layer(spark, data_dir).has(MASTER):
        return derive(load_master(spark, data_dir), **{COPIES: "1L"})
    silver = clean_datasets(load_datasets(spark, data_dir))
    qualifying = silver["qualifying_results"].select(*ENTRY_KEY, "qualifying_position")
    lookups = master_lookups(silver | {"qualifying_results": qualifying})
    full_lookups = [lookups.pop("qualifying_results")] if grid else []
    results = filter_classified(silver["race_results"]).select(*SUMMARY_COLUMNS)
    joined = left_join_all(results, [*full_lookups, *find_duplicate_keys(lookups)])
    weight_expr = " * ".join(f"coalesce({name}, 1)" for name in lookups)
    return with_label(derive(joined, **{COPIES: weight_expr}).drop(*lookups))


def reconcile_row_counts(race_results: DataFrame, master: DataFrame) -> DataFrame:
    """Compare row counts, reporting dropped and fan-out rows separately so they cannot cancel."""
    combined = race_results.selectExpr("false AS joined", "position").union(
        master.selectExpr("true", "position")
    )
    return combined.selectExpr(
        "count_if(NOT joined) AS expected_rows",
        "count_if(joined) AS actual_rows",
        "count_if(NOT joined AND position IS NULL) AS dropped_rows",
    ).selectExpr(
        "*",
        "actual_rows + dropped_rows - expected_rows AS multiplied_rows",
        "dropped_rows = 0 AND actual_rows = expected_rows AS ok",
    )


def store_master(
    silver: Mapping[str, DataFrame],
    gold: Layer,
    file_format: str = "parquet",
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the master table and its row count check, and return the table as read back.

    A row count mismatch is logged. With ``strict``, join fan-out raises an error instead, and the
    table is left for inspection without writing a new row count check.
    """
    master = gold.save(MASTER, build_master(silver), file_format)
    row_check = reconcile_row_counts(silver["race_results"], master)
    if strict and (fan_out_rows := row_check.first().multiplied_rows):
        raise JoinFanOutError(f"repeated keys added {fan_out_rows} rows to {MASTER}")
    counts = gold.save(ROW_CHECK, row_check, file_format).first()
    if not counts.ok:
        log.warning("%s does not have one row per result: %s", MASTER, counts.asDict())
    return master


def gold_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write, validate and return the master table."""
    gold = Layer(spark, output_folder(spark))
    return store_master(clean_datasets(load_datasets(spark, data_dir)), gold)

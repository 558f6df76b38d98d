"""Racing domain rules and the base views shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.versions import latest_per_key
from gridlake.sources.catalog import load_table

# An entry is one driver in one race.
ENTRY_KEY = ["race_id", "driver_name"]

PODIUM_PLACES = 3
ON_PODIUM = f"position <= {PODIUM_PLACES}"

# A race has 20 cars, and a win with the fastest lap earns 26 points. Bounds are inclusive.
ALLOWED_RANGES = {
    "position": (1, 20),
    "qualifying_position": (1, 20),
    "points": (0, 26),
}

# Placeholder name shared by many different drivers, with inconsistent case and spacing.
IS_PLACEHOLDER = "lower(replace(driver_name, ' ')) = 'guestdriver'"

SEASON = "CAST(year(race_date) AS bigint)"
SEASON_OR_ZERO = f"coalesce({SEASON}, 0)"


def in_range(column: str) -> str:
    """Return a SQL predicate for the column's allowed range. Null values evaluate to null."""
    low, high = ALLOWED_RANGES[column]
    return f"({column} BETWEEN {low} AND {high})"


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest published version of each entry with a non-null driver name."""
    return latest_per_key(
        entries.filter("driver_name IS NOT NULL"), ENTRY_KEY, ["published_at"]
    )


def with_qualifying(results: DataFrame, qualifying_results: DataFrame) -> DataFrame:
    """Add each entry's current ``qualifying_position`` and ``gap_to_pole``, null if it has none."""
    qualifying = get_latest_entries(qualifying_results).selectExpr(
        *ENTRY_KEY, "qualifying_position", "nanvl(gap_to_pole, NULL) AS gap_to_pole"
    )
    return results.join(qualifying, ENTRY_KEY, "left")


def race_championships(results: DataFrame) -> DataFrame:
    """Return the minimum ``championship_id`` for each ``race_id``."""
    return results.groupBy("race_id").agg(
        *aliased_exprs(championship_id="min(championship_id)")
    )


def load_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest result for each entry."""
    return get_latest_entries(load_table(spark, data_dir, "race_results"))


def load_results_with_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest result for each entry, joined to its latest qualifying result."""
    qualifying_results = load_table(spark, data_dir, "qualifying_results")
    return with_qualifying(load_current_results(spark, data_dir), qualifying_results)

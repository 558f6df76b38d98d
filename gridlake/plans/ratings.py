"""Driver ratings adjusted for opponent strength and team effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.columns import derive
from gridlake.operators.duels import fit_bradley_terry
from gridlake.operators.effects import fit_two_way_effects
from gridlake.operators.graphs import (
    connected_components,
    count_distinct_partners,
    build_spanning_edges,
)
from gridlake.operators.joins import with_group_aggregates
from gridlake.plans.racing import IS_PLACEHOLDER, in_range, load_current_results
from gridlake.workspace import checkpointed

STRENGTH_ITERATIONS = 20

# Shrinkage strength: the number of pseudo-observations at the global mean per driver or team.
EFFECT_PENALTY = 10.0


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry driver ratings, which give more credit for beating strong opponents."""
    entries = (
        load_current_results(spark, data_dir)
        .filter("position IS NOT NULL")
        .select("championship_id", "race_id", "driver_name", "position")
        .toDF("league", "contest", "player", "rank")
    )
    return fit_bradley_terry(entries, STRENGTH_ITERATIONS).withColumnRenamed(
        "player", "driver_name"
    )


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's mean finish with an average team, and vice versa for each team."""
    results = (
        load_current_results(spark, data_dir)
        .filter(f"team IS NOT NULL AND {in_range('position')}")
        .selectExpr("driver_name AS driver", "team", "position")
    )
    return fit_two_way_effects(
        results, "driver", "team", "position", EFFECT_PENALTY
    ).selectExpr(
        "factor AS kind",
        "level AS name",
        "n_rows AS n_results",
        "mean + effect AS adjusted_finish",
    )


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group comparable drivers by finding the connected components of the teammate graph."""
    # A result with a null team forms a single-driver lineup.
    lineup_key = "struct(race_id, team, if(team IS NULL, driver_name, NULL) AS alone)"
    memberships = checkpointed(
        load_current_results(spark, data_dir)
        .filter(f"NOT {IS_PLACEHOLDER}")
        .selectExpr(f"{lineup_key} AS group", "driver_name AS member")
    )
    components = connected_components(build_spanning_edges(memberships)).toDF(
        "member", "component"
    )
    drivers = count_distinct_partners(memberships).join(components, "member", "left")
    drivers = checkpointed(derive(drivers, component="coalesce(component, member)"))
    groups = with_group_aggregates(
        drivers, ["component"], group_name="min(member)", group_size="count(*)"
    )
    return groups.selectExpr(
        "member AS driver_name", "group_name", "group_size", "n_partners AS n_teammates"
    )

"""Point-in-time championship standings.

Race ids are not contiguous and some races have no standings, so the previous standing is found
with an as-of lookup and never computed from the race id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lag, struct

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.operators.joins import keyed_join
from gridlake.operators.sequences import Sequences
from gridlake.operators.summaries import summarize
from gridlake.plans.master import STANDINGS, build_master
from gridlake.plans.racing import ENTRY_KEY, get_latest_entries, race_championships
from gridlake.plans.silver import clean_datasets
from gridlake.sources.catalog import load_datasets, load_table
from gridlake.workspace import written


def with_previous_standing(
    entries: DataFrame,
    race_results: DataFrame,
    standings: DataFrame,
    entity_col: str,
    output_col: str,
) -> DataFrame:
    """Add each entity's latest standing from an earlier race in the same championship, as a struct.

    ``entity_col`` identifies the driver or team in ``entries`` and ``standings``. ``race_results``
    maps races to championships. The struct's ``race_id`` field is the race the standing is from.
    """
    calendar = race_results.select("race_id", "championship_id").distinct()
    # Duplicates do not affect which standing is latest, so skip deduplication to avoid a shuffle.
    snapshots = keyed_join(
        standings.withColumnRenamed("race_round", "race_id"), calendar, ["race_id"]
    )
    season_seqs = Sequences.of(race_results, ["championship_id", entity_col], "race_id")
    return season_seqs.latest_before(entries, snapshots, output_col)


def standings_before_each_race(
    race_results: DataFrame, standings: DataFrame, entity_col: str
) -> DataFrame:
    """Lag the standings so that each ``race_round`` holds the latest standing before that race."""
    entries = summarize(
        race_results, ["race_id", entity_col], championship_id="min(championship_id)"
    )
    lagged = with_previous_standing(
        entries, race_results, standings, entity_col, "before"
    )
    key_exprs = {"race_round": "race_id AS race_round", entity_col: entity_col}
    select_exprs = [
        key_exprs.get(name, f"before.{quoted(name)}") for name in standings.columns
    ]
    return lagged.filter("before IS NOT NULL").selectExpr(*select_exprs)


def build_pre_race_master(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Build the master table from the six silver datasets, using pre-race standings.

    The lagged standings are materialized, so Spark cannot prune their unused columns automatically.
    """
    results, lagged = silver["race_results"], {}
    team_results = results.withColumnRenamed("team", "constructor")
    for name, entries, entity_col in zip(
        STANDINGS, (results, team_results), ("driver_name", "constructor")
    ):
        lagged[name] = written(
            standings_before_each_race(entries, silver[name], entity_col)
        )
    return build_master({**silver, **lagged})


def pre_race_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table with pre-race instead of post-race standings."""
    return build_pre_race_master(clean_datasets(load_datasets(spark, data_dir)))


def pre_race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's pre-race driver and team standings, which avoid target leakage."""
    race_results = load_table(spark, data_dir, "race_results")
    standing_cols = ["race_round", "position", "total_points"]
    drivers = load_table(spark, data_dir, "driver_standings").select(
        "driver_name", *standing_cols
    )
    teams = load_table(spark, data_dir, "constructor_standings").selectExpr(
        "constructor AS team", *standing_cols
    )
    entries = get_latest_entries(race_results).select(
        *ENTRY_KEY, "championship_id", "team"
    )
    entries = with_previous_standing(
        entries, race_results, drivers, "driver_name", "own"
    )
    entries = with_previous_standing(entries, race_results, teams, "team", "teams")
    return entries.selectExpr(
        *ENTRY_KEY,
        "own.race_id AS driver_round",
        "own.position AS driver_rank",
        "own.total_points AS driver_points",
        "teams.race_id AS team_round",
        "teams.position AS team_rank",
        "teams.total_points AS team_points",
    )


def standings_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver standing's gap to the leader and change from the previous standing."""
    race_results = load_table(spark, data_dir, "race_results")
    standings = load_table(spark, data_dir, "driver_standings").selectExpr(
        "race_round AS race_id", "driver_name", "position", "total_points"
    )
    races = (
        standings.groupBy("race_id")
        .agg(*aliased_exprs(leader_points="max(total_points)"))
        .join(race_championships(race_results), "race_id")
    )
    standing = struct("race_id", "position", "total_points")
    lagged = Sequences.of(
        race_results, ["championship_id", "driver_name"], "race_id"
    ).nearby(
        keyed_join(standings.distinct(), races, ["race_id"]),
        1,
        lambda window: {"previous": lag(standing).over(window)},
    )
    return lagged.selectExpr(
        "race_id AS race_round",
        "driver_name",
        "leader_points - total_points AS gap_to_leader",
        "previous.race_id AS previous_round",
        "total_points - previous.total_points AS points_gained",
        "previous.position - position AS places_gained",
    )

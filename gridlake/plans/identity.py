"""Driver entity resolution. The source tables have no driver id, only name variants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.functions.names import normalize_name
from gridlake.operators.columns import derive
from gridlake.operators.graphs import connected_components
from gridlake.operators.joins import keyed_join, with_group_aggregates
from gridlake.operators.matching import within_one_edit
from gridlake.operators.profile import union_reports
from gridlake.plans.racing import IS_PLACEHOLDER, SEASON
from gridlake.sources.catalog import load_datasets, load_table
from gridlake.workspace import checkpointed, written

# Distinguishes rows of one table that share a name but may refer to different people.
MENTION_KEY = [
    "table_name",
    "driver_name",
    "championship_id",
    "birth_year",
    "debut_year",
]

IS_CAREER = "table_name = 'historical_drivers'"

# The normalized name. "Jr." is tracked separately, since it may indicate a different person.
NAME_KEY = ["folded", "is_junior"]
SEAT_KEY = ["race_id", "team", "car_number"]

# A stint is one normalized name in one championship.
STINT_KEY_EXPR = "to_json(struct(championship_id, folded, is_junior))"

# A fuzzy name match requires equal nationalities; an exact match also allows a null nationality.
IS_SAME_PERSON = """
    coalesce(nationality = career_nationality, distance = 0)
    AND coalesce(debut_year <= first_season, true)
    AND coalesce(career_end >= first_season, true)"""


def career_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match career records to the drivers that the exact name join leaves unmatched."""
    result_names = load_table(spark, data_dir, "race_results").selectExpr(
        "driver_name", "false AS career"
    )
    career_names = load_table(spark, data_dir, "historical_drivers").selectExpr(
        "driver_name", "true"
    )
    names = checkpointed(
        result_names.union(career_names)
        .groupBy("driver_name")
        .agg(*aliased_exprs(has_career="any(career)"))
        .withColumn("folded", normalize_name("driver_name"))
    ).filter("folded != ''")
    unmatched = names.filter("NOT has_career").select("driver_name", "folded")
    candidates = names.filter("has_career").selectExpr(
        "driver_name AS career_name", "folded AS known"
    )
    matches = checkpointed(
        within_one_edit(unmatched.select("folded"), candidates.select("known")).join(
            candidates, "known"
        )
    )
    return (
        with_group_aggregates(matches, ["folded"], n_candidates="count(*)")
        .join(unmatched, "folded")
        .select("driver_name", "career_name", "distance", "n_candidates")
    )


def resolve_drivers(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per :data:`MENTION_KEY`, with the resolved ``driver_id`` and canonical name.

    Within a championship, names at most one edit apart are merged if they share a car in the same
    race. Across championships, mentions of a name are merged unless they differ by ``Jr.``, by
    nationality in the standings, or by which same-name career covers their season. A career record
    is linked to a racing driver if the names are at most one edit apart, the nationality agrees, the
    career began no later than the driver's first race, and they are mutual best matches; otherwise
    it is a separate entity. Ids are hashes of these attributes, so they are deterministic across
    runs. The placeholder name does not identify a driver and gets no id.
    """
    driver_records = _union_driver_records(datasets)
    mentions = written(_build_mentions(driver_records, datasets["historical_drivers"]))
    names = mentions.select("driver_name").distinct()
    names = names.withColumn("folded", normalize_name("driver_name"))
    names = written(derive(names, is_junior="lower(driver_name) RLIKE ' jr[.] *$'"))
    mentions = mentions.join(names, "driver_name")
    has_valid_name = f"folded != '' AND NOT {IS_PLACEHOLDER}"
    careers = derive(
        mentions.filter(f"{has_valid_name} AND {IS_CAREER}"),
        career_id=_stable_id(
            "table_name", "folded", "nationality", "birth_year", "debut_year"
        ),
    )
    valid_records = driver_records.join(names, "driver_name").filter(has_valid_name)
    race_mentions = _correct_name_typos(
        mentions.filter(f"{has_valid_name} AND NOT {IS_CAREER}"), valid_records
    )
    race_mentions = written(_assign_driver_ids(written(race_mentions), careers))
    careers = _link_careers(careers, race_mentions)

    identified = checkpointed(
        race_mentions.select(*MENTION_KEY, "n_rows", "driver_id").unionByName(
            careers.select(*MENTION_KEY, "n_rows", "driver_id")
        )
    )
    canonical_names = (
        identified.groupBy("driver_id", "driver_name")
        .agg(*aliased_exprs(n_rows="sum(n_rows)"))
        .groupBy("driver_id")
        .agg(*aliased_exprs(usual_name="min(struct(-n_rows, driver_name)).driver_name"))
    )
    unidentified = mentions.filter(f"NOT ({has_valid_name})").select(
        *MENTION_KEY, "n_rows"
    )
    resolved = identified.join(canonical_names, "driver_id").unionByName(
        unidentified, allowMissingColumns=True
    )
    return resolved.select(*MENTION_KEY, "n_rows", "driver_id", "usual_name")


def _union_driver_records(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named rows of the three racing tables, with seat, championship and season."""
    races = (
        datasets["race_results"]
        .groupBy("race_id")
        .agg(
            *aliased_exprs(
                championship_id="min(championship_id)", season=f"min({SEASON})"
            )
        )
    )
    entry_columns = (*SEAT_KEY, "string(NULL) AS nationality")
    columns = {
        "race_results": entry_columns,
        "qualifying_results": entry_columns,
        "driver_standings": (
            "race_round AS race_id",
            "team",
            "NULL AS car_number",
            "nationality",
        ),
    }
    tables = {
        name: datasets[name].selectExpr("driver_name", *columns[name])
        for name in columns
    }
    driver_records = union_reports(tables).filter("driver_name IS NOT NULL")
    return keyed_join(driver_records, races, ["race_id"], "left")


def _build_mentions(driver_records: DataFrame, careers: DataFrame) -> DataFrame:
    aggregates = {"n_rows": "count(*)", "nationality": "mode(nationality, true)"}
    race_mentions = driver_records.groupBy(
        "table_name", "driver_name", "championship_id"
    ).agg(*aliased_exprs(**aggregates, season="max(season)"))
    career_mentions = (
        union_reports({"historical_drivers": careers})
        .groupBy("table_name", "driver_name", "birth_year", "debut_year")
        .agg(*aliased_exprs(**aggregates, season="max(last_active_year)"))
    )
    return race_mentions.unionByName(career_mentions, allowMissingColumns=True)


def _find_shared_seats(driver_records: DataFrame) -> DataFrame:
    """Return the stints of each seat that has more than one. Only these seats can link stints."""
    seat_stints = driver_records.select(*SEAT_KEY, "championship_id", *NAME_KEY).dropna(
        subset=[*SEAT_KEY, "folded"]
    )
    seat_stints = written(seat_stints.distinct())
    shared_seats = seat_stints.groupBy(*SEAT_KEY).count().filter("count > 1")
    return seat_stints.join(
        shared_seats.hint("shuffle_hash"), SEAT_KEY, "left_semi"
    ).selectExpr(*SEAT_KEY, "folded", f"{STINT_KEY_EXPR} AS stint")


def _correct_name_typos(mentions: DataFrame, driver_records: DataFrame) -> DataFrame:
    """Cluster stints by shared seat and similar name, then use each cluster's most frequent name."""
    seats = written(_find_shared_seats(driver_records))
    candidates = seats.withColumnsRenamed({"folded": "similar", "stint": "other"})
    edges = (
        within_one_edit(seats.select("folded"), candidates.select("similar"))
        .join(seats, "folded")
        .join(candidates, [*SEAT_KEY, "similar"])
    )
    components = connected_components(edges.select("stint", "other")).toDF(
        "stint", "group"
    )
    clustered = derive(mentions, stint=STINT_KEY_EXPR).join(components, "stint", "left")
    canonical_names = (
        clustered.filter("group IS NOT NULL")
        .groupBy("group", *NAME_KEY)
        .agg(
            *aliased_exprs(
                n_rows="sum(n_rows)", has_result="any(table_name = 'race_results')"
            )
        )
        .groupBy("group")
        .agg(*aliased_exprs(usual="max(struct(n_rows, has_result, folded, is_junior))"))
    )
    corrections = {name: f"coalesce(usual.{name}, {name})" for name in NAME_KEY}
    return derive(clustered.join(canonical_names, "group", "left"), **corrections).drop(
        "stint", "group", "usual"
    )


def _assign_driver_ids(mentions: DataFrame, careers: DataFrame) -> DataFrame:
    """Assign each mention an id derived from its name, nationality and generation.

    Nationality comes from the mention's championship, falling back to the name's most frequent one.
    The generation is the same-name career active in that season that covers the most rows.
    """
    championship_nationalities = (
        mentions.filter("nationality IS NOT NULL")
        .groupBy(*NAME_KEY, "championship_id")
        .agg(*aliased_exprs(listed="max(struct(n_rows, nationality)).nationality"))
    )
    fallback_nationalities = championship_nationalities.groupBy(*NAME_KEY).agg(
        *aliased_exprs(usual="mode(listed, true)")
    )
    enriched = keyed_join(
        mentions, championship_nationalities, [*NAME_KEY, "championship_id"], "left"
    )
    enriched = keyed_join(enriched, fallback_nationalities, NAME_KEY, "left")
    enriched = written(derive(enriched, nationality="coalesce(listed, usual)"))

    person_key = [*NAME_KEY, "nationality"]
    career_spans = careers.selectExpr(
        "folded", "nationality", "career_id", "debut_year AS first", "season AS last"
    )
    career_matches = enriched.join(career_spans, ["folded", "nationality"]).filter(
        "season BETWEEN first AND last"
    )
    season_careers = (
        with_group_aggregates(
            career_matches, [*person_key, "career_id"], explained="sum(n_rows)"
        )
        .groupBy(*person_key, "season")
        .agg(*aliased_exprs(own="max(struct(explained, career_id))"))
    )
    fallback_careers = season_careers.groupBy(*person_key).agg(
        *aliased_exprs(likeliest="max(own)")
    )
    with_generation = keyed_join(
        enriched, season_careers, [*person_key, "season"], "left"
    )
    with_generation = derive(
        keyed_join(with_generation, fallback_careers, person_key, "left"),
        generation="coalesce(own, likeliest).career_id",
    )
    return derive(with_generation, driver_id=_stable_id(*person_key, "generation"))


def _link_careers(careers: DataFrame, race_mentions: DataFrame) -> DataFrame:
    career_records = careers.selectExpr(
        "career_id",
        "folded AS career_name",
        "is_junior AS is_junior_career",
        "nationality AS career_nationality",
        "debut_year",
        "season AS career_end",
    )
    drivers = race_mentions.groupBy("driver_id", *NAME_KEY, "nationality").agg(
        *aliased_exprs(first_season="min(season)", last_season="max(season)")
    )
    candidates = (
        within_one_edit(
            race_mentions.select("folded"), career_records.select("career_name")
        )
        .join(drivers, "folded")
        .join(career_records, "career_name")
        .filter(IS_SAME_PERSON)
    )
    order_clause = """ORDER BY distance, is_junior != is_junior_career,
        abs(career_end - last_season) NULLS LAST, driver_id, career_id"""
    best_matches = derive(
        candidates,
        for_driver=f"row_number() OVER (PARTITION BY driver_id {order_clause})",
        for_career=f"row_number() OVER (PARTITION BY career_id {order_clause})",
    ).filter("for_driver = 1 AND for_career = 1")
    linked_careers = careers.join(
        best_matches.select("career_id", "driver_id"), "career_id", "left"
    )
    return derive(linked_careers, driver_id="coalesce(driver_id, career_id)")


def _stable_id(*columns: str) -> str:
    return f"md5(to_json(struct({', '.join(columns)})))"


def driver_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each driver a single id across results, qualifying, standings and careers."""
    return resolve_drivers(load_datasets(spark, data_dir))

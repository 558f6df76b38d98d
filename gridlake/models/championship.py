"""Forecast final points and title probabilities at the midpoint of a championship."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.models.training import (
    HELD_OUT_SEASON,
    Inputs,
    fit_classifier,
    fit_linear_model,
)
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join, with_group_aggregates
from gridlake.operators.sequences import Sequences
from gridlake.plans.racing import ALLOWED_RANGES, SEASON, in_range, load_current_results
from gridlake.workspace import checkpointed

CHAMPIONSHIP_KEYS = ["championship_id"]

# Drivers who missed the latest race have often dropped out, and form based on few races is less reliable.
CONFIDENCE_WEIGHTS = ("is_present", "is_present / (n_entries + 2)")
PACE_INPUTS: Inputs = {
    "n_entries": ["coalesce((1 - is_present) * points_per_entry, 0D)"]
} | {
    name: [f"coalesce({weight} * {name}, 0D)" for weight in CONFIDENCE_WEIGHTS]
    for name in ("is_present", "points_per_entry", "team_points", "log_finish")
}
TITLE_INPUTS: Inputs = {"lead": ["coalesce(lead, 0D)"]}


def forecast_championships(results: DataFrame, season: int) -> DataFrame:
    """Return ``predicted_points`` and ``title_probability`` for championships ending in ``season``.

    Two models are trained on earlier championships: a regression from first-half form to
    second-half points per race, and a classifier from predicted lead to title probability. Only
    first-half results from the target season are used for prediction.
    """
    results = with_group_aggregates(results, CHAMPIONSHIP_KEYS, ends=f"max({SEASON})")
    eligible_df = results.filter(
        f"ends = {season:d} OR ends < {season:d} AND race_date IS NOT NULL"
    )
    features = checkpointed(_build_first_half_features(eligible_df))
    is_training = f"ends < {season:d}"

    regression = LinearRegression(labelCol="later_pace", regParam=1e-3)
    train_df = features.filter(is_training)
    pace_model = fit_linear_model(
        regression, train_df, PACE_INPUTS, ALLOWED_RANGES["points"]
    )
    points_predictions = pace_model.transform(features).selectExpr(
        *features.columns,
        "points_so_far + n_left * greatest(prediction, 0D) AS predicted_points",
    )
    with_max_points = with_group_aggregates(
        points_predictions,
        CHAMPIONSHIP_KEYS,
        favourite="max(predicted_points)",
        winner="max(final_points)",
    )
    title_features = checkpointed(
        derive(
            with_max_points,
            lead="greatest((predicted_points - favourite) / sqrt(n_left), -60D)",
            is_champion="int(final_points = winner)",
        )
    )
    title_model = fit_classifier(
        title_features.filter(is_training), TITLE_INPUTS, "is_champion"
    )
    title_predictions = title_model.transform(
        title_features.filter(f"NOT {is_training}")
    )
    return with_group_aggregates(
        title_predictions, CHAMPIONSHIP_KEYS, all_odds="sum(prediction)"
    ).selectExpr(
        *(
            "championship_id",
            "driver_name",
            "points_so_far",
            "final_points",
            "predicted_points",
        ),
        "prediction / all_odds AS title_probability",
    )


def _build_first_half_features(results: DataFrame) -> DataFrame:
    """Compute first-half features and final outcomes for each driver and championship."""
    races = checkpointed(results.select(*CHAMPIONSHIP_KEYS, "race_id").distinct())
    calendar = Sequences.of(races, CHAMPIONSHIP_KEYS, "race_id").running(
        with_group_aggregates(
            races, CHAMPIONSHIP_KEYS, n_races="count(*)", n_past="count(*) DIV 2"
        ),
        {"race_no": ("sum", "1")},
        include_current=True,
    )
    entries = derive(
        keyed_join(results, calendar, [*CHAMPIONSHIP_KEYS, "race_id"]),
        points=f"if({in_range('points')}, points, 0)",
    )
    first_half_filter = "FILTER (WHERE race_no <= n_past)"
    agg_exprs = aliased_exprs(
        points_so_far=f"sum(points) {first_half_filter}",
        final_points="sum(points)",
        n_entries=f"count(*) {first_half_filter}",
        is_present="double(any(race_no = n_past))",
        points_per_entry=f"avg(points) {first_half_filter}",
        team_points=f"avg(team_points) {first_half_filter}",
        log_finish=f"coalesce(avg(if({in_range('position')}, ln(position), NULL)) {first_half_filter}, 3D)",
    )
    driver_stats = (
        with_group_aggregates(
            entries,
            [*CHAMPIONSHIP_KEYS, "team"],
            team_points=f"avg(points) {first_half_filter}",
        )
        .groupBy(
            *CHAMPIONSHIP_KEYS,
            "driver_name",
            "ends",
            *aliased_exprs(n_left="n_races - n_past"),
        )
        .agg(*agg_exprs)
        .filter("points_so_far IS NOT NULL")
    )
    return derive(driver_stats, later_pace="(final_points - points_so_far) / n_left")


def championship_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict final points and title probabilities at the midpoint of each 2024 championship."""
    return forecast_championships(
        load_current_results(spark, data_dir), HELD_OUT_SEASON
    )

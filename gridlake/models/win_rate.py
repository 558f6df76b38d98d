"""Forecast each driver's win rate for a season from earlier results and the entry lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.models.training import HELD_OUT_SEASON, fit_classifier
from gridlake.operators.columns import derive
from gridlake.operators.joins import with_group_aggregates
from gridlake.operators.summaries import summarize
from gridlake.plans.racing import ENTRY_KEY, SEASON, in_range, load_current_results
from gridlake.workspace import checkpointed

# Log-scale finishing positions so that first vs. third matters more than ninth vs. eleventh.
LOG_FINISH = f"if({in_range('position')}, ln(position), NULL)"

# Historical averages are smoothed towards the full-field mean with a pseudo-count of PRIOR_RESULTS.
MIDFIELD_LOG_FINISH = 2.1
PRIOR_RESULTS = 3

# Window frame start for each lookback period. All frames exclude the current season.
WINDOW_STARTS = {"last": "1 PRECEDING", "ever": "UNBOUNDED PRECEDING"}
HISTORY_COLUMNS = [
    f"{entity_col}_{lookback}"
    for entity_col in ("driver_name", "team")
    for lookback in WINDOW_STARTS
]

RACE_KEYS = ["season", "race_id"]


def forecast_win_rates(results: DataFrame, season: int) -> DataFrame:
    """Return ``entries``, ``actual_win_rate`` and ``predicted_win_rate`` per driver for a season.

    Win probability is modelled from each entry's driver and team history relative to the race
    average, then normalized to sum to 1 per race. The only forecast input from the target season
    is who entered each race and for which team.
    """
    results = derive(results, season=SEASON).filter(f"season <= {season}")
    entries = results.selectExpr(
        *ENTRY_KEY, "team", "season", "int(position <=> 1) AS won"
    )
    for entity_col in ("driver_name", "team"):
        entries = entries.join(
            _build_history_features(results, entity_col), [entity_col, "season"], "left"
        )
    entries = checkpointed(entries.fillna(MIDFIELD_LOG_FINISH, HISTORY_COLUMNS))
    with_race_means = with_group_aggregates(
        entries,
        RACE_KEYS,
        **{f"field_{name}": f"avg({name})" for name in HISTORY_COLUMNS},
    )
    relative_features = derive(
        with_race_means, **{name: f"field_{name} - {name}" for name in HISTORY_COLUMNS}
    )

    inputs = {name: [f"coalesce({name}, 0D)"] for name in HISTORY_COLUMNS}
    model = fit_classifier(
        relative_features.filter(f"season < {season}"), inputs, "won"
    )
    scored = model.transform(relative_features.filter(f"season = {season}"))
    probabilities = scored.selectExpr(*ENTRY_KEY, "won", "prediction AS chance")
    return summarize(
        with_group_aggregates(probabilities, ["race_id"], all_chances="sum(chance)"),
        ["driver_name"],
        entries="count(*)",
        actual_win_rate="avg(won)",
        predicted_win_rate="avg(chance / all_chances)",
    )


def _build_history_features(results: DataFrame, entity_col: str) -> DataFrame:
    """Compute the smoothed mean log finish over prior seasons, per driver or team and season.

    Results are aggregated first, so each window partition holds only one row per season.
    """
    season_totals = summarize(
        results,
        [entity_col, "season"],
        n=f"count({LOG_FINISH})",
        total=f"sum({LOG_FINISH})",
    )
    feature_exprs = {}
    for lookback, start in WINDOW_STARTS.items():
        window = f"OVER (PARTITION BY {entity_col} ORDER BY season ROWS BETWEEN {start} AND 1 PRECEDING)"
        total = f"coalesce(sum(total) {window}, 0D) + {PRIOR_RESULTS * MIDFIELD_LOG_FINISH}D"
        feature_exprs[f"{entity_col}_{lookback}"] = (
            f"({total}) / (coalesce(sum(n) {window}, 0) + {PRIOR_RESULTS})"
        )
    return season_totals.select(entity_col, "season", *aliased_exprs(**feature_exprs))


def win_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's win rate for 2024 as of the start of that season."""
    return forecast_win_rates(load_current_results(spark, data_dir), HELD_OUT_SEASON)

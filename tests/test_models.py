"""Tests that the models beat simple holdout baselines, avoid target leakage and handle edge cases."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from gridlake.models.finish import finish_position_prediction
from gridlake.models.podium import (
    backtest,
    podium_feature_importance,
    podium_prediction,
)
from gridlake.models.tiers import TIERS, assign_tiers, driver_tiers
from gridlake.models.training import PRE_RACE_INPUTS
from gridlake.models.win_rate import win_rate_forecast
from gridlake.plans.model_tables import load_pre_race_features
from gridlake.plans.racing import ENTRY_KEY
from gridlake.sources.layer import Layer
from gridlake.streaming.enrich import stream_podium_scoring
from gridlake.workspace import checkpointed
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_table, sorted_rows, write_tables


def current(data_dir, table_name):
    versions = pd.read_parquet(f"{data_dir}/{table_name}.parquet").dropna(
        subset="driver_name"
    )
    return versions.sort_values("published_at").drop_duplicates(ENTRY_KEY, keep="last")


@pytest.fixture(scope="module")
def results(medium_dir):
    grid = current(medium_dir, "qualifying_results")[
        [*ENTRY_KEY, "qualifying_position"]
    ]
    entries = current(medium_dir, "race_results").merge(grid, "left", ENTRY_KEY)
    return entries.assign(
        season=pd.to_datetime(entries.race_date).dt.year,
        grid=entries.qualifying_position.fillna(-1),
        podium=entries.position <= 3,
    )


def log_loss(y_true, y_prob):
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def weighted_squared_error(y_true, y_pred, weights=1):
    return np.sum(np.asarray(weights * (y_pred - y_true) ** 2))


def get_train_and_holdout(entries, predictions):
    holdout = entries.query("season >= 2024")
    scored = holdout.merge(
        predictions.toPandas(), on=ENTRY_KEY, suffixes=("", "_given"), validate="1:1"
    )
    assert len(scored) == len(holdout) == predictions.count() > 1000
    return entries.query("season < 2024"), scored


def test_podium_prediction_beats_grid_position_baseline(spark, medium_dir, results):
    predictions = podium_prediction(spark, medium_dir)
    training, scored = get_train_and_holdout(
        results.dropna(subset="position"), predictions
    )
    by_grid = training.groupby("grid").podium.agg(
        lambda p: (p.sum() + 1) / (len(p) + 2)
    )
    baseline = log_loss(scored.podium, scored.grid.map(by_grid).fillna(0.5))
    assert (scored.is_podium == scored.podium).all()
    assert log_loss(scored.podium, scored.podium_probability) < baseline


def test_finish_prediction_beats_grid_position_baseline(spark, medium_dir, results):
    predictions = finish_position_prediction(spark, medium_dir)
    training, scored = get_train_and_holdout(
        results.query("1 <= position <= 20"), predictions
    )
    by_grid = training.groupby("grid").position.mean()
    baseline = scored.grid.map(by_grid).fillna(training.position.mean())
    assert scored.predicted_position.between(1, 20).all()
    error = weighted_squared_error(scored.position, scored.predicted_position)
    assert error < weighted_squared_error(scored.position, baseline)


def test_streaming_scores_beat_podium_rate_baseline(spark, medium_dir, results):
    scores = stream_podium_scoring(spark, medium_dir).toPandas()
    versions = pd.read_parquet(f"{medium_dir}/qualifying_results.parquet")[
        [*ENTRY_KEY, "published_at"]
    ]
    expected = versions.dropna().query("published_at >= '2024-01-01'").drop_duplicates()
    assert len(scores) == len(expected) == len(scores.merge(expected))

    finished = results.dropna(subset="position")
    scored = finished.merge(scores, on=ENTRY_KEY)
    baseline = log_loss(scored.podium, finished.query("season < 2024").podium.mean())
    assert log_loss(scored.podium, scored.podium_probability) < 0.85 * baseline


def test_backtest_metrics_match_stored_scores(spark, medium_dir, results, tmp_path):
    layer = Layer(spark, str(tmp_path))
    finished = results.dropna(subset=["position", "season"])
    features = checkpointed(
        load_pre_race_features(spark, medium_dir).where("season IS NOT NULL")
    )
    report = sorted_rows(backtest(features, layer))
    scores = layer.load("podium_scores").toPandas()
    assert [season for season, *_ in report] == sorted(finished.season.unique())[1:]
    for season, n_train, n_test, baseline, loss, auc in report:
        training, scored = (
            finished[finished.season < season],
            scores[scores.season == season],
        )
        assert (n_train, n_test) == (len(training), (finished.season == season).sum())
        positives, negatives = (
            scored.podium_probability[scored.is_podium == y].to_numpy() for y in (1, 0)
        )
        assert auc == pytest.approx(
            (1 + np.sign(positives[:, None] - negatives).mean()) / 2
        )
        assert baseline == pytest.approx(
            log_loss(scored.is_podium, training.podium.mean())
        )
        assert loss == pytest.approx(
            log_loss(scored.is_podium, scored.podium_probability)
        )
        assert loss < 0.85 * baseline and auc > 0.8


def test_feature_importance_ranks_qualifying_above_circuit_features(spark, medium_dir):
    ranking = (
        podium_feature_importance(spark, medium_dir).toPandas().set_index("feature")
    )
    assert set(ranking.index) == set(PRE_RACE_INPUTS)
    assert ranking.sort_values("place").importance.is_monotonic_decreasing
    assert ranking.importance["qualifying_position"] > 0.02
    assert ranking.importance[["circuit_type", "circuit_length_km"]].abs().max() < 0.002


def test_win_rate_forecast_beats_uniform_baseline(spark, medium_dir, results):
    holdout = results.query("season == 2024")
    field_size = holdout.groupby("race_id").race_id.transform("size")
    by_driver = holdout.assign(won=holdout.position == 1, even=1 / field_size).groupby(
        "driver_name"
    )
    drivers = by_driver.agg(
        n=("won", "size"), won=("won", "mean"), even=("even", "mean")
    )
    forecast = (
        win_rate_forecast(spark, medium_dir)
        .toPandas()
        .set_index("driver_name")
        .sort_index()
    )
    assert forecast.entries.to_dict() == drivers.n.to_dict()
    np.testing.assert_allclose(forecast.actual_win_rate, drivers.won)
    assert forecast.predicted_win_rate.between(0, 1).all()
    error = weighted_squared_error(drivers.won, forecast.predicted_win_rate, drivers.n)
    assert error < 0.9 * weighted_squared_error(drivers.won, drivers.even, drivers.n)


def test_tier_clusters_are_compact_and_ordered_by_avg_finish(
    spark, medium_dir, results
):
    drivers = (
        driver_tiers(spark, medium_dir).toPandas().set_index("driver_name").sort_index()
    )
    tiers = drivers.pop("tier")
    by_driver = (
        results.query("1 <= position <= 20")
        .fillna({"points": 0})
        .groupby("driver_name")
    )
    expected = by_driver[["position", "podium", "points"]].mean()[by_driver.size() >= 5]
    np.testing.assert_allclose(drivers, expected)

    scaled = (drivers - drivers.mean()) / drivers.std()
    centroids = scaled.groupby(tiers).mean().loc[list(TIERS)]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.avg_finish.is_monotonic_increasing
    assert (np.array(TIERS)[distances.argmin(axis=1)] == tiers).mean() >= 0.98
    assert weighted_squared_error(
        scaled, centroids.loc[tiers].to_numpy()
    ) <= 0.3 * weighted_squared_error(scaled, 0)


def test_assign_tiers_handles_fewer_drivers_than_tiers(spark):
    schema = "avg_finish double, podium_rate double, avg_points double"
    drivers = spark.createDataFrame([(9.0, 0.0, 2.0), (5.0, 0.0, 10.0)], schema)
    assert [tier for *_, tier in sorted(sorted_rows(assign_tiers(drivers)))] == [
        "elite",
        "midfield",
    ]


@pytest.mark.parametrize(
    ("job", "outcome", "hidden_from"),
    [
        (podium_prediction, "is_podium", date(2024, 9, 10)),
        (finish_position_prediction, "position", date(2024, 9, 10)),
        (win_rate_forecast, "actual_win_rate", date(2024, 1, 1)),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, odd_dir, tmp_path, job, outcome, hidden_from
):
    tables = make_edge_case_tables()
    tables["race_results"] = [
        (
            row | {"position": 21 - row["position"], "points": 13}
            if row["position"] and row["race_date"] and row["race_date"] >= hidden_from
            else row
        )
        for row in tables["race_results"]
    ]
    original = job(spark, odd_dir).toArrow()
    altered = job(spark, write_tables(tmp_path, **tables)).toArrow()
    outcome_columns = ["driver_name", outcome]
    assert sorted_rows(original.select(outcome_columns)) != sorted_rows(
        altered.select(outcome_columns)
    )
    assert original.drop_null().num_rows == original.num_rows
    assert_same_table(original.drop_columns(outcome), altered.drop_columns(outcome))

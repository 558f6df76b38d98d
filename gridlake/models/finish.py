"""Predict finishing positions using ridge regression on pre-race features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.statistics import clamp
from gridlake.models.training import (
    HELD_OUT_SEASON,
    PRE_RACE_INPUTS,
    fit_linear_model,
    save_and_reload_model,
)
from gridlake.plans.model_tables import load_pre_race_features
from gridlake.plans.racing import ALLOWED_RANGES, ENTRY_KEY, in_range
from gridlake.workspace import checkpointed, output_folder


def fit_finish_model(train_df: DataFrame) -> PipelineModel:
    """Fit the ridge regression model in a single pass over the training data."""
    regression = LinearRegression(labelCol="position", regParam=1e-2, solver="normal")
    return fit_linear_model(
        regression, train_df, PRE_RACE_INPUTS, ALLOWED_RANGES["position"]
    )


def with_predicted_position(entries: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_position``, a continuous value clamped to the valid position range."""
    position_expr = clamp("prediction", *ALLOWED_RANGES["position"])
    predictions = model.transform(entries)
    return predictions.selectExpr(
        *entries.columns, f"{position_expr} AS predicted_position"
    )


def finish_position_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on seasons before 2024 and predict finishing positions for entries from 2024 onward."""
    is_valid = f"season IS NOT NULL AND {in_range('position')}"
    features = checkpointed(load_pre_race_features(spark, data_dir).filter(is_valid))
    fitted_model = fit_finish_model(features.filter(f"season < {HELD_OUT_SEASON}"))
    model = save_and_reload_model(fitted_model, output_folder(spark, "finish-model"))
    predictions = with_predicted_position(
        features.filter(f"season >= {HELD_OUT_SEASON}"), model
    )
    return predictions.select(*ENTRY_KEY, "position", "predicted_position")

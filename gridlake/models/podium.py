"""Predict the probability of a top-three finish with logistic regression on pre-race features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.functions.statistics import clamp
from gridlake.models.training import (
    HELD_OUT_SEASON,
    PRE_RACE_INPUTS,
    Inputs,
    fit_classifier,
    save_and_reload_model,
    term_columns,
)
from gridlake.operators.columns import derive, union_tables
from gridlake.operators.ordering import row_number_expr
from gridlake.operators.profile import aggregate_per_column
from gridlake.operators.sequences import Sequences
from gridlake.plans.master import LABEL
from gridlake.plans.model_tables import load_pre_race_features
from gridlake.plans.racing import ENTRY_KEY
from gridlake.sources.layer import Layer
from gridlake.workspace import checkpointed, output_folder, run_concurrently

# Predicted probabilities are clipped so they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6

# Feature values are permuted within hash buckets of roughly this many rows.
SHUFFLE_GROUP_ROWS = 1_000


def fit_podium_model(
    train_df: DataFrame, inputs: Inputs = PRE_RACE_INPUTS
) -> PipelineModel:
    """Fit the podium classifier on labelled rows."""
    return fit_classifier(train_df, inputs, LABEL)


def with_podium_probability(entries: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``podium_probability``, strictly between 0 and 1."""
    probability = clamp("prediction", MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return model.transform(entries).selectExpr(
        *entries.columns, f"{probability} AS podium_probability"
    )


def log_loss(probability: str) -> str:
    """Return a SQL aggregate for the mean log loss (natural log) of a podium probability."""
    return f"avg(-ln(if({LABEL} = 1, {probability}, 1 - {probability})))"


def area_under_curve(scores: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ROC ``auc`` of ``podium_probability`` per group; ties get half credit."""
    label_counts = scores.groupBy(group_col, "podium_probability").agg(
        *aliased_exprs(
            podiums=f"count_if({LABEL} = 1)", others=f"count_if({LABEL} = 0)"
        )
    )
    cumulative_counts = Sequences.of(scores, [group_col], "podium_probability").running(
        label_counts, {"others_so_far": ("sum", "others")}, include_current=True
    )
    concordant_pairs = "sum(podiums * (others_so_far - others / 2))"
    auc = f"try_divide({concordant_pairs}, double(sum(podiums)) * sum(others))"
    return cumulative_counts.groupBy(group_col).agg(*aliased_exprs(auc=auc))


def backtest(features: DataFrame, layer: Layer) -> DataFrame:
    """Run an expanding-window backtest, save the scores and return per-season metrics."""
    per_season = features.groupBy("season").agg(
        *aliased_exprs(n="count(*)", podiums=f"sum({LABEL})")
    )
    seasons = sorted(per_season.collect())

    def score_season(index: int) -> DataFrame:
        season = seasons[index].season
        n_train = sum(row.n for row in seasons[:index])
        base_rate = sum(row.podiums for row in seasons[:index]) / n_train
        model = fit_podium_model(features.filter(f"season < {season}"))
        scored = with_podium_probability(features.filter(f"season = {season}"), model)
        return derive(scored, n_train=f"{n_train}L", train_share=f"{base_rate}D")

    empty_scores = derive(
        features.limit(0), podium_probability="0D", n_train="0L", train_share="0D"
    )
    scores = union_tables(
        [
            empty_scores,
            *run_concurrently(layer.spark, score_season, range(1, len(seasons))),
        ]
    )
    output_cols = [
        *ENTRY_KEY,
        "season",
        LABEL,
        "podium_probability",
        "n_train",
        "train_share",
    ]
    scores = layer.save("podium_scores", scores.select(*output_cols))
    metric_exprs = aliased_exprs(
        n_test="count(*)",
        baseline_log_loss=log_loss("if(train_share IN (0, 1), NULL, train_share)"),
        log_loss=log_loss("podium_probability"),
    )
    metrics = scores.groupBy("season", "n_train").agg(*metric_exprs)
    return metrics.join(area_under_curve(scores, "season"), "season")


def permutation_importance(
    entries: DataFrame, model: PipelineModel, inputs: Inputs
) -> DataFrame:
    """Rank features by the increase in log loss when each is permuted across entries.

    The log odds are additive, with one contribution per feature. Each row therefore takes the
    contributions of another random row, and all features are evaluated in a single pass.
    """
    classifier = model.stages[-1]
    weights = iter(classifier.coefficients.toArray().tolist())
    contributions = {
        feature: " + ".join(f"{next(weights)}D * {term}" for term in terms)
        for feature, terms in term_columns(inputs).items()
    }
    struct_expr = f"struct({', '.join(f'{expr} AS {feature}' for feature, expr in contributions.items())})"
    n_buckets = 1 + entries.count() // SHUFFLE_GROUP_ROWS
    key_hash = f"xxhash64({', '.join(ENTRY_KEY)})"
    window = f"OVER (PARTITION BY pmod({key_hash}, {n_buckets}) ORDER BY {key_hash})"
    permuted_df = derive(
        derive(model.transform(entries), own=struct_expr),
        log_odds=" + ".join(
            [
                f"{classifier.intercept}D",
                *(f"own.{feature}" for feature in contributions),
            ]
        ),
        borrowed=f"coalesce(lead(own) {window}, first(own) {window})",
    )

    def loss_expr(log_odds: str) -> str:
        return log_loss(f"(1 / (1 + exp(-({log_odds}))))")

    def build_metric_exprs(feature: str) -> dict[str, str]:
        permuted_loss = loss_expr(f"log_odds - own.{feature} + borrowed.{feature}")
        return {
            "shuffled_log_loss": permuted_loss,
            "importance": f"{permuted_loss} - {loss_expr('log_odds')}",
        }

    report = aggregate_per_column(
        permuted_df, list(contributions), build_metric_exprs
    ).withColumnRenamed("column_name", "feature")
    return derive(report, place=row_number_expr("importance DESC, feature"))


def podium_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on seasons before 2024 and predict podium probabilities from 2024 onwards."""
    features = _load_features_with_season(spark, data_dir)
    fitted_model = fit_podium_model(features.filter(f"season < {HELD_OUT_SEASON}"))
    model = save_and_reload_model(fitted_model, output_folder(spark, "podium-model"))
    scored = with_podium_probability(
        features.filter(f"season >= {HELD_OUT_SEASON}"), model
    )
    return scored.select(*ENTRY_KEY, LABEL, "podium_probability")


def podium_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier on each season, training only on earlier seasons."""
    layer = Layer(spark, output_folder(spark, "backtest"))
    return backtest(_load_features_with_season(spark, data_dir), layer)


def podium_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pre-race features by permutation importance on the holdout set."""
    features = _load_features_with_season(spark, data_dir)
    model = fit_podium_model(features.filter(f"season < {HELD_OUT_SEASON}"))
    holdout_df = features.filter(f"season >= {HELD_OUT_SEASON}")
    return permutation_importance(holdout_df, model, PRE_RACE_INPUTS)


def _load_features_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(
        load_pre_race_features(spark, data_dir).filter("season IS NOT NULL")
    )

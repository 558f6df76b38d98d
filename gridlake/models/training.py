"""Feature engineering, training and persistence helpers shared by the race models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from gridlake.functions.statistics import clamp
from gridlake.plans.racing import in_range

HELD_OUT_SEASON = 2024

# Maps each feature to the SQL expressions for its numeric terms in a linear model.
Inputs = Mapping[str, Sequence[str]]


def _impute_with_indicator(expr: str, *transforms: str) -> list[str]:
    """Return a missing-value indicator, then each transform of ``expr`` with nulls imputed as 0."""
    return [
        f"double(({expr}) IS NULL)",
        *(f"coalesce({t.format(expr)}, 0D)" for t in transforms),
    ]


def _smoothed_log_odds(rate: str, base_rate: float) -> str:
    """Return the log odds of a career rate, smoothed with a pseudo-count of 4 at ``base_rate``."""
    smoothed = f"coalesce(({rate} * prior_races + 4 * {base_rate}D) / (prior_races + 4), {base_rate}D)"
    return f"ln({smoothed} / (1 - {smoothed}))"


_GRID_POSITION = (
    f"if({in_range('qualifying_position')}, double(qualifying_position), NULL)"
)

QUALIFYING_INPUTS: Inputs = {
    "qualifying_position": _impute_with_indicator(
        _GRID_POSITION, "{}", "ln({})", "pow({}, 2)"
    ),
    "gap_to_pole": _impute_with_indicator(clamp("gap_to_pole", 0.0, 10.0), "log1p({})"),
}

PRE_RACE_INPUTS: Inputs = {
    **QUALIFYING_INPUTS,
    "form_finish": _impute_with_indicator(
        clamp("form_finish", 1.0, 20.0), "{}", "ln({})"
    ),
    "form_qualifying": _impute_with_indicator(
        clamp("form_qualifying", 1.0, 20.0), "{}", "ln({})"
    ),
    "prior_races": ["log1p(coalesce(prior_races, 0))"],
    "prior_win_rate": [_smoothed_log_odds("prior_win_rate", 0.05)],
    "prior_podium_rate": [_smoothed_log_odds("prior_podium_rate", 0.15)],
    "team_prior_points": _impute_with_indicator(
        clamp("team_prior_points", 0.0, 26.0), "log1p({})"
    ),
    "circuit_type": ["double(circuit_type <=> 'Street')"],
    "circuit_length_km": _impute_with_indicator(
        clamp("circuit_length_km", 1.0, 50.0), "ln({})"
    ),
}


def term_columns(inputs: Inputs) -> dict[str, list[str]]:
    """Return the term column names for each feature, in model coefficient order."""
    return {
        name: [f"{name}_term_{i}" for i in range(len(inputs[name]))] for name in inputs
    }


def fit_linear_model(
    estimator: Estimator,
    train_df: DataFrame,
    inputs: Inputs,
    label_range: tuple[int, int],
) -> PipelineModel:
    """Fit ``estimator`` on the terms of ``inputs``. The returned pipeline computes those terms.

    As in Laplace smoothing, one row with null features at each end of ``label_range`` acts as a
    prior. This keeps the fit defined when the first season has no rows or only one label value.
    """
    term_cols = term_columns(inputs)
    terms = {name: expr for f in inputs for name, expr in zip(term_cols[f], inputs[f])}
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in terms.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(terms), outputCol="features"),
    ]
    label_col = estimator.getLabelCol()
    prior_df = train_df.sparkSession.sql(
        f"SELECT explode(array{label_range}) AS {label_col}"
    )
    augmented_df = train_df.select(*inputs, label_col).unionByName(
        prior_df, allowMissingColumns=True
    )
    assembled_df = (
        PipelineModel(stages)
        .transform(augmented_df)
        .select("features", label_col)
        .persist()
    )
    try:
        return PipelineModel([*stages, estimator.fit(assembled_df)])
    finally:
        assembled_df.unpersist()


def fit_classifier(
    train_df: DataFrame, inputs: Inputs, label_col: str
) -> PipelineModel:
    """Fit a logistic regression whose ``prediction`` is the probability that the label is 1.

    With so few terms, Newton's method converges in about six passes over the data, compared with
    fifty for the gradient-based solver in ``LogisticRegression``.
    """
    estimator = GeneralizedLinearRegression(
        labelCol=label_col, family="binomial", regParam=1e-3, tol=1e-2
    )
    return fit_linear_model(estimator, train_df, inputs, (0, 1))


def save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new directory and return the reloaded copy."""
    model.save(path)
    return PipelineModel.load(path)

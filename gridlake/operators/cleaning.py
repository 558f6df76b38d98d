"""Data cleaning driven by column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.functions.expressions import quoted
from gridlake.operators.columns import nan_to_null, to_null_mask
from gridlake.operators.distributions import describe
from gridlake.operators.profile import column_profile, find_identifier_candidates


def build_cleaning_plan(
    df: DataFrame, max_missing_percent: int = 30, identifier_percent: int = 80
) -> DataFrame:
    """Return the cleaning ``action``, ``n_null`` and ``fill_value`` for each column.

    The first matching rule applies: ``drop_missing`` if over ``max_missing_percent`` of values are
    missing, ``drop_identifier`` for string columns whose distinct count is at least
    ``identifier_percent`` of the row count, ``fill_median`` for numeric columns with missing
    values, and ``keep`` otherwise.
    """
    action_expr = f"""CASE
        WHEN 100 * (n_rows - n_non_null) > {max_missing_percent} * n_rows THEN 'drop_missing'
        WHEN data_type = 'string' AND 100 * n_distinct >= {identifier_percent} * n_rows
            THEN 'drop_identifier'
        WHEN n_values < n_rows THEN 'fill_median'
        ELSE 'keep' END"""
    # Profiling shuffles every distinct value. Only the identifier rule needs them, so mask the rest.
    id_candidates = find_identifier_candidates(df, identifier_percent)
    non_id_cols = [name for name in df.columns if name not in id_candidates]
    return (
        column_profile(to_null_mask(df, non_id_cols))
        .join(describe(df), "column_name", "left")
        .selectExpr("*", f"{action_expr} AS action")
        .selectExpr(
            "column_name",
            "action",
            "n_rows - n_non_null AS n_null",
            "if(action = 'fill_median', p50, NULL) AS fill_value",
        )
    )


def apply_cleaning(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Drop and impute columns according to ``plan``, which may come from another split of the data."""
    # Safe to collect: the plan has one row per column.
    steps = {step.column_name: step for step in plan.collect()}
    select_exprs = []
    for name in df.columns:
        if steps[name].action == "fill_median":
            median = f"double('{steps[name].fill_value!r}')"
            select_exprs.append(
                f"coalesce(double({quoted(name)}), {median}) AS {quoted(name)}"
            )
        elif steps[name].action == "keep":
            select_exprs.append(quoted(name))
    return nan_to_null(df).selectExpr(*select_exprs)

"""Per-column distribution drift between train and test splits, computed from value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import (
    derive,
    reindex_by_columns,
    melt_with_sort_keys,
    numeric_columns,
    packed,
    to_null_mask,
    text_columns,
)
from gridlake.operators.sequences import Sequences
from gridlake.workspace import written

SPLITS = ("train", "test")


def build_drift_report(df: DataFrame, test_condition: str) -> DataFrame:
    """Compare each numeric and text column between rows matching ``test_condition`` and the rest.

    Returns each split's non-missing count and missing rate, the number of test rows whose value
    is absent from train (``n_unseen``), and the ``distance``: Kolmogorov-Smirnov for numeric
    columns and total variation for text columns, both from 0 to 1.
    """
    numeric_cols = numeric_columns(df)
    text_cols = text_columns(df)
    numeric_counts, text_counts = _count_values_by_split(
        df, numeric_cols, text_cols, test_condition
    )
    cumulative_masses = Sequences.of(numeric_counts, ["column_no"], "value").running(
        numeric_counts.dropna(subset="value"),
        {f"{split}_mass": ("sum", split) for split in SPLITS},
        include_current=True,
        then_by=["value_rest"],
    )
    point_masses = derive(
        text_counts.dropna(subset="value"),
        **{f"{split}_mass": split for split in SPLITS},
    )
    return _compare_distributions(
        numeric_counts, cumulative_masses, numeric_cols, "numeric", "max({})"
    ).unionByName(
        _compare_distributions(
            text_counts, point_masses, text_cols, "text", "sum({}) / 2"
        )
    )


def _count_values_by_split(
    df: DataFrame, numeric_cols: list[str], text_cols: list[str], test_condition: str
) -> tuple[DataFrame, DataFrame]:
    """Compute per-split value counts for numeric and text columns in a single pass."""
    masked_df = to_null_mask(
        derive(df, _is_test=test_condition, _texts=packed(text_cols, "string")),
        text_cols,
    )
    melted_df = melt_with_sort_keys(
        masked_df, [*numeric_cols, *text_cols], is_test="_is_test", texts="_texts"
    )
    text_index = f"column_no - {len(numeric_cols)}"
    by_value = melted_df.groupBy(
        "column_no",
        "value",
        "value_rest",
        *aliased_exprs(text=f"coalesce(get(texts, {text_index}), '')"),
    )
    counts = written(
        by_value.agg(
            *aliased_exprs(train="count_if(NOT is_test)", test="count_if(is_test)")
        )
    )
    text_counts = counts.filter(f"column_no >= {len(numeric_cols)}").selectExpr(
        f"{text_index} AS column_no", "if(value IS NULL, NULL, text) AS value", *SPLITS
    )
    return counts.filter(f"column_no < {len(numeric_cols)}").drop("text"), text_counts


def _compare_distributions(
    counts: DataFrame,
    masses: DataFrame,
    columns: list[str],
    kind: str,
    distance_template: str,
) -> DataFrame:
    non_null_counts = {
        f"n_{split}": f"sum(if(value IS NULL, 0, {split}))" for split in SPLITS
    }
    missing_rates = {
        f"missing_{s}": f"try_divide(sum(if(value IS NULL, {s}, 0)), sum({s}))"
        for s in SPLITS
    }
    totals = counts.groupBy("column_no").agg(
        *aliased_exprs(**non_null_counts, **missing_rates)
    )
    abs_diff = "abs(try_divide(train_mass, n_train) - try_divide(test_mass, n_test))"
    # Safe to broadcast: the totals have one row per column.
    drift_metrics = (
        masses.join(broadcast(totals), "column_no")
        .groupBy("column_no")
        .agg(
            *aliased_exprs(
                n_unseen="sum(if(train = 0, test, 0))",
                distance=distance_template.format(abs_diff),
            )
        )
    )
    drift_metrics = derive(drift_metrics, distance="if(distance > 1, 1D, distance)")
    report = totals.join(drift_metrics, "column_no", "left")
    return reindex_by_columns(
        report, columns, n_train=0, n_test=0, n_unseen=0
    ).selectExpr("column_name", f"'{kind}' AS kind", *report.columns[1:])

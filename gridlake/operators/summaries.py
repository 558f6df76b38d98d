"""Grouped aggregations and class distributions.

The ``copies`` parameter is a SQL expression for a frequency weight: how many rows a row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import drop_missing_rows, nan_to_null
from gridlake.operators.ordering import sort_by_metric


def summarize(table: DataFrame, keys: Sequence[str], /, **aggs: str) -> DataFrame:
    """Group by ``keys`` and compute the given SQL aggregates, ignoring missing keys and values."""
    rows = drop_missing_rows(nan_to_null(table), keys)
    return rows.groupBy(*map(quoted, keys)).agg(*aliased_exprs(**aggs))


def weighted_count(condition: str, copies: str) -> str:
    """Return a SQL aggregate for the weighted count of rows matching ``condition``."""
    return f"coalesce(sum(if({condition}, {copies}, 0L)), 0L)"


def weighted_mean(expr: str, copies: str) -> str:
    """Return a SQL aggregate for the weighted mean of the non-null values of ``expr``."""
    n_values = weighted_count(f"{expr} IS NOT NULL", copies)
    return f"try_divide(sum({copies} * double({expr})), {n_values})"


def class_counts(table: DataFrame, label: str, copies: str = "1L") -> DataFrame:
    """Return ``n_rows`` per label value, most frequent first."""
    counts = summarize(table, [label], n_rows=f"sum({copies})")
    return sort_by_metric(counts, "n_rows", [label], descending=True)


def class_shares(
    table: DataFrame, label: str, within: Sequence[str] = (), copies: str = "1L"
) -> DataFrame:
    """Return ``n_rows`` and ``percent`` of labelled rows per class, in each ``within`` group.

    Each group's classes are summed in one task, so avoid high-cardinality columns such as IDs.
    """
    partition_clause = f"PARTITION BY {quoted_list(within)}" if within else ""
    counts = summarize(table, [*within, label], n_rows=f"sum({copies})")
    return counts.selectExpr(
        "*", f"100D * n_rows / sum(n_rows) OVER ({partition_clause}) AS percent"
    )

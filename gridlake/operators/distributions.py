"""Exact distributions of numeric columns, computed from value counts.

Spark's exact ``percentile`` holds all values of a column in one task's memory. Here the values
stay distributed, and a cumulative count locates each quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.operators.columns import (
    reindex_by_columns,
    resolve_column_names,
    numeric_columns,
)
from gridlake.operators.joins import keyed_join
from gridlake.operators.profile import value_counts
from gridlake.operators.sequences import Sequences
from gridlake.workspace import checkpointed

STATISTICS = ("n_values", "mean", "std", "min_value", "p25", "p50", "p75", "max_value")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per numeric column."""
    columns = numeric_columns(df) if columns is None else columns
    stats_df = describe_counts(_numeric_counts(df, columns), ["column_no"])
    return reindex_by_columns(stats_df, columns, n_values=0).drop("column_no")


def describe_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :data:`STATISTICS` per key from the count ``n`` of each distinct non-null ``value``."""
    counts = checkpointed(counts)
    group_cols = [quoted(key) for key in keys]
    totals = counts.groupBy(*group_cols).agg(
        *aliased_exprs(n_values="sum(n)", mean="sum(n * double(value)) / sum(n)")
    )
    cumulative_counts = Sequences.of(counts, keys, "value").running(
        counts, {"through": ("sum", "n")}, include_current=True
    )
    stat_exprs = aliased_exprs(
        std="sqrt(try_divide(sum(n * (value - mean) * (value - mean)), n_values - 1))",
        min_value="double(min(value))",
        p25=_quantile(0.25),
        p50=_quantile(0.5),
        p75=_quantile(0.75),
        max_value="double(max(value))",
    )
    return (
        keyed_join(cumulative_counts, totals, keys)
        .groupBy(*group_cols, "n_values", "mean")
        .agg(*stat_exprs)
    )


def _quantile(q: float) -> str:
    """Return a SQL aggregate that interpolates the value at 0-based index ``q * (n_values - 1)``."""
    index = f"({q}D * (n_values - 1))"
    low, high = (
        f"double(min(if(through > {fn}({index}), value, NULL)))"
        for fn in ("floor", "ceil")
    )
    return f"if({low} = {high}, {low}, {low} + ({high} - {low}) * ({index} - floor({index})))"


def histograms(
    df: DataFrame, n_bins: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute equal-width histograms between each column's min and max, omitting empty bins."""
    columns = numeric_columns(df) if columns is None else columns
    counts = checkpointed(_numeric_counts(df, columns))
    bounds = counts.groupBy("column_no").agg(
        *aliased_exprs(low="min(value)", high="max(value)", total="sum(n)")
    )
    bin_index = f"floor(try_divide({n_bins} * (value - low), high - low))"
    bins = (
        # Safe to broadcast: one row per column.
        counts.join(broadcast(bounds), "column_no")
        .groupBy(
            "column_no",
            *aliased_exprs(bin=f"least(coalesce({bin_index}, 0), {n_bins - 1})"),
        )
        .agg(
            *aliased_exprs(
                n_values="sum(n)",
                share="sum(n) / max(total)",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )
    return resolve_column_names(bins, columns)


def _numeric_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_counts(df, columns, "double").filter("value IS NOT NULL")

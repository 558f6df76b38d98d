"""Approximate statistics from mergeable sketches. All rows are read; only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.operators.columns import (
    reindex_by_columns,
    melt,
    resolve_column_names,
    nan_to_null,
    numeric_columns,
)
from gridlake.operators.profile import aggregate_per_column

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error of 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8_000

# Counters per column. The count error is at most about 3.5 * total rows / counters.
FREQUENT_VALUE_COUNTERS = 16_000

# Merge per-task sketches in intermediate groups first, so that no single task merges them all.
MERGE_GROUP = "spark_partition_id() % 256"


def distinct_sketch(expr: str) -> str:
    """Return a SQL aggregate that builds an HLL sketch of non-null values of any type."""
    # Hash first: the sketch supports only a few types and would ignore empty strings.
    return f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {DISTINCT_SKETCH_BITS})"


def approx_cardinality(table: DataFrame) -> DataFrame:
    """Return the exact ``n_non_null`` and the estimated ``approx_distinct`` of every column."""
    sketch_exprs = {
        name: f"struct(count({quoted(name)}) AS n, {distinct_sketch(quoted(name))} AS sketch)"
        for name in table.columns
    }

    def build_merge_aggs(name: str) -> dict[str, str]:
        return {
            "n_non_null": f"coalesce(sum({quoted(name)}.n), 0)",
            "approx_distinct": f"hll_sketch_estimate(hll_union_agg({quoted(name)}.sketch, true))",
        }

    grouped = (
        nan_to_null(table).selectExpr("*", f"{MERGE_GROUP} AS _group").groupBy("_group")
    )
    return aggregate_per_column(
        grouped.agg(*aliased_exprs(**sketch_exprs)), table.columns, build_merge_aggs
    )


def approx_quantiles(table: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return one ``estimate`` per numeric column and ``percentile``, without interpolation."""
    columns = numeric_columns(table)
    sketches = _sketch_columns(
        melt(table, columns, "double"),
        f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = (
        f"kll_sketch_get_quantile_double(sketch, array({probabilities})) AS values"
    )
    estimates = sketches.filter("n_values > 0").selectExpr(
        "column_no", "n_values", quantiles_expr
    )
    explode_expr = f"posexplode(array({', '.join(f'{p}L' for p in percentiles)})) AS (at, percentile)"
    return (
        reindex_by_columns(estimates, columns, n_values=0)
        .selectExpr("*", explode_expr)
        .selectExpr(
            "column_name", "percentile", "n_values", "get(values, at) AS estimate"
        )
    )


def frequent_values(
    table: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the string values that occur in roughly ``min_support`` of all rows or more.

    The threshold is lowered by 10% so that no value at ``min_support`` is missed. That margin
    exceeds the sketch's error for a support of 0.25% or more.
    """
    sketches = _sketch_columns(
        melt(table, columns, "string"),
        f"approx_top_k_accumulate(value, {FREQUENT_VALUE_COUNTERS})",
        f"approx_top_k_combine(sketch, {FREQUENT_VALUE_COUNTERS})",
    )
    threshold = 0.9 * min_support
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / threshold) + 1}))"
    )
    frequent = sketches.selectExpr(
        "column_no", "n_rows", f"{top_k_expr} AS (value, approx_rows)"
    ).filter(f"value IS NOT NULL AND approx_rows >= {threshold}D * n_rows")
    return resolve_column_names(frequent.drop("n_rows"), columns)


def _sketch_columns(melted: DataFrame, build_expr: str, merge_expr: str) -> DataFrame:
    """Build one ``sketch`` per melted column, with its exact ``n_rows`` and ``n_values``."""
    return (
        melted.groupBy("column_no", *aliased_exprs(_group=MERGE_GROUP))
        .agg(
            *aliased_exprs(
                n_rows="count(*)", n_values="count(value)", sketch=build_expr
            )
        )
        .groupBy("column_no")
        .agg(
            *aliased_exprs(
                n_rows="sum(n_rows)", n_values="sum(n_values)", sketch=merge_expr
            )
        )
    )

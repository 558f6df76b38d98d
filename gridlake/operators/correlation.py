"""Correlations between numeric columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridlake.functions.expressions import literal_list, aliased_exprs
from gridlake.functions.statistics import clamp
from gridlake.operators import comoments
from gridlake.operators.columns import (
    column_name_at,
    derive,
    exact_sort_keys,
    reindex_by_columns,
    melt_with_sort_keys,
    numeric_columns,
    packed,
)
from gridlake.operators.sequences import Sequences
from gridlake.workspace import written

# Pickle by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(comoments)


def correlation_matrix(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return Pearson ``corr`` and ``n_rows`` for each ordered pair ``column_a``, ``column_b``.

    ``corr`` is null where either column is constant over the pair's rows. The input is scanned
    once and not shuffled: each task emits one partial aggregate per pair.
    """
    columns = numeric_columns(df, exclude)
    packed_df = df.selectExpr(f"{packed(columns, 'double')} AS row")
    partial_moments = packed_df.mapInArrow(comoments.pair_moments, comoments.SCHEMA)

    # Shift the partition means by their minimum to preserve precision for large values such as IDs.
    mean_offsets = {
        f"step_{s}": f"mean_{s} - min(mean_{s}) OVER (PARTITION BY a, b)" for s in "ab"
    }

    def pool_moments(moment: str, x: str, y: str) -> str:
        return f"(sum({moment} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n))"

    denominator = " * ".join(
        f"sqrt{pool_moments(f'squares_{s}', f'step_{s}', f'step_{s}')}" for s in "ab"
    )
    corr_expr = (
        f"try_divide({pool_moments('products', 'step_a', 'step_b')}, {denominator})"
    )
    upper_triangle = (
        derive(partial_moments, **mean_offsets)
        .groupBy("a", "b")
        .agg(*aliased_exprs(n_rows="sum(n)", ratio=corr_expr))
    )

    n_cols = len(columns)
    column_pairs = df.sparkSession.range(0, n_cols * n_cols, 1, 1).selectExpr(
        f"int(id div {n_cols}) AS row_no", f"int(id % {n_cols}) AS column_no"
    )
    join_condition = expr(
        "a = least(row_no, column_no) AND b = greatest(row_no, column_no)"
    )
    # Safe to broadcast: one row per pair of columns.
    return column_pairs.join(
        broadcast(upper_triangle), join_condition, "left"
    ).selectExpr(
        f"{column_name_at(columns, 'row_no')} AS column_a",
        f"{column_name_at(columns)} AS column_b",
        "coalesce(n_rows, 0) AS n_rows",
        f"{clamp('if(a = b, sign(ratio), ratio)', -1.0, 1.0)} AS corr",
    )


def target_correlation(matrix: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Filter a correlation matrix to ``targets``, keyed by ``target`` and ``column_name``."""
    return matrix.filter(f"column_a IN ({literal_list(targets)})").selectExpr(
        "column_a AS target", "column_b AS column_name", "n_rows", "corr"
    )


def find_redundant_groups(matrix: DataFrame, threshold: float) -> DataFrame:
    """Find connected components of columns linked by ``abs(corr) >= threshold``.

    Returns ``column_name``, ``group_name`` (the group's first name in sort order), ``group_size``
    and ``n_links``. The graph has one node per column regardless of row count, so its transitive
    closure can be computed within a single row.
    """
    edge_condition = f"abs(corr) >= {threshold}D AND column_a != column_b"
    nodes = matrix.groupBy(*aliased_exprs(column_name="column_a")).agg(
        *aliased_exprs(links=f"collect_set(if({edge_condition}, column_b, NULL))")
    )
    adjacency_map = "map_from_entries(collect_list(struct(column_name, links)) OVER ())"
    add_neighbours = "(found, step) -> array_union(found, flatten(transform(found, name -> graph[name])))"
    reachable = f"aggregate(map_keys(graph), array_append(links, column_name), {add_neighbours})"
    return derive(derive(nodes, graph=adjacency_map), members=reachable).selectExpr(
        "column_name",
        "array_min(members) AS group_name",
        "bigint(size(members)) AS group_size",
        "bigint(size(links)) AS n_links",
    )


def rank_correlation(
    df: DataFrame, target: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Compute each numeric column's ``spearman`` correlation with ``target``, averaging tied ranks.

    Ranks are computed over distinct values rather than rows, and large integers compare exactly.
    """
    columns = numeric_columns(df, exclude)
    target_high, target_low = exact_sort_keys(df, target)
    pair_counts = written(
        melt_with_sort_keys(df, columns, target=target_high, target_rest=target_low)
        .filter("value IS NOT NULL AND target IS NOT NULL")
        .groupBy("column_no", "value", "value_rest", "target", "target_rest")
        .agg(*aliased_exprs(n="count(*)"))
    )
    value_keys, target_keys = (
        ["column_no", name, f"{name}_rest"] for name in ("value", "target")
    )
    target_counts = written(
        pair_counts.groupBy(*target_keys).agg(*aliased_exprs(n="sum(n)"))
    )
    # Safe to broadcast: one row per column.
    totals = broadcast(
        target_counts.groupBy("column_no").agg(*aliased_exprs(n_rows="sum(n)"))
    )

    def with_centred_ranks(
        counts: DataFrame, order_col: str, rank_col: str
    ) -> DataFrame:
        cumulative_counts = Sequences.of(counts, ["column_no"], order_col).running(
            counts,
            {"through": ("sum", "n")},
            include_current=True,
            then_by=[f"{order_col}_rest"],
        )
        return derive(
            cumulative_counts.join(totals, "column_no"),
            **{rank_col: "through - (n + n_rows) / 2"},
        )

    # Rows with the same value share a rank, so pre-aggregate target ranks before ranking the values.
    target_ranks = written(
        with_centred_ranks(target_counts, "target", "y").select(*target_keys, "y")
    )
    value_stats = written(
        pair_counts.join(target_ranks, target_keys)
        .groupBy(*value_keys)
        .agg(*aliased_exprs(n="sum(n)", sum_y="sum(n * y)", sum_yy="sum(n * y * y)"))
    )
    corr_expr = "try_divide(sum(x * sum_y), sqrt(sum(n * x * x) * sum(sum_yy)))"
    report = (
        with_centred_ranks(value_stats, "value", "x")
        .groupBy("column_no", "n_rows")
        .agg(*aliased_exprs(spearman=clamp(corr_expr, -1.0, 1.0)))
    )
    return reindex_by_columns(report, columns, n_rows=0).drop("column_no")

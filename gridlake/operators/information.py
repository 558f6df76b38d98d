"""Mutual information, in nats, between each feature and a class label.

Numeric features use the nearest-neighbour estimator of Ross (2014, PLoS ONE 9(2): e87357)::

    psi(N) + mean psi(k) - mean psi(class size) - mean psi(m)

where ``m`` counts the rows of any class that lie closer to a row than its ``k``-th nearest
same-class neighbour, including the row itself. The estimator needs distinct values, so ties are
usually broken with random jitter. This module computes the expectation over that jitter instead:
equidistant rows come in random order, so the expected ``psi(m)`` depends only on counts. Scores are
therefore deterministic, and after one aggregation the cost scales with distinct values, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, lag, struct

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.functions.statistics import digamma
from gridlake.operators.columns import (
    derive,
    drop_missing_rows,
    reindex_by_columns,
    melt,
    numeric_columns,
    text_columns,
)
from gridlake.operators.joins import keyed_join
from gridlake.operators.ordering import row_number_expr
from gridlake.operators.sequences import Sequences
from gridlake.workspace import checkpointed, written

# Relative tolerance for comparing distances: 0.3 - 0.2 != 0.2 - 0.1 in floating point.
DISTANCE_TOLERANCE = 1e-9

# Infinite values are clipped to this magnitude so that all distances stay finite.
LARGEST_VALUE = 1e300

# Nodes of the trapezoid rule, in log space, for an integral against exp(-t) from 0 to infinity.
QUADRATURE_NODES = tuple(math.exp(0.75 * step) for step in range(-12, 5))


def mutual_information(
    df: DataFrame, label_col: str, exclude: Collection[str] = (), n_neighbours: int = 3
) -> DataFrame:
    """Rank numeric columns by mutual information, returning ``column_name``, ``mi`` and ``place``.

    Missing values are filled with 0. Unlabelled rows and single-row classes are excluded.
    """
    columns = numeric_columns(df, {label_col, *exclude})
    melted = melt(
        drop_missing_rows(df, [label_col]), columns, "double", label=quoted(label_col)
    )
    groups = _tie_groups(derive(melted, value="coalesce(value, 0D)"), n_neighbours)
    by_column, by_class = Sequences.of_each(
        groups, [["column_no"], ["column_no", "label"]], "value"
    )
    radii = checkpointed(_compute_knn_radii(groups, by_class, n_neighbours))
    sparse_terms = _expected_digamma(
        _count_within_radius(groups, by_column, radii)
    ).selectExpr("column_no", "0L AS n_rows", "-n * expected_digamma AS terms")
    score = f"greatest(0D, {digamma('sum(n_rows)')} + sum(terms) / sum(n_rows))"
    terms = _terms_within_ties(groups).unionByName(sparse_terms)
    scores = terms.groupBy("column_no").agg(*aliased_exprs(mi=score))
    report = reindex_by_columns(scores, columns, mi=0.0).drop("column_no")
    return derive(report, place=row_number_expr("mi DESC, column_name"))


def _terms_within_ties(groups: DataFrame) -> DataFrame:
    """Sum, per value, the estimator terms that do not depend on neighbouring values.

    Every row contributes ``psi(k) - psi(class size)``. A row tied with ``k`` same-class neighbours
    also has a closed-form mean ``psi(m)``, namely ``psi(k) - psi(n) + psi(rows at that value)``.
    """
    same_class_term = (
        f"sum(n * ({digamma('greatest(n, k)')} - {digamma('class_size')}))"
    )
    all_classes_term = f"sum(if(n > k, n, 0)) * {digamma('sum(n)')}"
    agg_exprs = aliased_exprs(
        n_rows="sum(n)", terms=f"{same_class_term} - {all_classes_term}"
    )
    return groups.groupBy("column_no", "value").agg(*agg_exprs).drop("value")


def _tie_groups(melted: DataFrame, n_neighbours: int) -> DataFrame:
    """Count rows (``n``) per column, value and label, and add their ``class_size`` and ``k``."""
    clipped = f"greatest(-{LARGEST_VALUE}D, least(value, {LARGEST_VALUE}D))"
    counts = checkpointed(
        melted.groupBy("column_no", *aliased_exprs(value=clipped), "label").agg(
            *aliased_exprs(n="count(*)")
        )
    )
    classes = (
        counts.filter("column_no = 0")
        .groupBy("label")
        .agg(
            *aliased_exprs(class_size="sum(n)", k=f"least({n_neighbours}, sum(n) - 1)")
        )
        .filter("k > 0")
    )
    # Materialize the classes so Spark knows their size when deciding whether to broadcast them.
    return keyed_join(counts, written(classes), ["label"])


def _compute_knn_radii(
    groups: DataFrame, by_class: Sequences, n_neighbours: int
) -> DataFrame:
    """Find the distance to the k-th same-class neighbour for each tie group of at most k rows.

    ``mates_inside`` counts same-class neighbours closer than ``near``. ``mates_on_rim`` counts those
    on the boundary, that is between ``near`` and ``far``.
    """

    def get_adjacent_groups(window: WindowSpec) -> dict[str, Column]:
        offsets = [
            offset for offset in range(-n_neighbours, n_neighbours + 1) if offset
        ]
        group = struct("value", "n")
        return {
            "adjacent": array(*[lag(group, offset).over(window) for offset in offsets])
        }

    def count_neighbours(condition: str) -> str:
        return f"aggregate(mates, 0L, (total, m) -> total + if(m.distance {condition}, m.n, 0))"

    sparse_groups = by_class.nearby(groups, n_neighbours, get_adjacent_groups).filter(
        "n <= k"
    )
    distance = "a -> struct(abs(a.value - value) AS distance, a.n)"
    has_k_neighbours = f"n - 1 + {count_neighbours('<= candidate.distance')} >= k"
    return sparse_groups.selectExpr(
        *groups.columns,
        f"transform(array_compact(adjacent), {distance}) AS mates",
        f"array_min(filter(mates, candidate -> {has_k_neighbours}).distance) AS radius",
        f"radius * {1 - DISTANCE_TOLERANCE}D AS near",
        f"radius * {1 + DISTANCE_TOLERANCE}D AS far",
        f"n - 1 + {count_neighbours('< near')} AS mates_inside",
        f"{count_neighbours('BETWEEN near AND far')} AS mates_on_rim",
    ).drop("mates", "radius")


def _count_within_radius(
    groups: DataFrame, by_column: Sequences, radii: DataFrame
) -> DataFrame:
    """Count the rows of any class ``inside`` each group's radius and on its boundary (``on_rim``).

    Four boundary markers per group are merged into the sorted values. Differences of the running
    row count at the markers give both counts without a range join.
    """
    query_point = (
        "struct(value, label, n, k - mates_inside AS wanted, mates_on_rim) AS asker"
    )
    markers = radii.selectExpr(
        "column_no",
        query_point,
        "0L AS n",
        """stack(4, value - far, -1, false, value - near, 1, true,
                    value + near, -1, true, value + far, 1, false) AS (at, turn, is_inner)""",
    ).withColumnRenamed("at", "value")
    value_counts = groups.selectExpr("column_no", "value", "n", "0 AS turn")
    cumulative_counts = by_column.running(
        markers.unionByName(value_counts, allowMissingColumns=True),
        {"passed": ("sum", "n")},
        include_current=True,
        then_by=["turn"],
    )
    return (
        cumulative_counts.filter("turn != 0")
        .groupBy("column_no", "asker")
        .agg(
            *aliased_exprs(
                inside="sum(if(is_inner, -turn * passed, 0))",
                on_rim="sum(turn * passed)",
            )
        )
        .groupBy("column_no", "inside", "on_rim", "asker.wanted", "asker.mates_on_rim")
        .agg(*aliased_exprs(n="sum(asker.n)"))
    )


def _expected_digamma(counts: DataFrame) -> DataFrame:
    """Add the expected ``psi(m)`` over all random orderings of the rows on the boundary.

    The ``wanted``-th same-class neighbour falls at a Beta-distributed fraction ``u`` of the ordering,
    and a binomial number of other rows precede it. ``u`` is integrated out by quadrature. The
    binomial uses a second-order expansion, accurate to about 0.002 for three neighbours.
    """
    nodes = ", ".join(
        f"struct({t}D AS t, {t * math.exp(-t)}D AS w)" for t in QUADRATURE_NODES
    )
    fraction = "-expm1(-node.t / (mates_on_rim + 1 - wanted))"
    points = f"""transform(array({nodes}), node -> struct(
        node.w * pow({fraction}, wanted - 1) AS weight,
        inside + wanted - 1 + (on_rim - mates_on_rim) * {fraction} AS m,
        (on_rim - mates_on_rim) * {fraction} * (1 - ({fraction})) AS variance))"""
    integrand = f"{digamma('p.m')} - p.variance / (2 * (p.m * p.m - p.m + 0.5D))"
    weighted_sum = (
        f"aggregate(points, 0D, (total, p) -> total + p.weight * ({integrand}))"
    )
    total_weight = "aggregate(points, 0D, (total, p) -> total + p.weight)"
    return derive(
        derive(counts, points=points),
        expected_digamma=f"{weighted_sum} / {total_weight}",
    )


def categorical_mutual_information(
    df: DataFrame,
    label_col: str,
    exclude: Collection[str] = (),
    classes: Sequence[int] = (),
) -> DataFrame:
    """Return ``column_name``, ``n_categories`` and unsmoothed ``mi`` for each string column.

    Null is treated as its own category. The score is the label's entropy minus its conditional
    entropy given the category, so a unique identifier scores as high as the label itself.

    Passing every possible label in ``classes`` avoids one of the two shuffles of the categories.
    Any other label then raises an error.
    """
    columns = text_columns(df, {label_col, *exclude})
    # An extra constant column yields the label's marginal entropy in the same pass.
    labelled = derive(drop_missing_rows(df, [label_col]), _constant="''")
    melted = melt(labelled, [*columns, "_constant"], "string", label=quoted(label_col))
    entropies = (
        _weighted_entropy_per_category(melted, classes)
        .groupBy("column_no")
        .agg(
            *aliased_exprs(n_categories="count(*)", entropy="sum(doubt) / sum(n_rows)")
        )
    )
    label_entropy = f"max(if(column_no = {len(columns)}, entropy, NULL)) OVER ()"
    scores = entropies.selectExpr(
        "column_no",
        "n_categories",
        f"if(n_categories = 1, 0D, greatest(0D, {label_entropy} - entropy)) AS mi",
    )
    return reindex_by_columns(scores, columns, n_categories=0, mi=0.0).drop("column_no")


def _weighted_entropy_per_category(
    melted: DataFrame, classes: Sequence[int]
) -> DataFrame:
    """Return each category's ``n_rows`` and its label entropy multiplied by that count (``doubt``)."""
    if not classes:
        counts = melted.groupBy("column_no", "value", "label").agg(
            *aliased_exprs(n="count(*)")
        )
        return counts.groupBy("column_no", "value").agg(
            *aliased_exprs(
                n_rows="sum(n)", doubt="sum(n) * ln(sum(n)) - sum(n * ln(n))"
            )
        )
    class_counts = {
        f"n_{i}": f"count_if(label = {c})" for i, c in enumerate(sorted(set(classes)))
    }
    counts = melted.groupBy("column_no", "value").agg(
        *aliased_exprs(n_rows="count(*)", **class_counts)
    )
    all_labels_known = f"n_rows = {' + '.join(class_counts)}"
    sum_n_log_n = " + ".join(f"{n} * ln(greatest({n}, 1))" for n in class_counts)
    error_expr = "raise_error('a label is none of the named classes')"
    return derive(
        counts,
        doubt=f"if({all_labels_known}, n_rows * ln(n_rows) - ({sum_n_log_n}), {error_expr})",
    )

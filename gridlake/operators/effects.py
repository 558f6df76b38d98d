"""Ridge regression on two categorical factors, each with any number of levels.

MLlib keeps a model's coefficients on one machine; here they are rows of a DataFrame. Given the
effects of the second factor, those of the first are regularized means, so only the second factor is
solved for, using conjugate gradients with a diagonal preconditioner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation

from gridlake.functions.expressions import literal, aliased_exprs, quoted
from gridlake.operators.joins import prepare_skew_join
from gridlake.workspace import checkpointed

# The solver has converged once the largest absolute preconditioned residual is below this.
TOLERANCE = 1e-9
MAX_STEPS = 2_000

# Solver vectors, stored as columns with one row per level. "image" is the system matrix times
# the search direction, and "product" is that matrix times the preconditioned residual.
VECTOR_COLUMNS = ("diagonal", "effect", "residual", "direction", "image", "product")


def fit_two_way_effects(
    df: DataFrame, factor_a: str, factor_b: str, outcome: str, penalty: float
) -> DataFrame:
    """Decompose an outcome into its ``mean`` and one ``effect`` per level of two string columns.

    Minimizes the squared errors plus ``penalty`` times the squared effects. Returns one row per
    ``factor`` (the column name) and ``level``, with its ``n_rows``.
    """
    cells = checkpointed(
        df.groupBy(*aliased_exprs(a=quoted(factor_a), b=quoted(factor_b))).agg(
            *aliased_exprs(n="count(*)", total=f"sum(double({quoted(outcome)}))")
        )
    )
    mean = cells.selectExpr("coalesce(sum(total) / sum(n), 0D)").first()[0]
    join_on_a = prepare_skew_join(cells, "a")
    join_on_b = prepare_skew_join(cells, "b")
    weight = f"(sum(n) + {penalty}D)"
    centered_sum = f"(total - n * {mean}D)"

    def fit_factor_a(cells_df: DataFrame, residual: str) -> DataFrame:
        """Estimate the first factor's effects as the regularized mean residual per level."""
        return cells_df.groupBy("a").agg(
            *aliased_exprs(n_rows="sum(n)", effect=f"sum({residual}) / {weight}")
        )

    def apply_coupling(updates: DataFrame) -> DataFrame:
        """Compute how much refitting the first factor offsets an update to the second's effects."""
        return join_on_a(fit_factor_a(join_on_b(updates), "n * move")).selectExpr(
            "b", "-n * effect AS product"
        )

    system = (
        join_on_a(fit_factor_a(cells, centered_sum))
        .groupBy("b")
        .agg(
            *aliased_exprs(
                diagonal=weight, residual=f"sum({centered_sum} - n * effect)"
            )
        )
    )
    solution = _solve_conjugate_gradient(system, apply_coupling)
    effects_a = fit_factor_a(
        join_on_b(solution.select("b", "effect")), f"{centered_sum} - n * effect"
    )
    effects_b = solution.selectExpr(
        "b", f"bigint(round(diagonal - {penalty}D))", "effect"
    )
    effects = effects_a.selectExpr(literal(factor_a), "*").union(
        effects_b.selectExpr(literal(factor_b), "*")
    )
    return effects.toDF("factor", "level", "n_rows", "effect").selectExpr(
        "*", f"{mean}D AS mean"
    )


def _solve_conjugate_gradient(
    system: DataFrame, coupling_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run Chronopoulos-Gear (1989) CG, observing all inner products on one checkpoint per iteration."""
    vector_sums = aliased_exprs(**{name: f"sum({name})" for name in VECTOR_COLUMNS})
    metric_exprs = aliased_exprs(
        size="sum(residual * residual / diagonal)",
        curvature="sum(product * residual / diagonal)",
        largest_move="max(abs(residual / diagonal))",
    )
    state = system.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS image")
    prev_norm_sq = alpha = None
    for _ in range(MAX_STEPS):
        coupling_terms = coupling_fn(
            state.selectExpr("b", "residual / diagonal AS move")
        )
        terms = state.selectExpr("*", "residual AS product").unionByName(
            coupling_terms, allowMissingColumns=True
        )
        observation = Observation()
        state = checkpointed(
            terms.groupBy("b").agg(*vector_sums).observe(observation, *metric_exprs)
        )
        metrics = observation.get
        if (metrics.get("largest_move") or 0.0) < TOLERANCE:
            return state
        norm_sq = metrics["size"]
        curvature = metrics["curvature"]
        beta = norm_sq / prev_norm_sq if alpha else 0.0
        prev_norm_sq = norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha if alpha else curvature)
        direction = f"(residual / diagonal + {beta}D * direction)"
        direction_product = f"(product + {beta}D * image)"
        state = state.selectExpr(
            "b",
            "diagonal",
            f"effect + {alpha}D * {direction} AS effect",
            f"residual - {alpha}D * {direction_product} AS residual",
            f"{direction} AS direction",
            f"{direction_product} AS image",
        )
    raise ArithmeticError(f"the effects did not settle within {MAX_STEPS} steps")

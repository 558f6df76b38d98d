"""Statistical expressions that Spark lacks. Expressions are passed and returned as SQL strings."""

from __future__ import annotations


def pearson(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation over rows where both values are non-null.

    Returns null if either input is constant, whereas the built-in ``corr`` raises in ANSI mode.
    Constants are detected with min and max, since their merged variances may not be exactly zero.
    """

    def is_non_constant(value: str, other: str) -> str:
        paired_value = f"if(({other}) IS NULL, NULL, {value})"
        return f"min({paired_value}) < max({paired_value})"

    denominator = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    correlation = f"try_divide(regr_sxy({y}, {x}), {denominator})"
    return f"if({is_non_constant(x, y)} AND {is_non_constant(y, x)}, {clamp(correlation, -1.0, 1.0)}, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to ``[low, high]``. Returns null for null or NaN input."""
    return (
        f"CASE WHEN isnan({value}) THEN NULL WHEN {value} < {low}D THEN {low}D "
        f"WHEN {value} > {high}D THEN {high}D ELSE {value} END"
    )


def digamma(x: str) -> str:
    """Approximate the digamma function for ``x >= 1`` to within 1e-8.

    The recurrence relation shifts the argument up by five, where the asymptotic series is accurate.
    """
    z = f"({x} + 5D)"
    z_sq = f"({z} * {z})"
    series = (
        f"ln({z}) - 0.5D / {z} - (1D/12 - (1D/120 - 1D/252 / {z_sq}) / {z_sq}) / {z_sq}"
    )
    recurrence_terms = " - ".join(f"1D / ({x} + {step}D)" for step in range(5))
    return f"({series} - {recurrence_terms})"

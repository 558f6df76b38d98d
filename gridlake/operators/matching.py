"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.functions.expressions import quoted


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match strings from two single-column DataFrames within one insertion, deletion or substitution.

    Returns both columns and their ``distance``, 0 or 1. Each string is expanded into patterns with
    one wildcard, which either replaces a character or is inserted between two. Strings share a
    pattern if and only if they are within one edit, so the join produces only matches.
    """
    (left_col,), (right_col,) = map(quoted, left.columns), map(quoted, right.columns)
    # Force a sort-merge join: Spark sizes the exploded patterns like their input and would broadcast them.
    patterns = _wildcard_patterns(right, right_col).hint("merge")
    pairs = (
        _wildcard_patterns(left, left_col)
        .join(patterns, "_pattern")
        .select(left_col, right_col)
        .distinct()
    )
    return pairs.selectExpr(
        left_col,
        right_col,
        f"bigint(levenshtein({left_col}, {right_col}, 1)) AS distance",
    ).filter("distance >= 0")


def _wildcard_patterns(df: DataFrame, text_col: str) -> DataFrame:
    # Position 2i inserts the wildcard before character i + 1, and position 2i + 1 replaces it.
    positions = df.distinct().selectExpr(
        text_col, f"explode(sequence(0, 2 * length({text_col}))) AS _slot"
    )
    prefix = f"left({text_col}, int(_slot div 2))"
    suffix = f"substring({text_col}, int((_slot + 1) div 2) + 1)"
    return positions.selectExpr(text_col, f"xxhash64({prefix}, {suffix}) AS _pattern")

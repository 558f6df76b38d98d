"""Deduplication of versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import select_columns

MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def latest_per_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Nulls rank lowest; ties break arbitrarily.

    This is an aggregation, so each task shuffles one row per key regardless of the number of
    versions or duplicates, and unused columns are pruned from the scan.
    """
    sort_key = f"struct({quoted_list(order_by)})"
    # A plain timestamp, unlike a struct, lets Spark use hash aggregation.
    if len(order_by) == 1 and dict(table.dtypes)[order_by[0]] == "timestamp_ntz":
        sort_key = f"coalesce({quoted(order_by[0])}, {MIN_TIMESTAMP})"
    aggs = {
        name: f"max_by({quoted(name)}, {sort_key})"
        for name in table.columns
        if name not in keys
    }
    return select_columns(
        table.groupBy(*map(quoted, keys)).agg(*aliased_exprs(**aggs)), table.columns
    )

"""Sorting, top-N selection and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, lit, nanvl

from gridlake.functions.expressions import quoted
from gridlake.operators.columns import FLOATING_TYPES, derive
from gridlake.workspace import checkpointed

# monotonically_increasing_id stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33


def sort_by_metric(
    table: DataFrame,
    metric: str,
    tiebreakers: Sequence[str] = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Sort by ``metric``, with nulls and NaNs last in either direction, then by ``tiebreakers``."""
    metric_col: Column = col(quoted(metric))
    if dict(table.dtypes)[metric] in FLOATING_TYPES:
        metric_col = nanvl(metric_col, lit(None))
    sort_key = (
        metric_col.desc_nulls_last() if descending else metric_col.asc_nulls_last()
    )
    return table.orderBy(
        sort_key, *[asc_nulls_last(quoted(name)) for name in tiebreakers]
    )


def head_rows(table: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, which is required as DataFrames are unordered."""
    return sort_by_metric(table, order_by[0], order_by[1:]).limit(n)


def row_number_expr(order_by: str, within: str | None = None) -> str:
    """Return a SQL expression for a 1-based row number, computed in a single task.

    Use only for reports whose size does not grow with the data, such as one row per column.
    """
    partition_clause = f"PARTITION BY {quoted(within)} " if within else ""
    return f"bigint(row_number() OVER ({partition_clause}ORDER BY {order_by}))"


def with_global_row_number(sorted_table: DataFrame) -> DataFrame:
    """Add a 1-based row number, ``place``, to a sorted table without moving it to one partition.

    Each partition numbers its own rows, offset by the row count of the preceding partitions.
    """
    # Sorting samples its partition bounds, so checkpoint the IDs before they are read twice.
    with_ids = checkpointed(derive(sorted_table, _id="monotonically_increasing_id()"))
    rows = derive(with_ids, _part=f"shiftright(_id, {ROW_NUMBER_BITS})")
    offsets = (
        rows.groupBy("_part")
        .count()
        .selectExpr("_part", "sum(count) OVER (ORDER BY _part) - count AS _before")
    )
    # The offsets have one row per partition, so they are small enough to broadcast.
    return rows.join(broadcast(offsets), "_part").selectExpr(
        *map(quoted, sorted_table.columns),
        f"_before + _id % {1 << ROW_NUMBER_BITS} + 1 AS place",
    )

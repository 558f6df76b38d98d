"""Skew-aware window operations that split hot keys across tasks.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices on the order column. Slices are processed in parallel and exchange only a few rows each.
Other keys form a single slice, and with no hot keys the plan is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import derive
from gridlake.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    sample_for_hot_keys,
)

MAX_SLICES = 4096


@dataclass(frozen=True)
class Sequences:
    """A window partitioned by ``keys`` and ordered by the non-null numeric column ``order``."""

    keys: tuple[str, ...]
    order: str
    hot: HotKeys = HotKeys()
    cuts: tuple[float, ...] = ()

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], order_by: str) -> Sequences:
        """Detect the hot keys in ``table`` and compute their slice boundaries.

        The result is valid for any table, so pass the cheapest one with a similar key
        distribution, such as the stored table that the actual input is derived from.
        """
        return cls.of_each(table, [keys], order_by)[0]

    @classmethod
    def of_each(
        cls, table: DataFrame, key_sets: Sequence[Sequence[str]], order_by: str
    ) -> list[Sequences]:
        """Apply :meth:`of` to several key sets, sharing one hot key detection scan."""
        return [
            cls(
                tuple(keys),
                order_by,
                hot_keys,
                _compute_slice_boundaries(table, keys, order_by, hot_keys),
            )
            for keys, hot_keys in zip(key_sets, find_hot_keys(table, *key_sets))
        ]

    def running(
        self,
        table: DataFrame,
        aggs: Mapping[str, tuple[str, str]],
        *,
        include_current: bool,
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add running aggregates per key, which are null where the window frame is empty.

        ``aggs`` maps each output column to a function (``sum``, ``min`` or ``max``) and the SQL
        expression to aggregate. ``then_by`` breaks ties on the order column.
        """
        rows = derive(table, **{name: argument for name, (_, argument) in aggs.items()})
        agg_exprs = {
            name: f"{function}({quoted(name)})" for name, (function, _) in aggs.items()
        }

        def accumulate(
            source: DataFrame,
            partition_by: Sequence[str],
            order_by: str,
            frame_end: str,
        ) -> DataFrame:
            window = (
                f"PARTITION BY {quoted_list(partition_by)} ORDER BY {order_by} "
                f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
            )
            return derive(
                source,
                **{name: f"{expr} OVER ({window})" for name, expr in agg_exprs.items()},
            )

        order_by = quoted_list([self.order, *then_by])
        frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
        if not self.cuts:
            return accumulate(rows, self.keys, order_by, frame_end)

        # Seed each slice with an extra row holding the aggregates of all preceding slices.
        rows = self._sliced(rows)
        slice_keys = [*self.keys, "_slice"]
        slice_totals = (
            rows.filter("_slice >= 0")
            .groupBy(*map(quoted, slice_keys))
            .agg(*aliased_exprs(**agg_exprs))
        )
        seed_rows = derive(
            accumulate(slice_totals, self.keys, "_slice", "1 PRECEDING"), _opening="1"
        )
        seeded = rows.unionByName(seed_rows, allowMissingColumns=True)
        result = accumulate(
            seeded, slice_keys, f"_opening NULLS LAST, {order_by}", frame_end
        )
        return result.filter("_opening IS NULL").drop("_slice", "_opening")

    def nearby(
        self,
        table: DataFrame,
        max_offset: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``max_offset`` preceding or following rows.

        ``build_columns`` receives the ordered window. The order column must be unique within a key.
        """
        keys = [quoted(key) for key in self.keys]
        order_by = quoted(self.order)
        key_window = Window.partitionBy(*keys).orderBy(order_by)
        if not self.cuts:
            return table.withColumns(build_columns(key_window))

        slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_by)

        def is_near_boundary(distance: int) -> Column:
            before, after = (
                shift(order_by, distance).over(slice_window) for shift in (lag, lead)
            )
            return (col("_slice") >= 0) & (before.isNull() | after.isNull())

        # Recompute boundary rows using only the context rows: at most 4 * max_offset per slice.
        flags = {
            "_redo": is_near_boundary(max_offset),
            "_context": is_near_boundary(2 * max_offset),
        }
        rows = self._sliced(table).withColumns(flags)
        interior_rows = rows.withColumns(build_columns(slice_window)).filter(
            "NOT _redo"
        )
        boundary_rows = (
            rows.filter("_context")
            .withColumns(build_columns(key_window))
            .filter("_redo")
        )
        return interior_rows.unionByName(boundary_rows).drop("_slice", *flags)

    def latest_before(
        self, table: DataFrame, snapshots: DataFrame, output_col: str
    ) -> DataFrame:
        """As-of join: add the key's latest snapshot from strictly before each row, as a struct.

        ``snapshots`` must also have the key and order columns. The struct holds its order column
        and other non-key columns, and is null if there is no earlier snapshot. To avoid a range
        join, the tables are unioned and the latest snapshot is forward-filled.
        """
        join_cols = [*self.keys, self.order]
        struct_cols = [
            self.order,
            *(name for name in snapshots.columns if name not in join_cols),
        ]
        snapshot_structs = snapshots.selectExpr(
            *map(quoted, join_cols),
            f"struct({quoted_list(struct_cols)}) AS _snapshot",
            "1 AS _turn",
        )
        combined = derive(table, _turn="0").unionByName(
            snapshot_structs, allowMissingColumns=True
        )
        aggs = {output_col: ("max", "_snapshot")}
        forward_filled = self.running(
            combined, aggs, include_current=True, then_by=["_turn"]
        )
        return forward_filled.filter("_turn = 0").drop("_snapshot", "_turn")

    def _sliced(self, table: DataFrame) -> DataFrame:
        """Add ``_slice``: the order column's bucket index for hot keys, and -1 for other keys."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_at", outputCol="_slice", handleInvalid="keep"
        )
        bucketed = bucketizer.transform(
            derive(table, _at=f"CAST({quoted(self.order)} AS double) + 0D")
        )
        return derive(
            bucketed, _slice=f"if({self.hot.test(self.keys)}, int(_slice), -1)"
        ).drop("_at")


def _compute_slice_boundaries(
    table: DataFrame, keys: Sequence[str], order_by: str, hot_keys: HotKeys
) -> tuple[float, ...]:
    """Return approximate quantiles of the order column that split the hot keys' rows evenly."""
    if not hot_keys:
        return ()
    n_slices = min(
        MAX_SLICES,
        2 * math.ceil(hot_keys.n_rows / get_hot_key_threshold(table.sparkSession)),
    )
    probabilities = [i / n_slices for i in range(1, n_slices)]
    sample, _ = sample_for_hot_keys(table)
    boundaries = sample.filter(hot_keys.test(keys)).approxQuantile(
        quoted(order_by), probabilities, 0.25 / n_slices
    )
    return tuple(
        sorted({boundary + 0.0 for boundary in boundaries if math.isfinite(boundary)})
    )

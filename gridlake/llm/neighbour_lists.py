"""Tables of neighbour lists sorted by descending score, and the block joins that update them.

Graph construction and search both maintain such a table. Each row has an ``id``, its ``vector``,
its current top ``neighbours`` with their ``scores``, and the newly added neighbours in ``fresh``.
Rows are hash-partitioned into bounded-size blocks, and lists are packed into binary values, so a
single joined row holds all the data for one (id, block) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from gridlake.llm.arrays import (
    GOLDEN_GAMMA,
    row_indices_to_bounds,
    mix64,
    bounds_to_row_indices,
    pack,
    concat_ranges,
    run_bounds,
    unpack,
)
from gridlake.operators.columns import derive

NEIGHBOUR_LISTS_SCHEMA = (
    "block int, id long, vector binary, neighbours binary, scores binary, fresh binary"
)
CANDIDATES_SCHEMA = "block int, id long, neighbours binary, scores binary"
REQUESTS_SCHEMA = (
    "block int, id long, vector binary, floor float, floor_id long, targets binary"
)
SENDER_COLUMNS = ["id", "vector", "floor", "floor_id"]

# Prune to the top k per row once pending candidates exceed both this limit and the retained count.
MAX_PENDING_CANDIDATES = 1 << 19

Batches = Iterator[pa.RecordBatch]


class Offers(NamedTuple):
    """Candidate neighbours as parallel arrays of row indices, neighbour ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, rows: np.ndarray) -> Offers:
        """Unpack a table's neighbour lists, assigning the i-th list to row ``rows[i]``."""
        ids, bounds = unpack(table["neighbours"], np.int64)
        return cls(
            rows[bounds_to_row_indices(bounds)],
            ids,
            unpack(table["scores"], np.float32)[0],
        )

    @classmethod
    def best(cls, chunks: Iterable[Offers], k: int) -> Offers:
        """Return the top k distinct ids per row, sorted by row, descending score, then id."""
        pending = [
            cls(*(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float32)))
        ]
        n_pending = 0
        for chunk in chunks:
            pending.append(chunk)
            n_pending += len(chunk.rows)
            if n_pending > max(MAX_PENDING_CANDIDATES, len(pending[0].rows)):
                pending = [cls(*map(np.concatenate, zip(*pending)))._top(k)]
                n_pending = 0
        return cls(*map(np.concatenate, zip(*pending)))._top(k)

    def _top(self, k: int) -> Offers:
        keys = self.keys()
        order = np.argsort(keys)
        distinct = self.take(order[run_bounds(keys[order])[:-1]])
        # Interpreting float bits as sign-magnitude integers preserves their sort order.
        bits = distinct.scores.view(np.int32).astype(np.int64)
        sort_keys = (distinct.rows << 33) - np.where(
            bits < 0, -(bits & 0x7FFFFFFF), bits
        )
        order = np.argsort(sort_keys)
        run_lengths = np.diff(run_bounds(sort_keys[order]))
        tied_idx = order[is_tied := np.repeat(run_lengths > 1, run_lengths)]
        order[is_tied] = tied_idx[
            np.lexsort((distinct.ids[tied_idx], sort_keys[tied_idx]))
        ]
        bounds = run_bounds(distinct.rows[order])
        return distinct.take(
            order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        )

    def keys(self) -> np.ndarray:
        """Return a hash of each candidate's (row, id) pair."""
        return mix64(self.ids) + self.rows.view(np.uint64) * GOLDEN_GAMMA

    def take(self, indexer: np.ndarray) -> Offers:
        """Select candidates by index array or boolean mask."""
        return Offers(*(column[indexer] for column in self))

    def above(self, floors: np.ndarray, floor_ids: np.ndarray) -> Offers:
        """Keep candidates that score above their row's floor, or tie and have a smaller id."""
        floors = floors[self.rows]
        has_smaller_id = self.ids < floor_ids[self.rows]
        return self.take(
            (self.scores > floors) | ((self.scores == floors) & has_smaller_id)
        )

    def without(self, excluded: Offers) -> Offers:
        """Keep candidates whose (row, id) pair is not in ``excluded``."""
        excluded_keys = np.append(np.sort(excluded.keys()), np.uint64(0))
        keys = self.keys()
        return self.take(
            excluded_keys[np.searchsorted(excluded_keys[:-1], keys)] != keys
        )

    def packed(self, n_rows: int) -> dict[str, pa.Array]:
        """Pack into ``neighbours`` and ``scores`` columns. Candidates must be sorted by row."""
        bounds = row_indices_to_bounds(self.rows, n_rows)
        return {
            "neighbours": pack(self.ids, bounds),
            "scores": pack(self.scores, bounds),
        }


@dataclass(frozen=True)
class Blocks:
    """A hash partitioner that assigns ids to ``count`` blocks."""

    count: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the block of each id."""
        high_bits = mix64(ids) >> np.uint64(32)
        return (high_bits * np.uint64(self.count) >> np.uint64(32)).astype(np.int32)

    def requests(
        self,
        senders: pa.RecordBatch,
        rows: np.ndarray,
        blocks: np.ndarray,
        **list_columns: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one request per sender and target block, with its slice of each list column."""
        order = np.argsort(blocks.astype(np.min_scalar_type(self.count)), kind="stable")
        bounds = run_bounds(blocks[order], rows[order])
        first_idx = order[bounds[:-1]]
        sender_columns = {
            name: senders[name].take(rows[first_idx])
            for name in SENDER_COLUMNS
            if name in senders.column_names
        }
        packed_columns = {
            name: pack(values[order], bounds) for name, values in list_columns.items()
        }
        return pa.record_batch(
            {"block": blocks[first_idx], **sender_columns, **packed_columns}
        )

    def gather(
        self, df: DataFrame, func: Callable, schema: str, *sort_columns: str
    ) -> DataFrame:
        """Apply ``func`` to the sorted rows of each block, with one block per task."""
        n_partitions = max(
            self.count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = df.repartitionById(n_partitions, "block").sortWithinPartitions(
            "block", *sort_columns, "id"
        )
        return partitioned_df.groupBy("block").applyInArrow(func, schema)

    def join(
        self,
        build_df: DataFrame,
        probe_df: DataFrame,
        func: Callable[[pa.RecordBatch, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Join by block, calling ``func`` with each block's build rows and streamed probe batches.

        Both sides are sorted by id. Only the build side, whose size is bounded, is held in memory.
        """

        def join_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            build_batches = []
            for batch in batches:
                n_build_rows = batch["arrives"].null_count
                build_batches.append(batch[:n_build_rows])
                if n_build_rows < len(batch):
                    batches = chain([batch[n_build_rows:]], batches)
                    break
            if len(block := pa.concat_batches(build_batches)):
                yield from func(block, batches)

        combined_df = build_df.unionByName(
            probe_df.withColumn("arrives", lit(True)), True
        )
        return self.gather(combined_df, join_block, schema, "arrives")

    def salts(self, hub_ids: np.ndarray, load_fractions: np.ndarray) -> dict[int, int]:
        """Return salt counts for blocks whose hubs receive over twice the average block load.

        Load fractions sum to at most 1, so the number of salted tasks never exceeds the block count.
        """
        blocks, inverse = np.unique(self.of(hub_ids), return_inverse=True)
        n_tasks = np.ceil(np.bincount(inverse, load_fractions) * self.count / 2).astype(
            int
        )
        return {int(block): int(n) for block, n in zip(blocks, n_tasks) if n > 1}

    def salted_join(
        self,
        build_df: DataFrame,
        probe_df: DataFrame,
        func: Callable[[pa.RecordBatch, Batches], Batches],
        schema: str,
        salt_counts: Mapping[int, int],
    ) -> DataFrame:
        """Run :meth:`join` with skewed blocks salted across multiple tasks.

        A salted block's build rows are replicated to each of its tasks, and its probe rows are
        hash-partitioned by id, so ``func`` must process each id's probe rows independently.
        """
        if not salt_counts:
            return self.join(build_df, probe_df, func, schema)
        n_tasks = np.array(list(salt_counts.values()))
        block_offsets = self.count + np.cumsum(n_tasks) - n_tasks
        splits_table = pa.table(
            {"block": list(salt_counts), "first": block_offsets, "n_tasks": n_tasks}
        )
        splits_df = broadcast(build_df.sparkSession.createDataFrame(splits_table))

        def apply_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(splits_df, "block", "left").fillna({"n_tasks": 1})
            salted_df = derive(
                derive(joined_df, salt=salt_expr),
                block="int(coalesce(first, block) + salt)",
            )
            return salted_df.select(df.columns)

        return Blocks(self.count + int(n_tasks.sum())).join(
            apply_salt(build_df, "explode(sequence(0L, n_tasks - 1))"),
            apply_salt(probe_df, "pmod(xxhash64(id), n_tasks)"),
            func,
            schema,
        )


def unpack_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack the ``vector`` column into a matrix. The table must not be empty."""
    return unpack(table["vector"], np.float32)[0].reshape(len(table), -1)


def with_score_floors(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Add ``floor`` and ``floor_id``: the score and id a candidate must beat to enter the top k."""
    scores, bounds = unpack(batch["scores"], np.float32)
    floors = np.full(len(batch), -np.inf, np.float32)
    is_full = np.diff(bounds) >= k
    floors[is_full] = scores[bounds[1:][is_full] - 1]
    floor_ids = np.zeros(len(batch), np.int64)
    floor_ids[is_full] = unpack(batch["neighbours"], np.int64)[0][
        bounds[1:][is_full] - 1
    ]
    batch = batch.append_column("floor", pa.array(floors))
    return batch.append_column("floor_id", pa.array(floor_ids))


def merge_candidates(
    block: pa.RecordBatch, candidate_batches: Iterable[pa.RecordBatch], k: int
) -> dict:
    """Merge candidates into a block's top-k neighbour lists and return the updated columns."""
    ids, n_rows = block["id"].to_numpy(), len(block)
    existing = Offers.read(block, np.arange(n_rows))
    incoming = (
        Offers.read(batch, np.searchsorted(ids, batch["id"].to_numpy()))
        for batch in candidate_batches
    )
    merged = Offers.best(chain([existing], incoming), k)
    unchanged_columns = {name: block[name] for name in ("block", "id", "vector")}
    return (
        unchanged_columns
        | merged.packed(n_rows)
        | {"fresh": merged.without(existing).packed(n_rows)["neighbours"]}
    )


def fresh_share(df: DataFrame) -> float:
    """Return the fraction of neighbour list entries added by the latest pass."""
    (fraction,) = df.selectExpr(
        "try_divide(sum(length(fresh)), sum(length(neighbours)))"
    ).first()
    return fraction or 0.0

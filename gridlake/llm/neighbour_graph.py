"""Build an inner-product nearest-neighbour graph with NN-descent (Dong, Moses and Li, 2011).

A neighbour of a neighbour is likely a neighbour too. Each pass self-joins the graph on the
intermediate node: every vector is sent to its neighbours and its *reverse neighbours* (the nodes
that list it, stored in ``admirers``). A local join compares the vectors sent to each node, and a
second join merges the resulting candidates into their neighbour lists. The first pass uses random
join keys instead.

With random initialization, the number of passes grows with table size. Before the second pass,
large tables are therefore seeded by having each vector probe the few *cells* closest to it in
direction. A cell is the set of vectors nearest to one pivot from a bounded sample.

All vectors are indexed and only the pivots are broadcast. Each pass is materialized, so a lost
executor costs at most part of one pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlake.llm.arrays import (
    mix64,
    bounds_to_row_indices,
    pack,
    concat_ranges,
    run_bounds,
    unpack,
)
from gridlake.llm.neighbour_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    REQUESTS_SCHEMA,
    Batches,
    Blocks,
    Offers,
    fresh_share,
    merge_candidates,
    unpack_vectors,
    with_score_floors,
)
from gridlake.llm.tables import stored
from gridlake.llm.vectors import Vectors, l2_normalize, to_matrix

NODES_SCHEMA = f"{NEIGHBOUR_LISTS_SCHEMA}, admirers binary, shortcuts binary"

# Maximum number of vectors compared in one local join. Each keeps only its top few candidates.
LOCAL_JOIN_SIZE = 128
CANDIDATES_PER_LOCAL_JOIN = 8
LOCAL_JOINS_PER_PRODUCT = 64

# Edges from the initial random pass that a node keeps permanently, so a search can leave a cluster.
N_SHORTCUTS = 4

# One pivot is sampled per CELL_SIZE vectors. Cells over twice that size are sharded by hash.
CELL_SIZE = 2048
MAX_PIVOTS = 4096

# Each vector probes one in every CELLS_PER_PROBE cells, up to MAX_CELL_PROBES.
CELLS_PER_PROBE = 5
MAX_CELL_PROBES = 48
QUERIES_PER_PRODUCT = 256

# Approximate top-k: split a cell's members into this many groups and rank only each group's best.
N_CANDIDATE_GROUPS = 32


@dataclass(frozen=True, eq=False)
class NeighbourGraph:
    """The materialized graph ``nodes``, their block partitioner and the original vectors."""

    nodes: DataFrame
    blocks: Blocks
    vectors: Vectors


def build_graph(
    vectors: Vectors,
    *,
    degree: int = 40,
    max_passes: int = 12,
    settled_share: float = 0.1,
    block_size: int = 10_000,
) -> NeighbourGraph:
    """Build a graph with ``degree`` neighbours per vector.

    Stops early once the fraction of edges changed by a pass is at most ``settled_share``.
    """
    parallelism = vectors.table.sparkSession.sparkContext.defaultParallelism
    n_buckets = math.ceil(vectors.count / (2 * degree)) or 1
    blocks = Blocks(
        max(math.ceil(vectors.count / block_size), min(parallelism, n_buckets // 8), 1)
    )
    nodes = _init_nodes(vectors, blocks, degree, n_buckets)
    for pass_idx in range(max_passes):
        if pass_idx == 1 and vectors.count >= CELLS_PER_PROBE * CELL_SIZE:
            nodes = stored(_seed_neighbours_from_cells(nodes, vectors, blocks, degree))
        nodes = stored(_run_nn_descent_step(nodes, vectors.count, blocks, degree))
        update_rate = fresh_share(nodes)
        logging.getLogger(__name__).info(
            "pass %d changed %.3f of the links", pass_idx + 1, update_rate
        )
        if update_rate <= settled_share:
            break
    return NeighbourGraph(nodes, blocks, vectors)


def _init_nodes(
    vectors: Vectors, blocks: Blocks, degree: int, n_buckets: int
) -> DataFrame:
    """Create nodes with no neighbours and synthetic reverse-neighbour ids as random join keys."""
    width = vectors.width
    magnitude = vectors.magnitude
    seeds = np.arange(math.ceil(degree / CANDIDATES_PER_LOCAL_JOIN), dtype=np.uint64)

    def assign_random_buckets(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["id"].to_numpy()
            nulls = pa.nulls(len(batch), pa.binary())
            buckets = mix64(mix64(ids)[:, None] + seeds) % np.uint64(n_buckets)
            columns = {
                "block": blocks.of(ids),
                "id": ids,
                "vector": pack(
                    (to_matrix(batch["vector"], width) / magnitude).astype(np.float32)
                ),
                **dict.fromkeys(["neighbours", "scores", "fresh"], nulls),
                "admirers": pack(mix64(mix64(buckets) + seeds)),
                "shortcuts": nulls,
            }
            yield pa.record_batch(columns)

    return stored(vectors.table.mapInArrow(assign_random_buckets, NODES_SCHEMA))


def _seed_neighbours_from_cells(
    nodes: DataFrame, vectors: Vectors, blocks: Blocks, degree: int
) -> DataFrame:
    """Seed each node's neighbour list with candidates from its nearest cells by direction."""
    _, sample = vectors.sample(min(vectors.count // CELL_SIZE, MAX_PIVOTS))
    pivots = l2_normalize(sample).astype(np.float32)
    n_probes = min(len(pivots) // CELLS_PER_PROBE, MAX_CELL_PROBES)

    def find_nearest_cells(
        batches: Batches, n: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in (
            rows[start : start + 1024]
            for rows in batches
            for start in range(0, len(rows), 1024)
        ):
            yield batch, np.argpartition(unpack_vectors(batch) @ pivots.T, -n, axis=1)[
                :, -n:
            ]

    def assign_cells(batches: Batches) -> Batches:
        return (
            pa.record_batch({"cell": cells.ravel()})
            for _, cells in find_nearest_cells(batches, 1)
        )

    # Safe to collect: at most one row per pivot.
    cell_sizes_df = (
        nodes.select("vector")
        .mapInArrow(assign_cells, "cell long")
        .groupBy("cell")
        .count()
    )
    n_shards = np.ones(len(pivots), np.int64)
    for cell, size in cell_sizes_df.collect():
        n_shards[cell] = math.ceil(size / (2 * CELL_SIZE))
    shard_offsets = np.cumsum(n_shards) - n_shards

    def route_to_cells(n: int) -> DataFrame:
        def build_requests(batches: Batches) -> Batches:
            for batch, cells in find_nearest_cells(batches, n):
                hashes = mix64(batch["id"].to_numpy()).view(np.int64)[:, None]
                shards = (shard_offsets[cells] + hashes % n_shards[cells]).ravel()
                senders = with_score_floors(batch, degree)
                rows = np.arange(len(batch)).repeat(n)
                target_blocks = (shards % blocks.count).astype(np.int32)
                yield blocks.requests(senders, rows, target_blocks, targets=shards)

        return nodes.mapInArrow(build_requests, REQUESTS_SCHEMA)

    def probe_cells(block: pa.RecordBatch, requests: Batches) -> Batches:
        ids = block["id"].to_numpy()
        members = unpack_vectors(block)
        shard_rows = _group_rows_by_target(block)
        for batch in requests:
            query_ids, queries, results = (
                batch["id"].to_numpy(),
                unpack_vectors(batch),
                [],
            )
            for shard, rows in _group_rows_by_target(batch).items():
                if shard in shard_rows:
                    results += _select_top_members(
                        queries,
                        rows,
                        ids[shard_rows[shard]],
                        members[shard_rows[shard]],
                    )
            floors = batch["floor"].to_numpy(), batch["floor_id"].to_numpy()
            candidates = (
                result.take(result.ids != query_ids[result.rows]).above(*floors)
                for result in results
            )
            top_k = Offers.best(candidates, degree).packed(len(query_ids))
            yield pa.record_batch(
                {"block": blocks.of(query_ids), "id": query_ids, **top_k}
            )

    def merge_updates(block: pa.RecordBatch, updates: Batches) -> Batches:
        unchanged_columns = {name: block[name] for name in ("admirers", "shortcuts")}
        yield pa.record_batch(
            merge_candidates(block, updates, degree) | unchanged_columns
        )

    candidates_df = blocks.join(
        route_to_cells(1), route_to_cells(n_probes), probe_cells, CANDIDATES_SCHEMA
    )
    return blocks.join(nodes, candidates_df, merge_updates, NODES_SCHEMA)


def _group_rows_by_target(requests: pa.RecordBatch) -> dict[int, np.ndarray]:
    targets, bounds = unpack(requests["targets"], np.int64)
    order = np.argsort(targets, kind="stable")
    starts = run_bounds(targets[order])[:-1]
    return dict(
        zip(
            targets[order[starts]].tolist(),
            np.split(bounds_to_row_indices(bounds)[order], starts[1:]),
        )
    )


def _select_top_members(
    vectors: np.ndarray, rows: np.ndarray, member_ids: np.ndarray, members: np.ndarray
) -> Iterator[Offers]:
    """Yield the approximate top-scoring members for each of the given rows of ``vectors``."""
    group_size = math.ceil(len(member_ids) / N_CANDIDATE_GROUPS)
    padded_idx = np.arange(N_CANDIDATE_GROUPS * group_size) % len(member_ids)
    member_matrix = members[padded_idx].T.copy()
    for start in range(0, len(rows), QUERIES_PER_PRODUCT):
        queries = vectors[chunk := rows[start : start + QUERIES_PER_PRODUCT]]
        approx_scores = queries @ member_matrix
        group_argmax = approx_scores.reshape(len(chunk), N_CANDIDATE_GROUPS, -1).argmax(
            2
        ) + group_size * np.arange(N_CANDIDATE_GROUPS)
        order = np.argsort(-np.take_along_axis(approx_scores, group_argmax, 1), axis=1)
        top_idx = padded_idx[
            np.take_along_axis(group_argmax, order[:, :CANDIDATES_PER_LOCAL_JOIN], 1)
        ]
        # Rescore in float64, as the local join does, so that identical vectors get equal scores.
        scores = (members[top_idx].astype(np.float64) @ queries[:, :, None]).astype(
            np.float32
        )
        yield Offers(
            chunk.repeat(CANDIDATES_PER_LOCAL_JOIN),
            member_ids[top_idx.ravel()],
            scores.ravel(),
        )


def _run_nn_descent_step(
    nodes: DataFrame, n_nodes: int, blocks: Blocks, degree: int
) -> DataFrame:
    """Run one NN-descent pass and return the updated nodes."""

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            # A target with more requests than this from one batch is a hub. Its requests stay in
            # their source blocks, which salts the hot key by block.
            hub_threshold = 4 + 8 * degree * max(
                1 / blocks.count, len(batch) / (n_nodes or 1)
            )
            (forward_ids, forward_bounds), (reverse_ids, reverse_bounds) = (
                unpack(batch[name], np.int64) for name in ("neighbours", "admirers")
            )
            self_rows = np.arange(len(batch))
            rows = np.concatenate(
                [
                    bounds_to_row_indices(forward_bounds),
                    bounds_to_row_indices(reverse_bounds),
                    self_rows,
                ]
            )
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            targets = np.concatenate([forward_ids, reverse_ids, batch["id"]])[order]
            _, inverse, counts = np.unique(
                targets, return_inverse=True, return_counts=True
            )
            source_blocks = batch["block"].to_numpy()[rows]
            target_blocks = np.where(
                counts[inverse] > hub_threshold, source_blocks, blocks.of(targets)
            )
            list_columns = {
                "targets": targets,
                "admires": (order < len(forward_ids)).astype(np.uint8),
            }
            yield blocks.requests(
                with_score_floors(batch, degree), rows, target_blocks, **list_columns
            )

    def compute_updates(requests: pa.Table) -> pa.Table:
        ids = requests["id"].to_numpy()
        targets, bounds = unpack(requests["targets"], np.int64)
        rows = bounds_to_row_indices(bounds)
        candidates = Offers.best(_run_local_joins(requests, rows, targets), degree)
        forward_updates = pa.table(
            {"block": blocks.of(ids), "id": ids, **candidates.packed(len(ids))}
        )

        is_forward = unpack(requests["admires"])[0].astype(bool)
        is_forward &= blocks.of(targets) == requests["block"][0].as_py()
        unique_targets, inverse = np.unique(targets[is_forward], return_inverse=True)
        reverse_ids = _sample_ids_per_row(
            inverse, ids[rows[is_forward]], 2 * degree
        ).packed(len(unique_targets))["neighbours"]
        reverse_updates = pa.table(
            {
                "block": blocks.of(unique_targets),
                "id": unique_targets,
                "admirers": reverse_ids,
            }
        )
        forward_updates = forward_updates.take(np.unique(candidates.rows))
        return pa.concat_tables(
            [forward_updates, reverse_updates], promote_options="default"
        )

    def merge_updates(block: pa.RecordBatch, updates: Batches) -> Batches:
        ids = block["id"].to_numpy()
        n_rows = len(block)
        updates = list(updates)
        columns = merge_candidates(block, updates, degree)
        neighbours = Offers.read(columns, np.arange(n_rows))

        updates_table = pa.Table.from_batches(updates, block.schema)
        reverse_ids, bounds = unpack(updates_table["admirers"], np.int64)
        rows = np.searchsorted(ids, updates_table["id"].to_numpy())[
            bounds_to_row_indices(bounds)
        ]
        reverse_only = Offers.best(
            [_sample_ids_per_row(rows, reverse_ids, 2 * degree).without(neighbours)],
            degree,
        )
        initial_shortcuts = Offers.best([neighbours], N_SHORTCUTS).packed(n_rows)[
            "neighbours"
        ]
        columns["admirers"] = reverse_only.packed(n_rows)["neighbours"]
        columns["shortcuts"] = block["shortcuts"].fill_null(initial_shortcuts)
        yield pa.record_batch(columns)

    requests_df = nodes.mapInArrow(build_requests, f"{REQUESTS_SCHEMA}, admires binary")
    updates_df = blocks.gather(
        requests_df, compute_updates, f"{CANDIDATES_SCHEMA}, admirers binary"
    )
    return blocks.join(nodes, updates_df, merge_updates, NODES_SCHEMA)


def _sample_ids_per_row(rows: np.ndarray, ids: np.ndarray, k: int) -> Offers:
    """Sample up to k ids per row, deterministically by hash."""
    hashes = mix64(mix64(ids) + rows.view(np.uint64)) >> np.uint64(40)
    return Offers.best([Offers(rows, ids, hashes.astype(np.float32))], k)


def _run_local_joins(
    requests: pa.Table, rows: np.ndarray, targets: np.ndarray
) -> Iterator[Offers]:
    """Compare vectors sharing a target and yield each one's top candidates that beat its floor."""
    ids = requests["id"].to_numpy()
    vectors = unpack_vectors(requests)
    floors = np.maximum(requests["floor"].to_numpy(), np.finfo(np.float32).min)
    floor_ids = requests["floor_id"].to_numpy()
    order = np.argsort(targets)
    rows = rows[order]
    bounds = run_bounds(targets[order])
    n_joins = -(-np.diff(bounds) // LOCAL_JOIN_SIZE)
    target_idx = np.repeat(np.arange(len(n_joins)), n_joins)
    starts = (
        bounds[target_idx]
        + concat_ranges(0, n_joins) * np.diff(bounds)[target_idx] // n_joins[target_idx]
    )
    sizes = np.diff(starts, append=len(rows))

    size_order = np.argsort(sizes)
    for offset in range(0, len(size_order), LOCAL_JOINS_PER_PRODUCT):
        join_idx = size_order[offset : offset + LOCAL_JOINS_PER_PRODUCT]
        slots = np.arange(width := sizes[join_idx[-1]])
        is_valid = slots < sizes[join_idx, None]
        padded_rows = rows[starts[join_idx, None] + slots * is_valid]
        # Accumulate in float64: in float32, identical vectors would score differently by position.
        join_vectors = vectors[padded_rows].astype(np.float64)
        scores = (join_vectors @ join_vectors.transpose(0, 2, 1).copy()).astype(
            np.float32
        )
        scores[:, slots, slots] = -np.inf
        scores.transpose(0, 2, 1)[~is_valid] = -np.inf

        kth = max(width - CANDIDATES_PER_LOCAL_JOIN, 0)
        thresholds = np.maximum(
            np.partition(scores, kth, axis=2)[:, :, kth], floors[padded_rows]
        )
        thresholds[~is_valid] = np.inf
        selected_idx = np.flatnonzero(scores >= thresholds[:, :, None])
        query_slots, candidate_slots = np.divmod(selected_idx, width)
        candidate_ids = ids[padded_rows[query_slots // width, candidate_slots]]
        yield Offers(
            padded_rows.ravel()[query_slots],
            candidate_ids,
            scores.ravel()[selected_idx],
        ).above(floors, floor_ids)

"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of its highest-scoring nodes so far. A hop joins the beam's frontier (its
``fresh`` nodes) with the graph to find their neighbours, joins those with their vectors to score
them, and merges the best candidates into the beam. Neighbour ids are first shuffled back to the
query, so that its vector is sent to each block only once per hop. Finally, the top k and any beam
candidates within rounding tolerance of them are reranked using the original vectors.

Similar queries visit the same nodes, causing skew. Each hop finds such hubs and salts their blocks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridlake.llm.arrays import (
    row_indices_to_bounds,
    bounds_to_row_indices,
    pack,
    concat_ranges,
    run_bounds,
    text_slices,
    unpack,
)
from gridlake.llm.neighbour_graph import NeighbourGraph, build_graph
from gridlake.llm.neighbour_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    REQUESTS_SCHEMA,
    SENDER_COLUMNS,
    Batches,
    Blocks,
    Offers,
    fresh_share,
    merge_candidates,
    unpack_vectors,
    with_score_floors,
)
from gridlake.llm.tables import stored
from gridlake.llm.vectors import Vectors, to_matrix
from gridlake.operators.columns import derive

# Searches start from the best of sqrt(node count) sampled entry nodes, capped at this many.
MAX_ENTRY_NODES = 4096

# A hub is a node in the frontier of at least HUB_VISITS of about SAMPLED_BEAMS beams. Sampling only
# affects task assignment, and it bounds the size of the broadcast hub and salt lists.
SAMPLED_BEAMS = 1024
HUB_VISITS = 16

LINKS_EXPR = "neighbours || admirers || shortcuts AS links"
TARGETS_SCHEMA = "block int, id long, targets binary"
SCORES_SCHEMA = "query_id long, vec_id long, score double"

PAIRS_PER_PRODUCT = 2048
QUERIES_PER_PRODUCT = 64
TARGET_BYTES = 1 << 16


@dataclass(frozen=True)
class Salts:
    """The number of salts per skewed block, for the link-following and scoring joins."""

    following: dict[int, int] = field(default_factory=dict)
    scoring: dict[int, int] = field(default_factory=dict)


def find_nearest_neighbours(
    vectors: Vectors,
    queries: Vectors,
    k: int = 20,
    *,
    min_recall: float = 0.95,
    degree: int = 40,
    beam: int = 256,
) -> DataFrame:
    """Build a graph and rerun :func:`search_graph` until recall reaches ``min_recall``.

    Recall is estimated on a sample of queries, so the default leaves a margin above 0.9. Each
    retry doubles the beam width. The graph is reused until the beams would exceed its size, then
    rebuilt with a higher degree and more passes. Once a beam would have as many links as there are
    vectors, fall back to exact brute-force search, which costs no more at that point.
    """
    graph = None
    max_passes = 12
    convergence_threshold = 0.1
    while True:
        if graph is None:
            graph = build_graph(
                vectors,
                degree=degree,
                max_passes=max_passes,
                settled_share=convergence_threshold,
            )
        results_df = stored(search_graph(graph, queries, k, beam=beam))
        recall = measure_recall(results_df, vectors, queries, k)
        logging.getLogger(__name__).info(
            "degree %d, beam %d: recall %.4f", degree, beam, recall
        )
        if recall >= min_recall:
            return results_df
        beam, blocks = 2 * max(beam, k), graph.blocks
        if queries.count * beam > vectors.count * degree:
            # Rebuild from scratch, since further passes cannot merge disconnected components.
            graph = None
            degree = math.ceil(1.5 * degree)
            max_passes = 2 * max_passes
            convergence_threshold = convergence_threshold / 2
        if degree * beam >= vectors.count:
            return _exact_search(vectors, queries, k, blocks)


def search_graph(
    graph: NeighbourGraph,
    queries: Vectors,
    k: int = 20,
    *,
    beam: int = 256,
    max_hops: int = 32,
    settled_share: float = 0.02,
) -> DataFrame:
    """Return each query's approximate top k: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller id. A query whose id is in the graph also starts from that node, but never returns
    it. All other nodes are returned if there are at most k. The search stops when a hop changes at
    most ``settled_share`` of all beams. A wider beam improves recall; see
    :func:`find_nearest_neighbours`.
    """
    beam = max(beam, k)
    beams_df = _init_beams(graph, queries, k)
    for _ in range(max_hops):
        # With no more blocks than the beam width, most queries hit every block, so skip salting.
        salts = (
            hub_salts(graph, beams_df, queries.count)
            if graph.blocks.count > beam
            else Salts()
        )
        beams_df = stored(_hop(graph, beams_df, beam, salts))
        if fresh_share(beams_df) <= settled_share:
            break

    def select_rerank_candidates(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            candidates = Offers.read(batch, np.arange(len(batch)))
            thresholds = np.full(len(batch), np.inf)
            top_k = Offers.best([candidates], k)
            np.minimum.at(thresholds, top_k.rows, top_k.scores)
            selected = candidates.take(
                candidates.scores
                >= (thresholds - _rounding_tolerance(unpack_vectors(batch)))[
                    candidates.rows
                ]
            )
            yield pa.record_batch(
                {"query_id": batch["id"].take(selected.rows), "vec_id": selected.ids}
            )

    pairs_df = (
        beams_df.mapInArrow(select_rerank_candidates, "query_id long, vec_id long")
        .join(graph.vectors.table.toDF("vec_id", "found"), "vec_id")
        .join(queries.table.toDF("query_id", "asked"), "query_id")
    )
    products_expr = "zip_with(asked, found, (a, b) -> coalesce(a * b, 0D))"
    return _rank_top_k(
        derive(pairs_df, score=f"aggregate({products_expr}, 0D, (sum, x) -> sum + x)"),
        k,
    )


def measure_recall(
    results_df: DataFrame,
    vectors: Vectors,
    queries: Vectors,
    k: int = 20,
    n_queries: int = 200,
) -> float:
    """Estimate the recall@k of ``results_df`` on a sample of ``n_queries`` queries.

    The ground truth comes from comparing that bounded sample with every vector, batch by batch.
    """
    query_ids, query_vectors = queries.sample(n_queries)

    def find_top_k_per_batch(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            rows = to_matrix(batch["vector"], query_vectors.shape[1])
            yield from _exact_top_k(
                query_ids, query_vectors, batch["id"].to_numpy(), rows, k
            )

    scored_df = vectors.table.mapInArrow(find_top_k_per_batch, SCORES_SCHEMA)
    hits_df = results_df.selectExpr("query_id", "vec_id", "1D AS hit")
    ground_truth_df = _rank_top_k(scored_df.filter("query_id != vec_id"), k)
    joined_df = ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0D)), 1D)").first()[0]


def _exact_search(
    vectors: Vectors, queries: Vectors, k: int, blocks: Blocks
) -> DataFrame:
    """Find the exact k nearest neighbours by replicating every query to every block."""
    dim = vectors.width

    def search_block(block: pa.RecordBatch, query_batches: Batches) -> Batches:
        ids = block["id"].to_numpy()
        rows = to_matrix(block["vector"], dim)
        for batch in query_batches:
            query_vectors = to_matrix(batch["vector"], dim)
            yield from _exact_top_k(batch["id"].to_numpy(), query_vectors, ids, rows, k)

    vectors_df = derive(vectors.table, block=f"int(pmod(xxhash64(id), {blocks.count}))")
    queries_df = derive(
        queries.table, block=f"explode(sequence(0, {blocks.count - 1}))"
    )
    return _rank_top_k(
        blocks.join(vectors_df, queries_df, search_block, SCORES_SCHEMA), k
    )


def _exact_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> Batches:
    """Yield each query's exact top k rows, excluding itself and breaking ties by the smaller id."""
    kth = max(len(ids) - k - 1, 0)
    magnitude = np.abs(rows).max()
    columns = rows.T.copy()
    for start in range(0, len(query_vectors), QUERIES_PER_PRODUCT):
        chunk_ids, chunk = (
            values[start : start + QUERIES_PER_PRODUCT]
            for values in (query_ids, query_vectors)
        )
        approx_scores = chunk @ columns
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            - _rounding_tolerance(chunk) * magnitude
        )
        query_idx, row_idx = np.nonzero(
            ~(approx_scores < thresholds[:, None]) & (chunk_ids[:, None] != ids)
        )
        # Matrix multiplication may round identical rows differently; a left-to-right sum does not.
        scores = sum(
            left[query_idx] * right[row_idx] for left, right in zip(chunk.T, columns)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        bounds = run_bounds(query_idx)
        top_k = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        pairs = {"query_id": chunk_ids[query_idx[top_k]], "vec_id": ids[row_idx[top_k]]}
        yield pa.record_batch(pairs | {"score": scores[top_k]})


def _rounding_tolerance(query_vectors: np.ndarray) -> np.ndarray:
    """Bound the rounding error between two scores of each query, for vectors within [-1, 1]."""
    return (
        np.abs(query_vectors).sum(axis=1)
        * (query_vectors.shape[1] + 4)
        * np.finfo(query_vectors.dtype).eps
    )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scored_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k:d}"
    )


def _init_beams(graph: NeighbourGraph, queries: Vectors, k: int) -> DataFrame:
    blocks, dim = graph.blocks, graph.vectors.width
    n_entries = max(k + 1, min(math.isqrt(graph.vectors.count), MAX_ENTRY_NODES))
    entry_ids, entry_vectors = graph.vectors.sample(n_entries)
    entry_vectors = (entry_vectors / graph.vectors.magnitude).astype(np.float32)
    id_order = np.argsort(entry_ids)

    def seed_beams(batches: Batches) -> Batches:
        for batch in (
            rows[start : start + 256]
            for rows in batches
            for start in range(0, len(rows), 256)
        ):
            ids = batch["id"].to_numpy()
            query_vectors = to_matrix(batch["vector"], dim)
            scale = np.abs(query_vectors).max(axis=1, keepdims=True)
            query_vectors = (query_vectors / np.where(scale > 0, scale, 1)).astype(
                np.float32
            )
            rows, columns = np.nonzero(ids[:, None] != entry_ids)
            candidates = Offers(
                rows,
                entry_ids[columns],
                (query_vectors @ entry_vectors.T)[rows, columns],
            )
            top_k = Offers.best([candidates], k)
            # Rescore the same way as a hop, so that an entry node ties with its duplicates.
            entry_idx = id_order[np.searchsorted(entry_ids, top_k.ids, sorter=id_order)]
            scores = _paired_dot_products(
                query_vectors, top_k.rows, entry_vectors, entry_idx
            )
            top_k = Offers.best([top_k._replace(scores=scores)], k)
            self_candidates = Offers(
                np.arange(len(ids)), ids, np.zeros(len(ids), np.float32)
            )
            frontier = Offers.best([top_k, self_candidates], k + 1).packed(len(ids))[
                "neighbours"
            ]
            query_columns = {
                "block": blocks.of(ids),
                "id": ids,
                "vector": pack(query_vectors),
            }
            yield pa.record_batch(
                query_columns | top_k.packed(len(ids)) | {"fresh": frontier}
            )

    return stored(queries.table.mapInArrow(seed_beams, NEIGHBOUR_LISTS_SCHEMA))


def hub_salts(graph: NeighbourGraph, beams_df: DataFrame, n_beams: int) -> Salts:
    """Compute salt counts for the blocks containing the next hop's hubs and their neighbours."""
    sample_df = beams_df.filter(
        f"pmod(xxhash64(id), {n_beams // SAMPLED_BEAMS + 1}) = 0"
    )
    frontier, _ = unpack(sample_df.select("fresh").toArrow()["fresh"], np.int64)
    node_ids, visit_counts = np.unique(frontier, return_counts=True)
    if not (is_hub := visit_counts >= HUB_VISITS).any():
        return Salts()
    hub_shares = pa.table(
        {"id": node_ids[is_hub], "share": visit_counts[is_hub] / len(frontier)}
    )
    hubs_df = graph.nodes.join(
        broadcast(beams_df.sparkSession.createDataFrame(hub_shares)), "id"
    )
    hubs = hubs_df.selectExpr("id", "share", LINKS_EXPR).toArrow()
    shares, (links, bounds) = hubs["share"].to_numpy(), unpack(hubs["links"], np.int64)
    source_idx = bounds_to_row_indices(bounds)
    return Salts(
        following=graph.blocks.salts(hubs["id"].to_numpy(), shares),
        scoring=graph.blocks.salts(
            links, shares[source_idx] / np.diff(bounds)[source_idx]
        ),
    )


def _hop(
    graph: NeighbourGraph, beams_df: DataFrame, beam: int, salts: Salts
) -> DataFrame:
    """Expand every beam's frontier by one hop and return the updated beams."""
    blocks = graph.blocks

    def request_links(batches: Batches) -> Batches:
        for batch in _sliced(batches, "fresh", 16 * TARGET_BYTES):
            frontier, bounds = unpack(batch["fresh"], np.int64)
            senders = batch.select(["id"])
            yield blocks.requests(
                senders,
                bounds_to_row_indices(bounds),
                blocks.of(frontier),
                targets=frontier,
            )

    def follow_links(block: pa.RecordBatch, requests: Batches) -> Batches:
        ids, (links, link_bounds) = block["id"].to_numpy(), unpack(
            block["links"], np.int64
        )
        for batch in _sliced(requests, "targets", TARGET_BYTES):
            targets, bounds = unpack(batch["targets"], np.int64)
            node_idx = np.searchsorted(ids[:-1], targets)
            degrees = np.diff(link_bounds)[node_idx] * (ids[node_idx] == targets)
            neighbour_ids = links[concat_ranges(link_bounds[node_idx], degrees)]
            query_ids = batch["id"].to_numpy()
            rows = bounds_to_row_indices(bounds).repeat(degrees)
            packed_ids = pack(
                neighbour_ids, row_indices_to_bounds(rows, len(query_ids))
            )
            yield pa.record_batch(
                {"block": blocks.of(query_ids), "id": query_ids, "targets": packed_ids}
            )

    def request_scores(block: pa.RecordBatch, responses: Batches) -> Batches:
        ids = block["id"].to_numpy()
        senders = with_score_floors(block, beam)
        for batch in _sliced(responses, "targets", 32 * TARGET_BYTES):
            neighbour_ids, bounds = unpack(batch["targets"], np.int64)
            rows = np.searchsorted(ids, batch["id"].to_numpy()).repeat(np.diff(bounds))
            yield blocks.requests(
                senders, rows, blocks.of(neighbour_ids), targets=neighbour_ids
            )

    def score_candidates(block: pa.RecordBatch, requests: Batches) -> Batches:
        ids = block["id"].to_numpy()
        vectors = unpack_vectors(block)
        for batch in _sliced(requests, "targets", 16 * TARGET_BYTES):
            targets, bounds = unpack(batch["targets"], np.int64)
            runs = run_bounds(batch["id"].to_numpy())
            senders = batch.select(SENDER_COLUMNS).take(runs[:-1])
            pair_keys = np.sort(
                bounds_to_row_indices(bounds[runs]) * len(ids)
                + np.searchsorted(ids, targets)
            )
            rows, node_idx = np.divmod(pair_keys[run_bounds(pair_keys)[:-1]], len(ids))
            candidates = Offers(
                rows,
                ids[node_idx],
                _paired_dot_products(unpack_vectors(senders), rows, vectors, node_idx),
            )
            query_ids = senders["id"].to_numpy()
            eligible = candidates.above(
                senders["floor"].to_numpy(), senders["floor_id"].to_numpy()
            )
            eligible = eligible.take(eligible.ids != query_ids[eligible.rows])
            top_candidates = Offers.best([eligible], beam).packed(len(query_ids))
            yield pa.record_batch(
                {"block": blocks.of(query_ids), "id": query_ids, **top_candidates}
            )

    links_df, vectors_df = (
        graph.nodes.selectExpr("block", "id", expr) for expr in (LINKS_EXPR, "vector")
    )
    link_requests_df = beams_df.select("id", "fresh").mapInArrow(
        request_links, TARGETS_SCHEMA
    )
    neighbours_df = blocks.salted_join(
        links_df, link_requests_df, follow_links, TARGETS_SCHEMA, salts.following
    )
    score_requests_df = blocks.join(
        beams_df, neighbours_df, request_scores, REQUESTS_SCHEMA
    )
    candidates_df = blocks.salted_join(
        vectors_df,
        score_requests_df,
        score_candidates,
        CANDIDATES_SCHEMA,
        salts.scoring,
    )

    def update_beams(block: pa.RecordBatch, candidate_batches: Batches) -> Batches:
        yield pa.record_batch(merge_candidates(block, candidate_batches, beam))

    return blocks.join(
        beams_df,
        candidates_df.filter("length(neighbours) > 0"),
        update_beams,
        NEIGHBOUR_LISTS_SCHEMA,
    )


def _sliced(batches: Batches, column: str, n_bytes: int) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch[column], n_bytes)
    )


def _paired_dot_products(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[a[i]]`` and ``right[b[i]]`` for each ``i``."""
    products = np.empty(len(a), np.float32)
    for start in range(0, len(a), PAIRS_PER_PRODUCT):
        chunk = slice(start, start + PAIRS_PER_PRODUCT)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(a[chunk], 0), right.take(b[chunk], 0)
        )
    return products

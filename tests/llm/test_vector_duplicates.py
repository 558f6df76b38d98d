from __future__ import annotations

import math

import numpy as np
import pytest

from gridlake.llm.cover_tree import CoverTree, distance, find_similar_node_pairs
from gridlake.llm.vector_duplicates import cluster_embeddings
from gridlake.llm.vectors import l2_normalize
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def mixed_vectors(seed: int, dim: int) -> np.ndarray:
    """Generate random vectors, a tight cluster, a roughly threshold-wide cluster and duplicates."""
    rng = np.random.default_rng(seed)
    scattered = rng.normal(size=(300, dim))
    tight_cluster = scattered[0] + 0.01 * rng.normal(size=(150, dim))
    loose_cluster = scattered[1] + 0.25 * rng.normal(size=(150, dim))
    return rng.permutation(
        np.vstack(
            [scattered, tight_cluster, loose_cluster, scattered[:9], 3 * scattered[:5]]
        )
    )


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(np.arange(len(vectors)), np.ones(len(vectors), int), vectors)


@pytest.mark.parametrize("width", [2, 5, 64])
def test_dual_traversal_reports_each_similar_pair_once(width):
    vectors = mixed_vectors(width, width)
    left = build_cover_tree(vectors[:350])
    right = CoverTree.from_bytes(build_cover_tree(vectors[350:]).to_bytes())
    pair_counts = np.zeros((len(left.ids), len(right.ids)), int)
    n_node_pairs = 0
    for node_pairs in find_similar_node_pairs(left, right, 0.95):
        for a, b in zip(*node_pairs):
            pair_counts[
                left.start[a] : left.stop[a], right.start[b] : right.stop[b]
            ] += 1
            n_node_pairs += 1
    assert (pair_counts == (left.points @ right.points.T >= 0.95)).all()
    assert n_node_pairs < pair_counts.sum() / 2


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(mixed_vectors(1, 4))
    for node in np.flatnonzero(tree.radius > 1e-4):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        child_radius = 2.0 ** math.ceil(math.log2(tree.radius[node])) / 2
        centres = tree.points[tree.start[children]]
        assert tree.start[children[0]] == tree.start[node]
        assert (tree.radius[children] <= child_radius + 1e-7).all()
        assert (
            distance(centres @ centres.T)[np.triu_indices(len(centres), 1)]
            > child_radius - 1e-7
        ).all()


@pytest.mark.parametrize("width", [4, 32])
def test_neighbor_counts_and_components_match_brute_force(spark, as_if_large, width):
    vectors = mixed_vectors(7, width)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = np.arange(len(vectors))
    while (
        components
        != (min_labels := np.where(adjacency, components, len(vectors)).min(axis=1))
    ).any():
        components = min_labels
    clusters_df = cluster_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), tree_size=50
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(vectors))
    ]


def test_handles_edge_case_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    similar_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (22, [1.0, 0.0, 0.1]),
        (22, [1.0, 0.0, 0.1]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (23, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "vector", "kept", "copies"
    )
    assert sorted(
        map(tuple, cluster_embeddings(embeddings_df).collect()), key=str
    ) == sorted(
        [
            *((n, 0, n, True) for n in [*range(len(invalid_vectors)), 23, None]),
            *((n, 2, 20, n == 20) for n, _ in similar_rows),
        ],
        key=str,
    )
    assert cluster_embeddings(embeddings_df.limit(0)).isEmpty()

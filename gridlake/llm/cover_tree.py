"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree traversal for unit vectors.

Cosine similarity is not a metric, so the trees use the Euclidean distance between unit vectors,
which decreases as similarity increases.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np

from gridlake.llm.arrays import concat_ranges, run_bounds
from gridlake.llm.vectors import l2_normalize

# Allow for floating-point error in distances: a bound is only used if it holds by this margin.
TOLERANCE = 1e-6

# Node pairs with more child pairs than this are compared using matrix multiplication.
WIDE_PAIR_THRESHOLD = 256
ROWS_PER_PRODUCT = 128
PAIRS_PER_STEP = 4096

NodePairs = tuple[np.ndarray, np.ndarray]


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """An array-backed cover tree where each node covers the vectors from ``start`` to ``stop``.

    A node's centre is its first vector, and is also the centre of its first child. Children cover
    their parent at half of its level's radius, and are separated by more than that. ``radius`` is
    the actual distance to a node's furthest vector. Node 0 is the root, and a leaf points to itself
    as its only child.
    """

    def __init__(
        self,
        ids: np.ndarray,
        copies: np.ndarray,
        vectors: np.ndarray,
        nodes: np.ndarray,
        radius: np.ndarray,
    ) -> None:
        self._parts = ids, copies, vectors, nodes, radius
        self.ids = ids
        self.copies = copies
        self.points = l2_normalize(vectors)
        self.radius = radius
        self.start, self.stop, self.first_child, self.n_children = nodes.T.astype(
            np.int64
        )
        cumulative_copies = np.append(0, np.cumsum(copies))
        self.weight = cumulative_copies[self.stop] - cumulative_copies[self.start]

    @classmethod
    def build(
        cls, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray
    ) -> CoverTree:
        """Build a tree from one or more vectors, with their occurrence counts in ``copies``."""
        points = l2_normalize(vectors)
        order = np.arange(len(ids))
        spans, nodes, radii = [(0, len(ids), 2.0)], [], []
        for node_idx, (start, stop, cover_radius) in enumerate(spans):
            if stop - start == 1:
                nodes.append((start, stop, node_idx, 1))
                radii.append(0.0)
                continue
            members = points[order[start:stop]]
            radius = distance((members @ members[0]).min())
            centres = np.arange(stop - start)
            cover_radius /= 2
            while cover_radius >= radius and cover_radius > TOLERANCE:
                cover_radius /= 2
            if cover_radius > TOLERANCE:
                centres = _greedy_cover(members, cover_radius)
            centre_order = np.argsort(centres, kind="stable")
            order[start:stop] = order[start:stop][centre_order]
            bounds = (run_bounds(centres[centre_order]) + start).tolist()
            nodes.append((start, stop, len(spans), len(bounds) - 1))
            radii.append(radius)
            spans.extend((lo, hi, cover_radius) for lo, hi in zip(bounds, bounds[1:]))

        with np.errstate(over="ignore"):
            vectors_f32 = vectors.astype(np.float32)
        compact_vectors = vectors_f32 if (vectors_f32 == vectors).all() else vectors
        return cls(
            ids[order],
            copies[order],
            compact_vectors[order],
            np.int32(nodes),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(*np.load(io.BytesIO(data)).values())

    def to_bytes(self) -> bytes:
        """Serialize the tree to bytes."""
        np.savez(buffer := io.BytesIO(), *self._parts)
        return buffer.getvalue()


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. Uncovered points become centres."""
    centres = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        within_radius = (
            points[unassigned[:ROWS_PER_PRODUCT]] @ points[unassigned].T
            >= 1 - radius**2 / 2
        )
        np.fill_diagonal(within_radius, True)
        for centre, mask in zip(unassigned, within_radius):
            if centres[centre] < 0:
                neighbours = unassigned[mask]
                centres[neighbours[centres[neighbours] < 0]] = centre
    return centres


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[NodePairs]:
    """Yield node pairs covering exactly the vector pairs with cosine similarity >= ``threshold``.

    Each vector pair is covered once. The dual-tree traversal prunes a node pair if its covering
    radii rule out any match, and emits it without descending if they guarantee all pairs match.
    """
    max_distance = distance(threshold)

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[NodePairs]:
        cosines = np.einsum(
            "ij,ij->i",
            left.points[left.start[left_nodes]],
            right.points[right.start[right_nodes]],
        )
        centre_distance = distance(cosines)
        radius_sum = left.radius[left_nodes] + right.radius[right_nodes]
        both_leaves = (left.first_child[left_nodes] == left_nodes) & (
            right.first_child[right_nodes] == right_nodes
        )
        is_match = np.where(
            both_leaves,
            cosines >= threshold,
            centre_distance + radius_sum < max_distance - TOLERANCE,
        )
        if is_match.any():
            yield left_nodes[is_match], right_nodes[is_match]
        is_candidate = (
            ~both_leaves
            & ~is_match
            & (centre_distance - radius_sum <= max_distance + TOLERANCE)
        )
        for left_children, right_children in _child_pairs(
            left,
            right,
            left_nodes[is_candidate],
            right_nodes[is_candidate],
            max_distance,
        ):
            for offset in range(0, len(left_children), PAIRS_PER_STEP):
                chunk = slice(offset, offset + PAIRS_PER_STEP)
                yield from traverse(left_children[chunk], right_children[chunk])

    return traverse(np.zeros(1, np.int64), np.zeros(1, np.int64))


def _child_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[NodePairs]:
    """Expand node pairs into child pairs. For wide pairs, prune those beyond ``max_distance``."""
    pair_counts = left.n_children[left_nodes] * right.n_children[right_nodes]
    is_wide = pair_counts > WIDE_PAIR_THRESHOLD
    parents = np.repeat(np.flatnonzero(~is_wide), pair_counts[~is_wide])
    left_idx, right_idx = np.divmod(
        concat_ranges(0, pair_counts[~is_wide]), right.n_children[right_nodes[parents]]
    )
    yield left.first_child[left_nodes[parents]] + left_idx, right.first_child[
        right_nodes[parents]
    ] + right_idx

    # Balls of radii u and v intersect if cosine + uv + u^2/2 + v^2/2 >= 1, a single inner product.
    for left_node, right_node in zip(left_nodes[is_wide], right_nodes[is_wide]):
        (x, u), (y, v) = _child_balls(left, left_node, max_distance), _child_balls(
            right, right_node, max_distance
        )
        left_matrix = np.column_stack([x, u, u * u / 2, np.ones(len(u))])
        right_matrix = np.column_stack([y, v, np.ones(len(v)), v * v / 2]).T
        for offset in range(0, len(left_matrix), ROWS_PER_PRODUCT):
            intersecting = np.flatnonzero(
                left_matrix[offset : offset + ROWS_PER_PRODUCT] @ right_matrix
                >= 1 - TOLERANCE
            )
            left_idx, right_idx = np.divmod(intersecting, len(v))
            yield left.first_child[left_node] + offset + left_idx, right.first_child[
                right_node
            ] + right_idx


def _child_balls(
    tree: CoverTree, node: int, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    children = slice(
        tree.first_child[node], tree.first_child[node] + tree.n_children[node]
    )
    return tree.points[tree.start[children]], tree.radius[children] + max_distance / 2

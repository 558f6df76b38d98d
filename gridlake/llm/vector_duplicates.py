"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Vectors are partitioned into cells by their nearest pivot, with a bounded number of pivots, and each
cell is indexed by one or more cover trees of bounded size. Cell pairs are pruned with the same
covering-radius bound as node pairs, and each remaining tree pair is traversed in a task. Tasks
return neighbor counts and a spanning forest instead of all matching pairs, so even a very large
cluster of near-duplicates produces only one row per vector.

Pruning relies on structure in the data. If vectors are uniformly distributed in many dimensions,
any exact method must compare nearly all tree pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, count

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.arrays import concat_ranges
from gridlake.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    distance,
    find_similar_node_pairs,
)
from gridlake.llm.tables import find_components, relabel_by_min_id, stored
from gridlake.llm.vectors import Vectors, l2_normalize, to_matrix
from gridlake.operators.columns import derive
from gridlake.operators.joins import with_group_aggregates

MAX_PIVOTS = 1024


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    tree_size: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if and only if their double-precision cosine similarity is at least
    ``threshold``. Each connected component is labeled with its minimum id, and that row is kept.
    Vectors that are null, zero, or contain null or non-finite values have no links. Rows with a
    null id have no links or component and are kept. Rows that share an id are treated as one vector
    and get the same result.
    """
    vectors = Vectors.of(embeddings, id_column, vector_column)
    grouped_df = stored(
        with_group_aggregates(
            vectors.table, ["vector"], original="min(id)", copies="count(*)"
        )
    )
    trees, tree_pairs = _build_forest(
        grouped_df.filter("id = original"), vectors, threshold, tree_size
    )

    def traverse_tree_pair(pair: pa.Table) -> pa.Table:
        cover_trees = [
            CoverTree.from_bytes(data)
            for data in pair.sort_by("tree")["data"].to_pylist()
        ]
        return _find_edges_between_trees(cover_trees[0], cover_trees[-1], threshold)

    edges = stored(
        tree_pairs.selectExpr("a", "b", "explode(array_distinct(array(a, b))) AS tree")
        .join(trees, "tree")
        .groupBy("a", "b")
        .applyInArrow(traverse_tree_pair, "original long, n_close long, partner long")
    )
    neighbor_counts = edges.groupBy("original").agg(
        *aliased_exprs(n_close="sum(n_close)")
    )
    components = relabel_by_min_id(find_components(edges.select("original", "partner")))
    results = (
        grouped_df.select("id", "original", "copies")
        .join(neighbor_counts, "original", "left")
        .join(components.toDF("original", "component"), "original", "left")
    )
    return (
        embeddings.selectExpr(f"bigint({quoted(id_column)}) AS id")
        .join(results, "id", "left")
        .selectExpr(
            f"id AS {quoted(id_column)}",
            "coalesce(n_close, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, original, id) AS component_id",
            "coalesce(component, original, id) <=> id AS kept",
        )
    )


def _build_forest(
    distinct_df: DataFrame, vectors: Vectors, threshold: float, tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the cover trees and list the tree id pairs ``a <= b`` whose cells could contain a match."""
    spark = distinct_df.sparkSession
    width = vectors.width
    n_pivots = min(MAX_PIVOTS, math.ceil(1.25 * vectors.count / tree_size))
    pivots = l2_normalize(vectors.sample(n_pivots)[1])

    @arrow_udf("cell long, gap double")
    def find_nearest_pivot(column: pa.Array) -> pa.Array:
        similarities = l2_normalize(to_matrix(column, width)) @ pivots.T
        nearest = similarities.argmax(axis=1), distance(similarities.max(axis=1))
        return pa.StructArray.from_arrays(nearest, names=["cell", "gap"])

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        copies = rows["copies"].to_numpy()
        tree = CoverTree.build(ids, copies, to_matrix(rows["vector"], width))
        return pa.table({"tree": rows["tree"][:1], "data": [tree.to_bytes()]})

    with_pivot = distinct_df.withColumn("place", find_nearest_pivot("vector"))
    cell_assignments = stored(with_pivot.select("id", "copies", "vector", "place.*"))
    # Driver-side tables are bounded: one row per cell (at most MAX_PIVOTS) or per cell pair.
    cell_stats = (
        cell_assignments.groupBy("cell")
        .agg(F.max("gap"), ceil(count("*") / tree_size))
        .toArrow()
    )
    cell_ids, radii, n_trees = (column.to_numpy() for column in cell_stats.columns)
    offsets = np.cumsum(n_trees) - n_trees
    offsets_df = spark.createDataFrame(
        pa.table({"cell": cell_ids, "first": offsets, "n": n_trees})
    )
    with_offsets = cell_assignments.join(broadcast(offsets_df), "cell")
    tree_assignments = derive(with_offsets, tree="first + pmod(xxhash64(id), n)")
    trees = stored(
        tree_assignments.groupBy("tree").applyInArrow(
            build_tree, "tree long, data binary"
        )
    )

    lower_bounds = (
        distance(pivots[cell_ids] @ pivots[cell_ids].T) - radii - radii[:, None]
    )
    a, b = np.nonzero(np.triu(lower_bounds <= distance(threshold) + TOLERANCE))
    cell_pairs = {
        "first_a": offsets[a],
        "n_a": n_trees[a],
        "first_b": offsets[b],
        "n_b": n_trees[b],
    }
    tree_pairs = (
        spark.createDataFrame(pa.table(cell_pairs))
        .selectExpr("*", "explode(sequence(first_a, first_a + n_a - 1)) AS a")
        .repartition("a")
        .selectExpr(
            "a", "explode(sequence(greatest(a, first_b), first_b + n_b - 1)) AS b"
        )
    )
    return trees, stored(tree_pairs)


def _find_edges_between_trees(
    left: CoverTree, right: CoverTree, threshold: float
) -> pa.Table:
    """Return each matched vector's neighbor count and union-find root, across two trees or within one."""
    ids = left.ids if left is right else np.concatenate([left.ids, right.ids])
    right_offset = len(ids) - len(right.ids)
    # Both are difference arrays, so updating a node's whole range takes only two writes.
    n_neighbors, linked_to_next = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    self_match_counts = np.zeros(len(ids), np.int64)
    for a, b in find_similar_node_pairs(left, right, threshold):
        range_updates = [(left.start[a], left.stop[a], right.weight[b])]
        if left is right:
            self_matches = concat_ranges(
                left.start[a[a == b]], (left.stop - left.start)[a[a == b]]
            )
            self_match_counts[self_matches] = left.copies[self_matches]
        else:
            range_updates.append(
                (
                    right.start[b] + right_offset,
                    right.stop[b] + right_offset,
                    left.weight[a],
                )
            )
        for starts, stops, weights in range_updates:
            np.add.at(n_neighbors, starts, weights)
            np.subtract.at(n_neighbors, stops, weights)
            np.add.at(linked_to_next, starts, 1)
            np.subtract.at(linked_to_next, stops - 1, 1)
        roots = _union_sets(roots, left.start[a], right.start[b] + right_offset)

    chained = np.flatnonzero(np.cumsum(linked_to_next))
    roots = _union_sets(roots, chained, chained + 1)
    n_neighbors = np.cumsum(n_neighbors)[:-1] - self_match_counts
    matched = np.flatnonzero(n_neighbors)
    root_ids = ids[roots[matched]]
    return pa.table(
        {"original": ids[matched], "n_close": n_neighbors[matched], "partner": root_ids}
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``a[i]`` and ``b[i]``, and return each element's root (its set's minimum)."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

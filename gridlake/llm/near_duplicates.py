"""Cluster near-duplicate texts using ProbMinHash sketches, LSH banding and exact verification.

Texts whose sketches match on an entire band share a bucket. The resulting clusters are the same as
if every pair in every bucket were verified, but those pairs are never materialized:

1. Exact duplicates are reduced to one representative.
2. Each bucket member is verified against the bucket's most central member, the pivot. This resolves
   a group of near duplicates in linear time, regardless of its size.
3. Members outside their pivot's cluster are compared with the rest of the bucket in bounded-size
   tiles. Each tile verifies the pairs that pass the sketch filter and emits only edges that merge
   components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.arrays import (
    SpanHasher,
    pack,
    run_bounds,
    text_slices,
    unpack,
    rebatch_by_key,
)
from gridlake.llm.prob_minhash import probability_jaccard, sketches, weighted_shingles
from gridlake.llm.tables import (
    PassthroughTable,
    find_components,
    relabel_by_min_id,
    stored,
    materialize_step,
)
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join, with_group_aggregates

# Prune pairs whose sketch similarity is more than this many standard errors below the threshold.
STANDARD_ERRORS = 5

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
ROUNDING_TOLERANCE = 1e-9

# Approximate size in bytes of each batch of tiles that a task processes.
GROUP_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    With the defaults, a pair at the threshold shares a bucket with probability 0.9998.
    ``tile_side`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 36
    band_registers: int = 7
    tile_side: int = 256

    @property
    def n_registers(self) -> int:
        """The number of registers in a sketch."""
        return self.n_bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching registers for a pair to remain a candidate."""
        expected = self.n_registers * self.threshold
        return expected - STANDARD_ERRORS * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each integer id with its ``class_id`` (its cluster's minimum id) and a ``kept`` flag.

    Two full texts match if the probability Jaccard similarity of their weighted shingles reaches
    the threshold. Clusters are the connected components of those matches. Null, empty and blank
    texts never match. Rows sharing an id are treated as one document. Rows with a null id and all
    other columns are ignored.
    """
    texts = docs.select(
        *aliased_exprs(
            id=f"bigint({quoted(id_column)})",
            text=f"make_valid_utf8(coalesce(string({quoted(text_column)}), ''))",
        )
    ).filter("id IS NOT NULL")
    return materialize_step(_cluster_texts, texts, similarity).selectExpr(
        f"id AS {quoted(id_column)}", "class_id", "id = class_id AS kept"
    )


def _cluster_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches_df = stored(_compute_sketches(texts, similarity))
    originals_df = stored(
        sketches_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_exprs(id="min(id)", sketch="any_value(sketch)"))
    )
    members_df = materialize_step(_bucket_members, originals_df, similarity)
    member_texts_df = stored(
        texts.join(members_df.select("id").distinct().hint("shuffle_hash"), "id")
    )

    clusters_df = find_components(
        _verify_candidates(
            _build_pivot_candidates(members_df, similarity), member_texts_df, similarity
        )
    )
    remaining_df = _build_remaining_candidates(
        members_df, clusters_df, originals_df, similarity
    )
    new_edges_df = stored(_verify_candidates(remaining_df, member_texts_df, similarity))
    if not new_edges_df.isEmpty():
        clusters_df = find_components(clusters_df.union(new_edges_df))

    id_mapping_df = sketches_df.join(
        originals_df.selectExpr("digest", "id AS original"), "digest", "left"
    )
    return (
        id_mapping_df.join(
            relabel_by_min_id(clusters_df).toDF("original", "component"),
            "original",
            "left",
        )
        .groupBy("id")
        .agg(*aliased_exprs(class_id="min(coalesce(component, original, id))"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per cluster, the one with the minimum id, plus all rows with a null id."""
    passthrough = PassthroughTable(docs)
    id_alias = passthrough[id_column]
    text_alias = passthrough[text_column]
    clusters_df = cluster_near_duplicates(
        passthrough.table, similarity, id_column=id_alias, text_column=text_alias
    )
    retained_df = passthrough.table.join(
        clusters_df.filter("kept"), id_alias, "left_semi"
    )
    ranked_df = derive(
        retained_df,
        turn=f"row_number() OVER (PARTITION BY {id_alias} ORDER BY {id_alias})",
    )
    null_id_df = passthrough.table.filter(f"{id_alias} IS NULL")
    return passthrough.restore(
        ranked_df.filter("turn = 1").drop("turn").unionByName(null_id_df)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's ``sketch`` and ``digest``. The digest is null for texts with no words."""

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            registers = np.empty((len(batch), similarity.n_registers), np.uint8)
            has_words = np.empty(len(batch), bool)
            for chunk in text_slices(
                batch["text"], row_bytes=8 * similarity.n_registers
            ):
                shingles = weighted_shingles(
                    batch["text"][chunk], similarity.shingle_words, hasher
                )
                registers[chunk] = sketches(shingles, similarity.n_registers)
                has_words[chunk] = np.diff(shingles.bounds) > 0
            columns = {"has_words": has_words, "sketch": pack(registers)}
            yield pa.record_batch(
                {"id": batch["id"], "digest": batch["digest"], **columns}
            )

    return (
        derive(texts, digest="substring(unhex(sha2(text, 256)), 1, 16)")
        .mapInArrow(
            sketch_texts, "id long, digest binary, has_words boolean, sketch binary"
        )
        .selectExpr("id", "if(has_words, digest, NULL) AS digest", "sketch")
    )


def _bucket_members(originals: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of non-singleton buckets, with the bucket's ``pivot`` and its ``reach``.

    A text's reach is the total size of its buckets. The pivot is the member with the highest reach:
    among edited copies of a text, this is the one closest to the unedited version.
    """
    band_width = similarity.band_registers
    bucket_exprs = ", ".join(
        f"xxhash64({band}, substring(sketch, {band * band_width + 1}, {band_width}))"
        for band in range(similarity.n_bands)
    )
    bands_df = originals.selectExpr(
        "id", f"posexplode(array({bucket_exprs})) AS (band, bucket)"
    )
    shared_buckets_df = (
        bands_df.groupBy("bucket")
        .agg(*aliased_exprs(size="count(*)"))
        .filter("size > 1")
    )
    members_df = stored(
        keyed_join(bands_df, shared_buckets_df.hint("shuffle_hash"), ["bucket"])
    )
    pivots_df = (
        with_group_aggregates(members_df, ["id"], reach="sum(size)")
        .groupBy("bucket")
        .agg(*aliased_exprs(pivot="min_by(id, struct(-reach, id))", reach="max(reach)"))
    )
    return keyed_join(members_df, pivots_df, ["bucket"])


def _build_pivot_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each bucket member with its pivot, salting the pairs into bounded-size tiles."""
    salt_expr = f"pmod(xxhash64(id), ceil(reach / {8 * similarity.tile_side}))"
    pairs_df = derive(
        members.filter("id != pivot"), tile=f"xxhash64(pivot, {salt_expr})"
    )
    stack_expr = "stack(2, id, array(pivot), pivot, CAST(array() AS array<bigint>)) AS (id, partners)"
    return derive(pairs_df.selectExpr("tile", stack_expr).distinct(), component="id")


def _build_remaining_candidates(
    members: DataFrame,
    clusters: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles of candidate pairs that share a bucket but are still in different clusters."""
    labelled_df = stored(
        members.filter("id != pivot AND size > 2")
        .join(clusters, "id", "left")
        .join(clusters.toDF("pivot", "pivot_component"), "pivot", "left")
        .selectExpr(
            "id",
            "band",
            "bucket",
            "size",
            "coalesce(component, id) != coalesce(pivot_component, pivot) AS is_outside",
            "coalesce(component, id) AS component",
        )
    )
    tile_side = similarity.tile_side
    mixed_buckets_df = (
        labelled_df.groupBy("bucket")
        .agg(
            *aliased_exprs(
                n_outside="count_if(is_outside)",
                is_mixed="min(component) < max(component)",
            )
        )
        .filter("is_mixed")
    )
    unresolved_df = derive(
        keyed_join(labelled_df, mixed_buckets_df, ["bucket"]).join(
            originals.select("id", "sketch"), "id"
        ),
        n_down=f"ceil(n_outside / {tile_side})",
        n_across=f"ceil(size / {tile_side})",
    )

    def assign_tiles(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(id), n_{hash_axis}) AS {hash_axis}",
            f"explode(sequence(0L, n_{explode_axis} - 1)) AS {explode_axis}",
        ).selectExpr(
            "xxhash64(bucket, down, across) AS tile",
            f"{hash_axis == 'down'} AS is_probe",
            *("id", "band", "component", "is_outside", "sketch"),
        )

    def filter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", GROUP_BYTES):
            if candidates := list(_filter_candidates(tiles, similarity)):
                tile_ids, ids, components, partners = zip(*candidates)
                partners = pa.array(partners, pa.list_(pa.int64()))
                yield pa.record_batch(
                    {
                        "tile": tile_ids,
                        "id": ids,
                        "component": components,
                        "partners": partners,
                    }
                )

    tiles_df = assign_tiles(unresolved_df.filter("is_outside"), "down", "across").union(
        assign_tiles(unresolved_df, "across", "down")
    )
    return _repartition_by_tile(tiles_df).mapInArrow(
        filter_tiles, "tile long, id long, component long, partners array<long>"
    )


def _filter_candidates(
    tiles: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield (tile, id, component, partners) for each text in a pair that passes the sketch filter.

    Each pair is considered only in its first matching band, and in only one direction.
    """
    tile_ids, ids, bands, components, is_outside, is_probe = (
        tiles[name].to_numpy()
        for name in ("tile", "id", "band", "component", "is_outside", "is_probe")
    )
    registers = unpack(tiles["sketch"])[0].reshape(len(tiles), -1)
    for start, stop in pairwise(run_bounds(tile_ids)):
        rows = np.arange(start, stop)
        probes = rows[is_probe[rows]]
        targets = rows[~is_probe[rows]]
        is_candidate = components[probes, None] != components[targets]
        is_candidate &= ~is_outside[targets] | (ids[probes, None] < ids[targets])
        probe_idx, target_idx = np.nonzero(is_candidate)
        left, right = probes[probe_idx], targets[target_idx]
        matches = registers[left] == registers[right]
        similar_idx = np.flatnonzero(
            matches.sum(axis=1, dtype=np.int32) >= similarity.least_agreement
        )
        band_matches = matches[similar_idx].reshape(
            -1, similarity.n_bands, similarity.band_registers
        )
        selected_idx = similar_idx[
            band_matches.all(axis=2).argmax(axis=1) == bands[start]
        ]
        left, right = left[selected_idx], right[selected_idx]
        for row in {ids[row]: row for row in np.union1d(left, right)}.values():
            yield tile_ids[row], ids[row], components[row], ids[
                right[ids[left] == ids[row]]
            ].tolist()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the components of pairs whose exact similarity reaches the threshold."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for tiles in rebatch_by_key(batches, "tile", GROUP_BYTES):
            if edges := list(_find_spanning_edges(tiles, similarity, hasher)):
                yield pa.record_batch(dict(zip("ab", zip(*edges))))

    return _repartition_by_tile(candidates.join(texts, "id")).mapInArrow(
        verify_tiles, "a long, b long"
    )


def _find_spanning_edges(
    tiles: pa.Table, similarity: SimilarityConfig, hasher: SpanHasher
) -> Iterator[tuple[int, int]]:
    """Yield an edge per verified pair, using union-find to skip pairs already connected."""
    tiles = tiles.sort_by([("id", "ascending"), ("text", "ascending")])
    ids = tiles["id"].to_pylist()
    texts = tiles["text"].combine_chunks()
    shingles = {}
    for chunk in text_slices(texts):
        chunk_shingles = weighted_shingles(
            texts[chunk], similarity.shingle_words, hasher
        )
        shingles.update(
            (doc_id, chunk_shingles.of(row)) for row, doc_id in enumerate(ids[chunk])
        )
    components = dict(zip(ids, tiles["component"].to_pylist()))
    parents = {}

    def find_root(node_id: int) -> int:
        component = components[node_id]
        while component in parents:
            component = parents[component]
        components[node_id] = component
        return component

    for doc_id, partner_ids in zip(ids, tiles["partners"].to_pylist()):
        for partner_id in partner_ids:
            root_a, root_b = sorted((find_root(doc_id), find_root(partner_id)))
            if root_a != root_b and (
                probability_jaccard(shingles[doc_id], shingles[partner_id])
                >= similarity.threshold - ROUNDING_TOLERANCE
            ):
                parents[root_b] = root_a
                yield root_a, root_b


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")

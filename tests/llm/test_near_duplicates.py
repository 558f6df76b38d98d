from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from gridlake.llm.arrays import SpanHasher
from gridlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gridlake.llm.prob_minhash import probability_jaccard, sketches, weighted_shingles
from tests.llm.corpus import (
    documents,
    make_text,
    table,
    with_conflicting_columns,
    make_words,
)


def weights(text: str) -> dict[tuple, float]:
    tokens = text.lower().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        n / sum(m * max(u / a, v / b) for (u, v), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    cluster_ids, shingles = list(range(len(texts))), list(map(weights, texts))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(tokens: list[str], seed: int, n_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    return [
        f"edit{seed}" if i in positions else token for i, token in enumerate(tokens)
    ]


@pytest.mark.parametrize("repeats", [1, 4, 40])
def test_sketches_approximate_exact_weighted_similarity(repeats):
    line = make_text(1, 12) + " "
    texts = [
        line * repeats + make_text(2, 30),
        line + make_text(2, 20) + " " + make_text(3, 9),
        "one",
        "",
    ]
    shingles = weighted_shingles(pa.array(texts), 5, SpanHasher())
    expected = similarity(*map(weights, texts[:2]))
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        expected
    )
    first, second, *_ = sketches(shingles, 8192)
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)
    single_doc_sketches = sketches(
        weighted_shingles(pa.array(texts[1:2]), 5, SpanHasher()), 8192
    )
    assert (single_doc_sketches[0] == second).all()


def test_clusters_match_brute_force(spark, as_if_large):
    chain = [make_words(1, 100)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    # The variants share LSH buckets with their source text, but meet the similarity
    # threshold only with their own near-duplicates.
    variants = [apply_random_edits(make_words(2, 100), seed, 3) for seed in range(40)]
    near_duplicates = [[*tokens, "end"] for tokens in variants[::2]]
    passages = [
        make_words(3, 60) + make_words(seed, seed % 25) for seed in range(100, 150)
    ]
    texts = [
        " ".join(tokens)
        for tokens in [
            *chain,
            make_words(2, 100),
            *variants,
            *near_duplicates,
            *passages,
        ]
    ]
    random.Random(1).shuffle(texts)
    texts += [
        texts[0],
        texts[1].upper(),
        make_text(4, 44),
        make_text(4, 54),
        make_text(5, 44),
        make_text(5, 55),
    ]
    actual = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(tile_side=4)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(texts)


def test_finds_matches_between_non_pivot_documents(spark):
    texts = [
        make_text(1, 100),
        *(make_text(1, 100) + " " + make_text(2, n) for n in (26, 28)),
    ]
    texts += [make_text(1, 100 - n) for n in range(1, 9)]
    single_band_config = SimilarityConfig(n_bands=1, band_registers=1)
    actual = cluster_near_duplicates(
        documents(spark, texts), single_band_config
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(texts)


def test_deduplication_handles_edge_case_rows_and_large_cluster(spark):
    long_text = make_text(1, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Hi you"),
        (6, "hi\nyou"),
        (7, "hi"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (10, "twice"),
        (10, "twice"),
        (None, "hi"),
    ]
    rows += [
        (100 + n, " ".join(apply_random_edits(make_words(2, 150), n // 2, 2)))
        for n in range(4000)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "class_id", "kept", "turn"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 2, 3, 4, 5, 7, 8, 10, None, 100]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()

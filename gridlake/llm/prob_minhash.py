"""Weighted word shingles, ProbMinHash sketches (Ertl, 2020) and exact probability Jaccard similarity."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlake.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    row_indices_to_bounds,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    run_bounds,
)

WORD_BYTE_CLASSES = np.ones(256, np.uint8)
WORD_BYTE_CLASSES[list(string.whitespace.encode())] = 0


class Shingles(NamedTuple):
    """The distinct shingles of each text and their weights, as a ragged array sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights for the text at ``row``."""
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def weighted_shingles(texts: pa.Array, n_words: int, hasher: SpanHasher) -> Shingles:
    """Compute the weighted shingles of ``n_words`` lowercased words for each text.

    A shorter text yields a single shingle if it has at least one word. A shingle that occurs n
    times has weight ``1 + ln n``, so that one repeated line cannot dominate the rest of a text.
    """
    words, word_bounds = hasher.tokens(pc.utf8_lower(texts), WORD_BYTE_CLASSES)
    # Pad each text with zeros so that shingles do not cross text boundaries.
    sizes = np.diff(word_bounds)
    starts = word_bounds[:-1] + n_words * np.arange(len(texts))
    padded = np.zeros(len(words) + n_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = words
    rolling_hashes = np.zeros(len(padded) - n_words, np.uint64)
    for shift in range(n_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(sizes - n_words + 1, np.minimum(sizes, 1))
    hashes = mix64(rolling_hashes[concat_ranges(starts, counts)])
    rows = np.repeat(np.arange(len(texts)), counts)
    for row_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        row_hashes.sort()
    runs = run_bounds(rows, hashes)
    run_starts = runs[:-1]
    return Shingles(
        hashes[run_starts],
        1 + np.log(np.diff(runs)),
        row_indices_to_bounds(rows[run_starts], len(texts)),
    )


def sketches(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash sketch of each text as a row of one-byte registers.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    register, and each register stores one byte from its earliest arrival. The probability that two
    texts match in a register then approximates their probability Jaccard similarity. A process stops
    once it exceeds the maximum time in its text's registers, so most shingles of a long text
    generate only one arrival.
    """
    n_texts = len(shingles.bounds) - 1
    byte_mask = np.uint64(0xFF)
    # Positive doubles sort like their bit patterns, so the time and the byte are packed into one integer.
    registers = np.full((n_texts, n_registers), np.finfo(float).max).view(np.uint64)
    seeds, rates, rows = (
        shingles.hashes,
        shingles.weights,
        bounds_to_row_indices(shingles.bounds),
    )
    elapsed, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        bits = mix64(draws[:, None] * GOLDEN_GAMMA + seeds)
        uniform = ((bits >> np.uint64(32)).view(np.int64) + 0.5) / 2.0**32
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rates
        register_indices = (
            (bits >> np.uint64(8)).view(np.int64) & 0xFFFFFF
        ) * n_registers >> 24
        arrivals = times.view(np.uint64) & ~byte_mask | bits & byte_mask
        np.minimum.at(
            registers.ravel(),
            (rows * n_registers + register_indices).ravel(),
            arrivals.ravel(),
        )

        max_times = (registers.max(axis=1) | byte_mask).view(np.float64)
        active = np.flatnonzero(times[-1] <= max_times[rows])
        seeds, rates, rows, elapsed = (
            x[active] for x in (seeds, rates, rows, times[-1])
        )
        n_drawn += len(draws)
    return registers.astype(np.uint8)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two shingle sets (Moulton and Jiang, 2018).

    This is the sum over shared i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``, and equals the Jaccard
    index if all weights are equal. Sorting by ``x / y`` reduces the inner sum to two cumulative sums.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = left, right
    y_indices = np.searchsorted(y_hashes, x_hashes)
    shared = np.flatnonzero(y_indices < len(y_hashes))
    shared = shared[y_hashes[y_indices[shared]] == x_hashes[shared]]
    x = x_weights[shared]
    y = y_weights[y_indices[shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_above = x_weights.sum() - x.cumsum()
    y_below = y_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_above / x + y_below / y)).sum())

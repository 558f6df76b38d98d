"""Whitespace tokenization and repeated word n-gram detection for UTF-8 text."""

from __future__ import annotations

import numpy as np

from gridlake.llm.arrays import bounds_to_row_indices, pack, run_bounds

# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
MULTIBYTE_SPACES = [
    np.frombuffer(space, np.uint8) for space in SPACES if len(space) > 1
]
IS_NON_WHITESPACE = np.array([bytes([byte]) not in SPACES for byte in range(256)])


def word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a ragged array of texts into word start offsets, end offsets and per-text word bounds."""
    is_word_byte = IS_NON_WHITESPACE.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_offsets]
    for space in MULTIBYTE_SPACES:
        offsets = lead_offsets[lead_bytes == space[0], None] + np.arange(len(space))
        offsets = offsets[offsets[:, -1] < len(data)]
        is_word_byte[offsets[(data[offsets] == space).all(axis=1)]] = False
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(is_word_byte[splits[:-1]])
    return (
        splits[word_indices],
        splits[word_indices + 1],
        np.searchsorted(splits[word_indices], bounds),
    )


def repeated_passages(
    data: np.ndarray, bounds: np.ndarray, copies: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, starts and ends of spans covered by repeated ``n_words``-grams.

    Occurrences are weighted by each text's ``copies``. Words are dictionary-encoded as ranks, then
    rank pairs are re-ranked (prefix doubling) until each rank identifies a full n-gram.
    """
    starts, ends, word_bounds = word_spans(data, bounds)
    words_and_gaps = pack(data, np.append(np.column_stack([starts, ends]), len(data)))
    words = words_and_gaps.take(2 * np.arange(len(starts)))
    ranks = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    prefix_length = 1
    while prefix_length < n_words:
        step = min(prefix_length, n_words - prefix_length)
        _, ranks = np.unique(
            ranks[:-step] * len(starts) + ranks[step:], return_inverse=True
        )
        prefix_length += step

    rows = bounds_to_row_indices(word_bounds)
    rows, is_within_row = rows[: len(ranks)], rows[: len(ranks)] == rows[n_words - 1 :]
    is_repeated = is_within_row & (
        np.bincount(ranks, copies[rows] * is_within_row)[ranks] > 1
    )
    run_offsets = run_bounds(rows, is_repeated)
    repeated_runs = np.flatnonzero(is_repeated[run_offsets[:-1]])
    first_ngrams = run_offsets[repeated_runs]
    last_ngrams = run_offsets[repeated_runs + 1] - 1
    rows = rows[first_ngrams]
    return (
        rows,
        starts[first_ngrams] - bounds[rows],
        ends[last_ngrams + n_words - 1] - bounds[rows],
    )

"""Executor-side helpers for Arrow/NumPy conversion and vectorized span hashing.

A ragged array is flat ``values`` with ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Text processing allocates several 8-byte values per input byte, so use cache-friendly slices.
SLICE_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers with pseudorandom output bits."""
    values = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of ``dtype``. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Convert a ragged array, or matrix rows if ``bounds`` is omitted, to a binary column."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    data = np.ascontiguousarray(values).reshape(-1)
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_indices_to_bounds(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert per-value row indices, sorted in ascending order, to ragged array bounds."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows with equal ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, row_bytes: int = 1
) -> Iterator[slice]:
    """Yield column slices of about ``target_bytes``, adding ``row_bytes`` of overhead per row."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    for start, stop in pairwise(
        run_bounds(np.cumsum(row_sizes) // target_bytes).tolist()
    ):
        yield slice(start, stop)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``target_bytes`` without splitting a key's rows.

    The input must be sorted by the integer column ``key``.
    """
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (pa.binary(), pa.string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        row_offsets = buffered_bytes + np.cumsum(row_sizes) - row_sizes
        group_starts = run_bounds(keys)[int(keys[0] == last_key) : -1]
        start = 0
        flushed_bytes = 0
        group_offsets = row_offsets[group_starts]
        while (
            split_idx := np.searchsorted(group_offsets, flushed_bytes + target_bytes)
        ) < len(group_starts):
            yield pa.Table.from_batches(
                [*buffered, batch[start : group_starts[split_idx]]]
            )
            buffered = []
            start = group_starts[split_idx]
            flushed_bytes = group_offsets[split_idx]
        buffered.append(batch[start:])
        buffered_bytes = row_offsets[-1] + row_sizes[-1] - flushed_bytes
        last_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


class SpanHasher:
    """Computes polynomial hashes of arbitrary spans of a byte array using prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each ``data[start:end]`` span. The hash depends only on the span's bytes."""
        if len(data) >= len(self._powers):
            inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
            size = len(data) + SLICE_BYTES
            self._powers, self._inverses = (
                np.full(size, x).cumprod() for x in (GOLDEN_GAMMA, inverse)
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * (data + np.uint8(1)), out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])

    def tokens(
        self, texts: pa.Array, class_by_byte: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text and return the token hashes as a ragged array.

        ``class_by_byte`` maps each byte value to a character class. A token is a run of bytes in
        the same class; class 0 marks delimiters, which are skipped.
        """
        data, bounds = unpack(texts)
        classes = class_by_byte.take(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(classes[split_points[:-1]])
        starts = split_points[token_indices]
        ends = split_points[token_indices + 1]
        return self.spans(data, starts, ends), np.searchsorted(starts, bounds)

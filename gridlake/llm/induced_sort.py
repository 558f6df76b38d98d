"""Induced suffix sorting with disk-backed priority queues.

This follows SA-IS (Nong, Zhang and Chan, 2009) in the queue-based form of eSAIS (Bingmann, Fischer
and Osipov, 2013). A suffix is *L-type* if it is larger than the next suffix, *S-type* if smaller,
and *LMS* (leftmost S-type) if it is S-type and follows an L-type suffix. The LMS suffixes are
sorted by recursing on a text of at most half the length. An ascending scan then induces the L-type
suffixes from them, and a descending scan induces the S-type suffixes.

A queue entry is the tuple (suffix, neighbour, LCP), where LCP is the length of their longest common
prefix in bytes. Inducing a suffix extends its tuple by one symbol, so a long match is computed once
and then propagated up through every recursion level. All arrays that scale with the text are
memory-mapped files, processed one block at a time.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import numpy.typing as npt
from numpy.lib.stride_tricks import sliding_window_view

LARGER, SMALLER, LEFTMOST = range(3)

# Row indices of a tuple array. Scans that only rank LMS substrings use just the SUFFIX row.
SUFFIX, NEIGHBOUR, COMMON = range(3)
NO_NEIGHBOUR = -1

BLOCK = 1 << 16


class BucketQueue:
    """A monotone priority queue backed by one array, with a FIFO region for each priority."""

    def __init__(self, storage: np.ndarray, capacities: np.ndarray) -> None:
        self.storage = storage
        self._heads = np.cumsum(capacities) - capacities
        self._tails = self._heads.copy()

    def push(
        self, priorities: np.ndarray, tuples: np.ndarray | list[np.ndarray]
    ) -> None:
        """Append tuples, preserving their order within each priority."""
        counts = np.bincount(priorities, minlength=len(self._tails))
        order = np.argsort(priorities, kind="stable")
        slots = np.repeat(self._tails - np.cumsum(counts) + counts, counts) + np.arange(
            len(order)
        )
        for storage_row, values in zip(self.storage, tuples):
            storage_row[slots] = values.take(order)
        self._tails += counts

    def pop(self, priority: int, limit: int) -> np.ndarray:
        """Remove and return up to ``limit`` of the oldest tuples with the given priority."""
        start = self._heads[priority]
        self._heads[priority] = stop = min(start + limit, self._tails[priority])
        return self.storage[:, start:stop]

    def drain(self, priority: int, limit: int) -> Iterator[np.ndarray]:
        """Pop all tuples with the given priority, including those pushed during iteration."""
        while self._heads[priority] < self._tails[priority]:
            yield self.pop(priority, limit)


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level, terminated by the unique sentinel 0.

    A bucket is a range of symbols, and is the queue priority of suffixes starting with them. It
    either has a single symbol (``lone``) or fits in memory. ``origins`` are input byte offsets.
    """

    symbols: np.ndarray
    origins: np.ndarray | None
    kinds: np.ndarray
    buckets: np.ndarray
    lone: np.ndarray
    counts: np.ndarray

    def in_bytes(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origins is None else self.origins.take(positions)

    def is_induced(self, positions: np.ndarray, rising: bool) -> np.ndarray:
        return (self.kinds.take(positions) == LARGER) == rising


class SuffixSorter:
    """Sorts the suffixes of ``data`` and computes their LCPs, capped at ``max_common`` bytes.

    Arrays longer than ``block`` spill to anonymous temporary files in ``spill_folder``, which are
    released with the sorter. If the folder is None, they stay in memory.
    """

    def __init__(
        self,
        data: np.ndarray,
        max_common: int,
        spill_folder: str | None,
        block: int = BLOCK,
    ) -> None:
        self._n_bytes = len(data)
        self._max_common = max_common
        self._folder, self._block = spill_folder, block
        self._index = np.int32 if len(data) + max_common < 2**31 else np.int64
        self._bytes = self._array(len(data) + 1 + max_common, np.uint8)
        self._bytes[: len(data)] = data

    def descending(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of suffix offsets in descending suffix order, ending with the empty suffix.

        Each offset is paired with the suffix's LCP with the previously yielded suffix.
        """
        if not self._n_bytes:
            yield np.zeros(1, np.int64), np.zeros(1, np.int64)
            return
        symbols = self._array(self._n_bytes + 1, np.uint16)
        for chunk in self._blocks(self._n_bytes):
            symbols[chunk] = self._bytes[chunk].astype(np.uint16) + 1
        for tuples in self._sorted(self._level(symbols, None, np.arange(258))):
            yield tuples[SUFFIX], tuples[COMMON]

    def _sorted(self, level: _RecursionLevel) -> Iterator[np.ndarray]:
        """Return the tuples of all suffixes of a level, in descending order."""
        return self._induced(level, self._sorted_leftmost(level))

    def _induced(
        self, level: _RecursionLevel, lms_tuples: np.ndarray
    ) -> Iterator[np.ndarray]:
        l_tuples = self._reversed(
            level, self._scan(level, lms_tuples, rising=True), LARGER
        )
        return self._scan(level, l_tuples, rising=False)

    def _sorted_leftmost(self, level: _RecursionLevel) -> np.ndarray:
        """Return the tuples of the LMS suffixes, in ascending order."""
        lms_positions, sorted_lms = self._by_substring(level)
        reduced = self._reduced(level, lms_positions, sorted_lms)
        if reduced is None:
            tuples = self._array((3, len(sorted_lms)), self._index)
            tuples[SUFFIX], tuples[NEIGHBOUR] = sorted_lms, NO_NEIGHBOUR
            return tuples
        tuples = self._reversed(reduced, self._sorted(reduced), None)
        for chunk in self._blocks(len(lms_positions)):
            positions = tuples[:COMMON, chunk]
            positions[:] = np.where(
                positions == NO_NEIGHBOUR, NO_NEIGHBOUR, lms_positions.take(positions)
            )
        return tuples

    def _by_substring(self, level: _RecursionLevel) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions both in text order and sorted by LMS substring."""
        counts, n_found = level.counts[LEFTMOST], 0
        lms_positions = self._array(counts.sum(), self._index)
        queue = BucketQueue(self._array((1, len(lms_positions)), self._index), counts)
        for chunk in self._blocks(len(level.symbols)):
            positions = np.flatnonzero(level.kinds[chunk] == LEFTMOST) + chunk.start
            lms_positions[n_found : n_found + len(positions)] = positions
            n_found += len(positions)
            queue.push(level.buckets.take(positions), [positions])
        return (
            lms_positions,
            self._reversed(level, self._induced(level, queue.storage), LEFTMOST)[
                SUFFIX
            ],
        )

    def _reduced(
        self, level: _RecursionLevel, lms_positions: np.ndarray, sorted_lms: np.ndarray
    ) -> _RecursionLevel | None:
        """Build the reduced text of LMS substring ranks, or return None if all are distinct."""
        # LMS positions are at least two apart, so position // 2 is a unique index.
        ranks = self._array(len(level.symbols) // 2 + 1, self._index)
        last_rank = 0
        edges = [0, 1]
        for chunk in self._blocks(len(sorted_lms) - 1):
            previous = sorted_lms[:-1][chunk]
            current = sorted_lms[1:][chunk]
            chunk_ranks = last_rank + np.cumsum(
                self._substrings_differ(level, previous, current)
            )
            ranks[current // 2], last_rank = chunk_ranks, chunk_ranks[-1]
            edges += [last_rank, last_rank + 1]
        if last_rank + 1 == len(sorted_lms):
            return None
        symbols, origins = self._array((2, len(lms_positions)), self._index)
        for chunk in self._blocks(len(lms_positions)):
            symbols[chunk] = ranks.take(lms_positions[chunk] // 2)
            origins[chunk] = level.in_bytes(lms_positions[chunk])
        return self._level(symbols, origins, np.unique(edges))

    @staticmethod
    def _substrings_differ(
        level: _RecursionLevel, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        differs = level.symbols.take(a) != level.symbols.take(b)
        pending = np.flatnonzero(~differs)
        a = a.take(pending).astype(np.int64)
        b = b.take(pending).astype(np.int64)
        while len(pending):
            a, b = a + 1, b + 1
            suffix_types = level.kinds.take(a)
            mismatches = level.symbols.take(a) != level.symbols.take(b)
            mismatches |= suffix_types != level.kinds.take(b)
            differs[pending] = mismatches
            unresolved = np.flatnonzero(~mismatches & (suffix_types != LEFTMOST))
            pending = pending.take(unresolved)
            a = a.take(unresolved)
            b = b.take(unresolved)
        return differs

    def _level(
        self, symbols: np.ndarray, origins: np.ndarray | None, edges: np.ndarray
    ) -> _RecursionLevel:
        """Classify the suffixes from right to left, and count them by type and bucket."""
        suffix_types = self._array(len(symbols), np.uint8)
        suffix_types[-1] = SMALLER
        for chunk in reversed(self._blocks(len(symbols) - 1)):
            current_symbols = symbols[chunk]
            next_symbols = symbols[1:][chunk]
            run_ends = np.flatnonzero(np.append(current_symbols != next_symbols, True))
            run_is_s_type = np.append(
                current_symbols < next_symbols, suffix_types[chunk.stop] != LARGER
            )[run_ends]
            is_s_type = np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1))
            suffix_types[chunk.start : chunk.stop + 1] = is_s_type
            suffix_types[1:][chunk] += is_s_type[1:] & ~is_s_type[:-1]

        n_buckets = len(edges) - 1
        counts = np.zeros(3 * n_buckets, np.int64)
        buckets = symbols
        if origins is not None:
            buckets = self._array(len(symbols), np.min_scalar_type(n_buckets))
        for chunk in self._blocks(len(symbols)):
            if origins is not None:
                buckets[chunk] = (
                    np.searchsorted(edges, symbols[chunk], side="right") - 1
                )
            flat_idx = suffix_types[chunk].astype(np.int64) * n_buckets + buckets[chunk]
            counts += np.bincount(flat_idx, minlength=len(counts))
        return _RecursionLevel(
            symbols,
            origins,
            suffix_types,
            buckets,
            np.diff(edges) == 1,
            counts.reshape(3, -1),
        )

    def _scan(
        self, level: _RecursionLevel, seeds: np.ndarray, rising: bool
    ) -> Iterator[np.ndarray]:
        """Merge sorted seeds with the suffixes they induce, using a priority queue."""
        l_counts, s_counts, lms_counts = level.counts
        n_seeds, n_induced = (
            (lms_counts, l_counts) if rising else (l_counts, s_counts + lms_counts)
        )
        queue = BucketQueue(
            self._array((len(seeds), n_induced.sum()), self._index), n_induced
        )
        previous = NO_NEIGHBOUR
        for bucket in np.flatnonzero(n_seeds + n_induced)[
            :: 1 if rising else -1
        ].tolist():
            bucket_seeds, seeds = (
                seeds[:, : n_seeds[bucket]],
                seeds[:, n_seeds[bucket] :],
            )
            if level.lone[bucket]:
                seed_blocks = [
                    bucket_seeds[:, chunk]
                    for chunk in self._blocks(bucket_seeds.shape[1])
                ]
                blocks = chain(queue.drain(bucket, self._block), seed_blocks)
            else:
                queued = queue.pop(bucket, n_induced[bucket])
                blocks = [
                    self._interleaved(level, bucket, queued, bucket_seeds, rising)
                ]
            for block in blocks:
                tuples = block.astype(np.int64)
                if len(tuples) > 1:
                    self._measure(level, tuples, previous)
                    previous = tuples[SUFFIX, -1]
                self._induce(level, bucket, tuples, queue, rising)
                yield tuples

    def _induce(
        self,
        level: _RecursionLevel,
        bucket: int,
        tuples: np.ndarray,
        queue: BucketQueue,
        rising: bool,
    ) -> None:
        """Enqueue the suffixes starting one symbol earlier. Position 0 wraps to the sentinel."""
        predecessors = tuples[SUFFIX] - 1
        should_induce = level.is_induced(predecessors, rising)
        if not level.lone[bucket]:
            should_induce &= level.buckets.take(predecessors) != bucket
        inducers = tuples.take(np.flatnonzero(should_induce), axis=1)
        predecessors = inducers[SUFFIX] - 1
        predecessors[predecessors < 0] = len(level.symbols) - 1
        induced = [predecessors]
        if len(tuples) > 1:
            neighbours = np.maximum(inducers[NEIGHBOUR] - 1, NO_NEIGHBOUR)
            extends_match = level.symbols.take(predecessors) == level.symbols.take(
                neighbours
            )
            lcp = (
                inducers[COMMON]
                + level.in_bytes(inducers[SUFFIX])
                - level.in_bytes(predecessors)
            )
            induced.append(np.where(extends_match, neighbours, NO_NEIGHBOUR))
            induced.append(np.minimum(lcp, self._max_common))
        queue.push(level.buckets.take(predecessors), induced)

    @staticmethod
    def _interleaved(
        level: _RecursionLevel,
        bucket: int,
        queued: np.ndarray,
        seeds: np.ndarray,
        rising: bool,
    ) -> np.ndarray:
        """Sort a multi-symbol bucket into scan order, including the suffixes induced within it.

        For each symbol, queued suffixes come first and seeds last. Those induced within the bucket
        go in between, in the order of their inducers, which is resolved by pointer doubling.
        """
        inputs = np.concatenate([queued, seeds], axis=1)
        n_queued = queued.shape[1]
        n_inputs = inputs.shape[1]
        generations = [inputs[SUFFIX]]
        inducers = [np.arange(n_inputs)]
        n_total = 0
        while len(generations[-1]):
            predecessors = generations[-1] - 1
            induced_in_bucket = (
                level.buckets.take(predecessors) == bucket
            ) & level.is_induced(predecessors, rising)
            generations.append(predecessors[induced_in_bucket])
            inducers.append(np.flatnonzero(induced_in_bucket) + n_total)
            n_total += len(predecessors)
        tuples = np.full((len(inputs), n_total), NO_NEIGHBOUR)
        inducer_idx = np.concatenate(inducers)
        tuples[:, :n_inputs], tuples[SUFFIX] = inputs, np.concatenate(generations)

        tiebreakers = np.arange(n_total)
        tiebreakers[n_queued:n_inputs] += 1
        tiebreakers[n_inputs:] = n_queued
        symbols = level.symbols.take(tuples[SUFFIX]).astype(np.int64)
        keys = (symbols if rising else -symbols) * (n_total + 1) + tiebreakers
        order = np.argsort(keys)
        while not (is_new_key := np.diff(keys.take(order)) > 0).all():
            keys[order] = np.append(0, np.cumsum(is_new_key))
            keys = keys * n_total + keys.take(inducer_idx)
            inducer_idx = inducer_idx.take(inducer_idx)
            tied = np.flatnonzero(
                np.append(~is_new_key, False) | np.append(False, ~is_new_key)
            )
            order[tied] = order[tied][np.argsort(keys.take(order[tied]))]
        return tuples.take(order, axis=1)

    def _measure(
        self, level: _RecursionLevel, tuples: np.ndarray, previous: int
    ) -> None:
        """Set each neighbour to the previous suffix in the scan, recomputing only stale LCPs."""
        neighbours = np.append(previous, tuples[SUFFIX, :-1])
        stale = np.flatnonzero(
            (tuples[NEIGHBOUR] != neighbours) & (neighbours != NO_NEIGHBOUR)
        )
        a = level.in_bytes(tuples[SUFFIX].take(stale))
        b = level.in_bytes(neighbours.take(stale))
        tuples[NEIGHBOUR], tuples[COMMON][stale] = neighbours, self._common_prefixes(
            a, b
        )
        if previous == NO_NEIGHBOUR:
            tuples[COMMON, 0] = 0

    def _common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.full(len(a), self._max_common)
        pending = np.arange(len(a))
        offset = 0
        while len(pending) and offset < self._max_common:
            width = min(max(16, 4 * offset), self._max_common - offset)
            windows = sliding_window_view(self._bytes[offset:], width)
            mismatches = windows[a.take(pending)] != windows[b.take(pending)]
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches.ravel().take(
                np.arange(len(pending)) * width + first_mismatch
            )
            lcp[pending[has_mismatch]] = offset + first_mismatch[has_mismatch]
            pending = pending[~has_mismatch]
            offset = offset + width
        return np.minimum(lcp, self._n_bytes - np.maximum(a, b))

    def _reversed(
        self,
        level: _RecursionLevel,
        scan: Iterator[np.ndarray],
        suffix_type: int | None,
    ) -> np.ndarray:
        """Store a scan's tuples for a scan in the opposite direction, optionally filtered by type."""
        first_block = next(scan)
        n_free = (
            len(level.symbols)
            if suffix_type is None
            else level.counts[suffix_type].sum()
        )
        output = self._array((len(first_block), n_free), self._index)
        carry = first_block[:, :0]
        for tuples in chain(
            [first_block], scan, [np.full((len(first_block), 1), NO_NEIGHBOUR)]
        ):
            combined = np.concatenate([carry, tuples], axis=1)
            relinked = combined[:, :-1].copy()
            carry = combined[:, -1:]
            if len(relinked) > 1:
                relinked[NEIGHBOUR], relinked[COMMON] = (
                    combined[SUFFIX, 1:],
                    combined[COMMON, 1:],
                )
            if suffix_type is not None:
                relinked = relinked.compress(
                    level.kinds.take(relinked[SUFFIX]) == suffix_type, axis=1
                )
            output[:, n_free - relinked.shape[1] : n_free] = relinked[:, ::-1]
            n_free -= relinked.shape[1]
        return output

    def _blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self._block, size))
            for start in range(0, size, self._block)
        ]

    def _array(self, shape: int | tuple[int, int], dtype: npt.DTypeLike) -> np.ndarray:
        size = int(np.prod(shape))
        if self._folder is None or size <= self._block:
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=self._folder) as file:
            file.truncate(size * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype).reshape(shape)

"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum repeat length. Spark shuffles all occurrences of a window
into one shard, and the shard's suffix array identifies the repeated windows:

1. A window's *anchor* is its minimizer: the minimum hash of its half-length substrings. Identical
   windows have the same anchor, so a window with a unique anchor cannot repeat and is skipped.
2. Every other anchor gets a *route*, a partition key derived from its first location. Adjacent
   windows of a duplicated passage therefore share a route and are shuffled as one *chunk* of text.
3. Identical chunks are deduplicated and sorted once, with a copy count. A route that is still too
   large is rerouted with whole windows as anchors, which drops the differing context that inflated
   it. This costs one row per window, so segments duplicated within a task are first split out as
   identical chunks.

Hashes are used only for partitioning. Repeats are always confirmed by comparing bytes.

Windows measured in words go through the same pipeline and are compared word by word in each shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from gridlake.functions.expressions import aliased_exprs
from gridlake.llm.arrays import (
    SLICE_BYTES,
    SpanHasher,
    pack,
    run_bounds,
    text_slices,
    unpack,
    rebatch_by_key,
)
from gridlake.llm.induced_sort import SuffixSorter
from gridlake.llm.tables import PassthroughTable, stored, materialize_step
from gridlake.llm.word_windows import repeated_passages, word_spans
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join
from gridlake.workspace import shared_folder

# A document is keyed by the hashes of its id and text. A part of it is also keyed by its start offset.
DOCUMENT_KEYS = ["id_hash", "text_hash"]
PART_KEYS = [*DOCUMENT_KEYS, "start"]

# Maximum windows per chunk, and the size of the text region that a route identifies.
CHUNK_WINDOWS = 8192
FINE_ROUTE_WINDOWS = 256

# Separates the chunks in a shard. This byte never occurs in UTF-8, so it terminates any match.
SEPARATOR = 0xFF


class RepeatWindow(NamedTuple):
    """The minimum length of a repeat, in bytes or in words."""

    size: int
    in_words: bool = False

    @property
    def tail(self) -> int:
        """Number of bytes a run extends past ``last``. Word runs already include their last window."""
        return 0 if self.in_words else self.size


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    min_words: int | None = None,
    report_words: int | None = None,
    shard_bytes: int = 2 << 20,
    spill_folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    If ``min_words`` is set, repeated sequences of that many whole words are also removed, regardless
    of byte length or the whitespace between words. If ``report_words`` is set, such sequences are
    measured without being removed, and the bytes they cover are reported in ``n_passage_bytes``.

    All occurrences are removed, including overlapping ones within a document; matches never cross
    document boundaries. Every row is preserved and gains ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` (``start`` and ``end`` in UTF-8 bytes) and the exact ``kept_bytes``, which
    overwrite columns of the same names. The text column is replaced by the remaining text, dropping
    any partial characters at span boundaries.

    Null text is treated as empty and stays null. Ids may be null or duplicated; duplicate rows count
    as repeats. The sorter's spill files are task-local and are written to ``spill_folder``, which
    defaults to the shared folder. If that is not mounted, as with an object store, shards are sorted
    in memory.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be at least 1")
    passthrough = PassthroughTable(docs)
    text = f"string({passthrough[text_column]})"
    data = f"binary(coalesce({text}, ''))"
    keyed = derive(
        passthrough.table,
        id_hash=f"xxhash64({passthrough[id_column]})",
        text_hash=f"xxhash64({text})",
    )
    texts = keyed.selectExpr(*DOCUMENT_KEYS, "0 AS start", f"{data} AS data")
    folder = spill_folder or _to_local_path(shared_folder(docs.sparkSession))
    if min_words is None:
        spans = materialize_step(
            _find_repeated_spans, texts, RepeatWindow(min_bytes), shard_bytes, folder
        )
    else:
        windows = RepeatWindow(min_bytes), RepeatWindow(min_words, in_words=True)
        spans = materialize_step(
            _union_repeated_spans, texts, windows, shard_bytes, folder
        )
    joined = keyed.join(spans.hint("shuffle_hash"), DOCUMENT_KEYS, "left")
    report_columns = {}
    if report_words is not None:
        report_window = RepeatWindow(report_words, in_words=True)
        passages = materialize_step(
            _find_repeated_spans, texts, report_window, shard_bytes, folder
        )
        coverage = passages.selectExpr(*DOCUMENT_KEYS, "n_removed AS n_covered")
        joined = joined.join(coverage.hint("shuffle_hash"), DOCUMENT_KEYS, "left")
        report_columns["n_passage_bytes"] = "coalesce(n_covered, 0L)"

    @arrow_udf("binary")
    def remove_byte_spans(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _parts_outside_spans(values, span_lists)],
            pa.binary(),
        )

    @arrow_udf("string")
    def remove_text_spans(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        texts = (
            "".join(p.decode(errors="ignore") for p in parts)
            for parts in _parts_outside_spans(values, span_lists)
        )
        return pa.array(texts, pa.string())

    # Only texts with spans to remove are sent to the Python workers.
    has_spans = col("spans").isNotNull()
    udf_input = expr(f"if(spans IS NULL, NULL, {data})")
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    cleaned_text = remove_text_spans.asNondeterministic()(udf_input, "spans")
    return passthrough.restore(
        joined,
        **{text_column: when(has_spans, cleaned_text).otherwise(expr(text))},
        n_bytes=f"bigint(coalesce(octet_length({text}), 0))",
        n_removed="coalesce(n_removed, 0L)",
        removed_spans="coalesce(spans, array())",
        kept_bytes=when(has_spans, remove_byte_spans(udf_input, "spans")).otherwise(
            expr(data)
        ),
        **report_columns,
    )


def _union_repeated_spans(
    texts: DataFrame,
    windows: tuple[RepeatWindow, RepeatWindow],
    shard_bytes: int,
    folder: str | None,
) -> DataFrame:
    left, right = (
        materialize_step(_find_repeated_spans, texts, w, shard_bytes, folder)
        for w in windows
    )
    return _merged(left.union(right).selectExpr(*DOCUMENT_KEYS, "inline(spans)"))


def _find_repeated_spans(
    texts: DataFrame, window: RepeatWindow, shard_bytes: int, folder: str | None
) -> DataFrame:
    chunks = materialize_step(
        _route_chunks, texts, window, (window.size + 1) // 2, CHUNK_WINDOWS
    )
    chunks = _split_large_routes(chunks, window, shard_bytes)
    return _merge_document_spans(
        chunks, _find_chunk_spans(chunks, window, shard_bytes, folder)
    )


def _route_chunks(
    texts: DataFrame, window: RepeatWindow, anchor_size: int, route_windows: int
) -> DataFrame:
    """Return the chunks of ``texts`` that may contain a repeat, with their ``route`` and ``digest``.

    Each window is in at most one chunk: a chunk only spans gaps whose windows are known to be unique.
    """
    find_runs = _word_runs if window.in_words else _anchor_runs
    tail = window.tail
    # Word runs are never split, since a chunk boundary could fall inside a word.
    step = np.iinfo(np.int32).max if window.in_words else CHUNK_WINDOWS

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for rows, runs in find_runs(
                batch["data"], window.size, anchor_size, hasher
            ):
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in PART_KEYS} | runs
                )

    runs = stored(
        texts.select(*PART_KEYS, "data").mapInArrow(
            find_anchors,
            "id_hash long, text_hash long, start int, "
            "first int, last int, anchor long, echoes boolean",
        )
    )
    location = f"shiftleft(xxhash64(id_hash, text_hash), 23) + (start + first) DIV {route_windows}"
    routes = (
        runs.groupBy("anchor")
        .agg(
            *aliased_exprs(
                route=f"min({location})", recurs="count(*) > 1 OR bool_or(echoes)"
            )
        )
        .filter("recurs")
    )
    over_clause = "OVER (PARTITION BY id_hash, text_hash, start ORDER BY first, last)"
    is_continuation = f"route = lag(route) {over_clause} AND first - lag(last) {over_clause} <= {tail}"
    routed = keyed_join(runs, routes.hint("shuffle_hash"), ["anchor"])
    flagged = derive(
        routed.select(*PART_KEYS, "first", "last", "route").distinct(),
        continues=is_continuation,
    )
    extents = (
        derive(flagged, stretch=f"count_if(continues IS NOT TRUE) {over_clause}")
        .groupBy(*PART_KEYS, "stretch", "route")
        .agg(*aliased_exprs(first="min(first)", last="max(last)"))
        .selectExpr("*", f"explode(sequence(first, last, {step})) AS at")
    )
    chunks = (
        texts.select(*PART_KEYS, "data")
        .join(extents.hint("shuffle_hash"), PART_KEYS)
        .selectExpr(
            *DOCUMENT_KEYS,
            "start + at AS start",
            "route",
            f"substring(data, at + 1, least(last - at, {step - 1}) + {tail}) AS data",
        )
    )
    return _with_size_and_digest(chunks)


def _with_size_and_digest(chunks: DataFrame) -> DataFrame:
    return derive(chunks, size="length(data)", digest="unhex(sha2(data, 256))")


def _anchor_runs(
    texts: pa.Array,
    window: int,
    anchor_size: int,
    hasher: SpanHasher,
    symbol: type = np.uint8,
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield runs of windows that share an anchor, with their rows and first and last start offsets.

    ``echoes`` is true if the anchor occurs more than once in a run, so it may contain its own repeat.
    """
    data, bounds = unpack(texts, symbol)
    # Slices start at a text boundary or at fixed offsets from it, so identical texts yield identical runs.
    split_points = [bounds[run_bounds(bounds // SLICE_BYTES)[:-1]], bounds[-1:]]
    for row in np.flatnonzero(np.diff(bounds) > SLICE_BYTES):
        split_points.append(np.arange(bounds[row], bounds[row + 1], SLICE_BYTES))
    for begin, end in pairwise(np.unique(np.concatenate(split_points))):
        block = data[begin : end + window - 1]
        if len(block) < window:
            continue
        hashes = hasher.spans(
            block, slice(len(block) - anchor_size + 1), slice(anchor_size, None)
        )
        anchors = _sliding_minima(hashes, window - anchor_size + 1)
        local_bounds = (
            bounds[slice(*np.searchsorted(bounds, [begin, end + window]))] - begin
        )
        limits = np.concatenate([local_bounds, local_bounds - window + 1]).clip(
            0, len(anchors)
        )
        edges = np.union1d(run_bounds(anchors), limits)
        firsts, lasts = edges[:-1], edges[1:] - 1
        anchor_offsets = np.flatnonzero(hashes[: len(anchors)] == anchors)
        rows = np.searchsorted(bounds, firsts + begin, side="right") - 1
        in_bounds = lasts + begin + window <= bounds[rows + 1]
        rows = rows[in_bounds]
        firsts = firsts[in_bounds]
        lasts = lasts[in_bounds]
        yield rows, {
            "first": (firsts + begin - bounds[rows]).astype(np.int32),
            "last": (lasts + begin - bounds[rows]).astype(np.int32),
            "anchor": anchors[firsts].view(np.int64),
            "echoes": np.searchsorted(anchor_offsets, firsts)
            < np.searchsorted(anchor_offsets, lasts),
        }


def _word_runs(
    texts: pa.Array, window: int, anchor_size: int, hasher: SpanHasher
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Apply :func:`_anchor_runs` to words. ``first`` and ``last`` give each run's full byte range."""
    for row_slice in text_slices(texts):
        data, bounds = unpack(texts[row_slice])
        starts, ends, word_bounds = word_spans(data, bounds)
        words = pack(hasher.spans(data, starts, ends), word_bounds)
        for rows, runs in _anchor_runs(words, window, anchor_size, hasher, np.uint64):
            run_starts = starts[word_bounds[rows] + runs["first"]] - bounds[rows]
            run_ends = (
                ends[word_bounds[rows] + runs["last"] + window - 1] - bounds[rows]
            )
            extents = {
                "first": run_starts.astype(np.int32),
                "last": run_ends.astype(np.int32),
            }
            yield rows + row_slice.start, runs | extents


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_large_routes(
    chunks: DataFrame, window: RepeatWindow, shard_bytes: int
) -> DataFrame:
    """Split skewed routes, whose distinct chunks exceed ``shard_bytes``, by rerouting each window."""
    large_routes = stored(
        chunks.select("route", "digest", "size")
        .distinct()
        .groupBy("route")
        .agg(*aliased_exprs(size="sum(size)"))
        .filter(f"size > {shard_bytes}")
        .selectExpr("route", "true AS is_large")
    )
    if large_routes.isEmpty():
        return chunks
    flagged = chunks.join(large_routes, "route", "left")
    duplicates, remaining = _split_duplicate_chunks(
        flagged.filter("is_large").drop("is_large"), window
    )
    fine_chunks = materialize_step(
        _route_chunks, remaining, window, window.size, FINE_ROUTE_WINDOWS
    )
    coarse_chunks = flagged.filter("is_large IS NULL").drop("is_large")
    # Invert the bits of each fine route so it cannot collide with the coarse route for the same location.
    return coarse_chunks.unionByName(derive(fine_chunks, route="~route")).unionByName(
        duplicates
    )


def _split_duplicate_chunks(
    chunks: DataFrame, window: RepeatWindow
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate chunks, routed by digest, and the remaining text that still needs routing.

    The remaining text keeps an occurrence of every window. A window in both outputs is a known repeat.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in (
            rows[row_slice]
            for rows in batches
            for row_slice in text_slices(rows["data"])
        ):
            rows, offsets, data, is_duplicate = zip(
                *_segment_texts(batch["data"], window, hasher)
            )
            keys = {name: batch[name].take(list(rows)) for name in PART_KEYS}
            keys["start"] = keys["start"].to_numpy() + np.array(offsets, np.int32)
            yield pa.record_batch(
                keys | {"data": list(data), "is_copy": list(is_duplicate)}
            )

    representative = "min(struct(id_hash, text_hash, start, route, data))"
    distinct_chunks = stored(
        chunks.groupBy("digest").agg(
            *aliased_exprs(n_copies="count(*)", one=representative)
        )
    )
    segments = stored(
        distinct_chunks.select("one.*")
        .sortWithinPartitions("route")
        .mapInArrow(
            segment_batches,
            "id_hash long, text_hash long, start int, data binary, is_copy boolean",
        )
    )
    duplicate_chunks = chunks.drop("route").join(
        distinct_chunks.filter("n_copies > 1"), "digest", "left_semi"
    )
    duplicates = duplicate_chunks.unionByName(
        _with_size_and_digest(segments.filter("is_copy").drop("is_copy"))
    )
    return derive(duplicates, route="xxhash64(digest)"), segments.filter("NOT is_copy")


def _segment_texts(
    texts: pa.Array, window: RepeatWindow, hasher: SpanHasher
) -> Iterator[tuple[int, int, bytes, bool]]:
    """Split texts into segments of consecutive windows, yielding ``(row, start, data, is_duplicate)``."""
    find_runs = _word_runs if window.in_words else _anchor_runs
    run_batches = [
        (rows, runs["first"], runs["last"] + window.tail, runs["anchor"])
        for rows, runs in find_runs(texts, window.size, window.size, hasher)
    ]
    rows, starts, ends, anchors = map(np.concatenate, zip(*run_batches))
    values = texts.to_pylist()
    indices = np.arange(len(rows))

    def get_segment(first: int, stop: int) -> tuple[int, int, bytes]:
        return (
            rows[first],
            starts[first],
            values[rows[first]][starts[first] : ends[stop - 1]],
        )

    order = np.argsort(anchors, kind="stable")
    prev_match = indices.copy()
    matches = np.flatnonzero(anchors[order[1:]] == anchors[order[:-1]])
    prev_match[order[matches + 1]] = order[matches]
    bounds = run_bounds(rows, rows[prev_match], indices - prev_match)
    # Every segment stores at least a full window of bytes, so short ones are not worth splitting out.
    is_candidate = (prev_match[bounds[:-1]] < bounds[:-1]) & (
        np.diff(bounds) > window.size // 16
    )

    duplicate_ranges, is_remaining = set(), np.ones(len(rows), bool)
    for first, stop in zip(bounds[:-1][is_candidate], bounds[1:][is_candidate]):
        source = prev_match[first], prev_match[stop - 1] + 1
        if get_segment(first, stop)[2] == get_segment(*source)[2]:
            duplicate_ranges |= {(first, stop), source}
            is_remaining[first:stop] = False
    yield from (
        (*get_segment(*run_range), True) for run_range in sorted(duplicate_ranges)
    )
    for first, stop in pairwise(run_bounds(rows, is_remaining)):
        if is_remaining[first]:
            yield *get_segment(first, stop), False


def _find_chunk_spans(
    chunks: DataFrame, window: RepeatWindow, shard_bytes: int, folder: str | None
) -> DataFrame:
    """Return the spans covered by repeated windows for each distinct chunk of a route."""

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spill_folder = folder if folder and os.path.isdir(folder) else None
        for shard in rebatch_by_key(batches, "route", shard_bytes):
            if window.in_words:
                n_copies = shard["n_copies"].to_numpy()
                rows, starts, ends = repeated_passages(
                    *unpack(shard["data"]), n_copies, window.size
                )
            else:
                rows, starts, last_starts = _find_repeated_windows(
                    shard, window.size, spill_folder
                )
                ends = last_starts + window.size
            spans = {"low": starts.astype(np.int32), "high": ends.astype(np.int32)}
            keys = {name: shard[name].take(rows) for name in ("route", "digest")}
            yield from pa.table(keys | spans).to_batches()

    return (
        chunks.groupBy("route", "digest")
        .agg(*aliased_exprs(n_copies="count(*)", data="any_value(data)"))
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(sort_shards, "route long, digest binary, low int, high int")
    )


def _find_repeated_windows(
    shard: pa.Table, window: int, spill_folder: str | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and the first and last start offsets of each run of repeated windows in a shard.

    In suffix order, the occurrences of a window form a contiguous group whose longest common prefix
    (LCP) is at least ``window``. Only suffixes whose window ends within their chunk are counted,
    once per copy of that chunk.
    """
    data, bounds = unpack(shard["data"])
    text = np.insert(data, bounds[1:], SEPARATOR)
    starts = bounds[:-1] + np.arange(len(shard))
    n_copies = np.minimum(shard["n_copies"].to_numpy(), 2).astype(np.uint8)
    lengths = np.column_stack(
        [np.diff(bounds) - window + 1, np.full(len(shard), window)]
    )
    counts = np.repeat(
        np.column_stack([n_copies, np.zeros_like(n_copies)]).ravel(), lengths.ravel()
    )

    is_repeated, n_groups = counts > 1, 0
    suffixes = group_ids = np.empty(0, np.int64)
    for block, lcp in SuffixSorter(text[:-1], window, spill_folder).descending():
        block_group_ids = n_groups + np.cumsum(lcp < window)
        valid_indices = np.flatnonzero(counts.take(block))
        n_groups = block_group_ids[-1]
        suffixes = np.append(suffixes[-1:], block.take(valid_indices))
        group_ids = np.append(group_ids[-1:], block_group_ids.take(valid_indices))
        matches = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        is_repeated[suffixes.take(matches)] = is_repeated[
            suffixes.take(matches + 1)
        ] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    rows = np.searchsorted(starts, edges[::2], side="right") - 1
    return rows, edges[::2] - starts[rows], edges[1::2] - 1 - starts[rows]


def _merge_document_spans(chunks: DataFrame, chunk_spans: DataFrame) -> DataFrame:
    """Return the sorted, merged ``spans`` and ``n_removed`` for each document that contains a repeat."""
    joined = chunks.join(chunk_spans, ["route", "digest"])
    return _merged(
        joined.select(
            *DOCUMENT_KEYS, *aliased_exprs(end="start + high", start="start + low")
        )
    )


def _merged(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY id_hash, text_hash ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans = spans.distinct()
    return (
        derive(
            derive(spans, opens=f"start > {prev_max_end}"),
            run=f"count_if(opens) OVER ({window_spec})",
        )
        .groupBy(*DOCUMENT_KEYS, "run")
        .agg(*aliased_exprs(start="min(start)", end="max(end)"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            *aliased_exprs(
                spans="sort_array(collect_list(struct(start, end)))",
                n_removed="sum(end - start)",
            )
        )
    )


def _parts_outside_spans(values: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield, for each value, the byte slices not covered by its spans."""
    for value, row_spans in zip(values.fill_null(b"").to_pylist(), spans.to_pylist()):
        offsets = [
            0,
            *(offset for span in row_spans or () for offset in span.values()),
            len(value),
        ]
        yield [value[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def _to_local_path(folder: str) -> str | None:
    url = urlparse(folder)
    return url.path if url.scheme in ("", "file") else None

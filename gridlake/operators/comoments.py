"""Per-partition pairwise column moments for the correlation matrix.

A few matrix products replace one aggregate per pair, which for fifty columns would be thousands
of expressions. This module imports nothing from the package, so it can be pickled by value and
shipped to executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# A centred-to-raw sum of squares ratio below this indicates catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate rows of ``array<double>`` into one row of moments per column pair ``a <= b``."""
    acc = None
    with np.errstate(all="ignore"):
        for batch in filter(len, batches):
            flat_values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            moments = _batch_moments(
                np.ascontiguousarray(flat_values.reshape(len(batch), -1).T)
            )
            acc = moments if acc is None else _merge_moments(acc, moments)
    if acc is not None:
        n, mean, squares, products = acc
        a, b = np.nonzero(np.triu(n))
        pair_arrays = [a.astype("int32"), b.astype("int32"), n[a, b].astype("int64")]
        moment_arrays = [
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            pair_arrays + moment_arrays,
            [field.split()[0] for field in SCHEMA.split(",")],
        )


def _batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute moment matrices; ``[a, b]`` describes column ``a`` where ``b`` is also present."""
    present = ~np.isnan(values)
    finite = np.isfinite(values)
    shift = np.array(
        [_approx_median(column[mask]) for column, mask in zip(values, finite)]
    )[:, None]
    shifted = np.where(finite, values - shift, 0.0)
    weights = present.astype(float).T

    n = weights.T @ weights
    sums = shifted @ weights
    raw_squares = (shifted * shifted) @ weights
    shifted_mean = sums / np.maximum(n, 1)
    mean = shift + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted @ shifted.T - sums * shifted_mean.T

    # Recompute unstable pairs around their own median, so a constant column has exactly zero variance.
    for a, b in zip(*np.nonzero(squares < CANCELLATION_THRESHOLD * raw_squares)):
        pair_mask = present[a] & present[b]
        median = _approx_median(values[a, pair_mask])
        centred = values[a, pair_mask] - median
        mean[a, b] = median + centred.mean()
        centred -= centred.mean()
        squares[a, b] = centred @ centred
        products[a, b] = products[b, a] = centred @ (
            shifted[b, pair_mask] - shifted_mean[b, a]
        )

    if (present != finite).any():
        squares[(present != finite) @ weights > 0] = np.nan
    return n, mean, squares, products


def _approx_median(values: np.ndarray) -> float:
    """Return an element of ``values`` close to the median, or 0 if the array is empty."""
    sample = np.sort(values[:: 1 + len(values) // 64])
    return sample[len(sample) // 2] if len(sample) else 0.0


def _merge_moments(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n1, mean1, squares1, products1), (n2, mean2, squares2, products2) = first, second
    weight = n2 / np.maximum(n1 + n2, 1)
    delta = mean2 - mean1
    return (
        n1 + n2,
        np.where(n1 > 0, mean1 + delta * weight, mean2),
        squares1 + squares2 + delta * delta * n1 * weight,
        products1 + products2 + delta * delta.T * n1 * weight,
    )

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm.arrays import SpanHasher, pack, unpack, rebatch_by_key


@settings(max_examples=200)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 80))
def test_rebatch_preserves_rows_without_splitting_keys(keys, batch_rows, n_bytes):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        group["key"].to_pylist() for group in rebatch_by_key(batches, "key", n_bytes)
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(first[-1] != second[0] for first, second in zip(groups, groups[1:]))
    assert all(8 * group.index(group[-1]) < n_bytes for group in groups)


def test_pack_unpack_round_trips_sliced_column():
    column = pack(np.arange(6), np.array([0, 1, 1, 4, 6]))
    values, offsets = unpack(column[1:3], np.int64)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_span_hash_is_position_independent():
    data = np.frombuffer(b"abcXabcabd", np.uint8)
    first, second, other = SpanHasher().spans(
        data, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert first == second != other

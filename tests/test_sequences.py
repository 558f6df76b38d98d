from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import collect_list

from gridlake.operators.sequences import Sequences
from tests.support import largest_partition_share

SCHEMA = "k string, at bigint, x bigint"


@pytest.fixture(params=["plain", "sliced"])
def rows(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")
    rng = Random(3)
    rows_per_key = {"hot": 90, None: 30, "few": 4, "one": 1}
    # Neighbouring 64-bit positions that round to the same double must stay in order.
    positions = [*range(-60, 60), *range(2**60, 2**60 + 10)]
    return [
        (key, pos, rng.choice([None, *range(9)]))
        for key, n_rows in rows_per_key.items()
        for pos in rng.sample(positions, n_rows)
    ]


def get_sorted_sequence(rows, key):
    return sorted((pos, x) for k, pos, x in rows if k == key)


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, rows, include_current):
    df = spark.createDataFrame(rows, SCHEMA)
    aggregates = {"total": ("sum", "x"), "least": ("min", "x")}
    actual = Sequences.of(df, ["k"], "at").running(
        df, aggregates, include_current=include_current
    )
    assert actual.columns == ["k", "at", "x", "total", "least"]
    actual = actual.collect()
    assert len(actual) == len(rows)
    for row in actual:
        end = row.at + include_current
        values = [
            x
            for pos, x in get_sorted_sequence(rows, row.k)
            if pos < end and x is not None
        ]
        assert (row.total, row.least) == (
            (sum(values), min(values)) if values else (None, None)
        )


@pytest.mark.parametrize("reach", [1, 5])
def test_sliding_window_includes_preceding_and_following_rows(spark, rows, reach):
    df = spark.createDataFrame(rows, SCHEMA)
    # Deriving boundaries from a subset yields slices both longer and shorter than the window radius.
    sequences = Sequences.of(df.filter("at < 0"), ["k"], "at")

    def build_window_columns(window):
        return {"around": collect_list("at").over(window.rowsBetween(-reach, reach))}

    actual = sequences.nearby(df, reach, build_window_columns).collect()
    assert len(actual) == len(rows)
    for row in actual:
        positions = [pos for pos, _ in get_sorted_sequence(rows, row.k)]
        index = positions.index(row.at)
        assert row.around == positions[max(0, index - reach) : index + reach + 1]


def test_as_of_join_returns_latest_prior_snapshot(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    snapshots = rows[::25]
    sequences = Sequences.of(df, ["k"], "at")
    joined = sequences.latest_before(
        df, spark.createDataFrame(snapshots, SCHEMA), "last"
    )
    actual = joined.collect()
    assert len(actual) == len(rows)
    for row in actual:
        prior_snapshots = [
            (pos, x) for pos, x in get_sorted_sequence(snapshots, row.k) if pos < row.at
        ]
        assert row.last == (prior_snapshots[-1] if prior_snapshots else None)


def test_skewed_key_is_split_across_partitions(spark, many_partitions):
    df = spark.range(200_000).selectExpr("'only' AS k", "id AS at")
    sequences = Sequences.of(df, ["k"], "at")
    running_counts = sequences.running(df, {"n": ("sum", "1")}, include_current=True)
    assert running_counts.filter("n = at + 1").count() == 200_000
    assert largest_partition_share(running_counts) < 0.4

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from gridlake.operators.joins import (
    Lookup,
    count_rows_by_join_key,
    left_join,
    left_join_all,
    prepare_skew_join,
    with_group_aggregates,
)
from gridlake.operators.skew import (
    REPEATED_ROWS_PER_TASK,
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    repeat_rows,
)
from gridlake.session import temporary_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    largest_partition_share,
    physical_plan,
    sorted_rows,
)

KEYED_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "a", "b", "", None]), st.text("xy"))
)


def test_left_join_is_null_safe_by_default(spark):
    left = spark.createDataFrame([(None,), ("a",)], "k string")
    right = spark.createDataFrame([(None, 1)], "k string, v int")
    assert sorted_rows(left_join(left, right, ["k"])) == [("a", None), (None, 1)]
    assert sorted_rows(left_join(left, right, ["k"], nulls_match=False)) == [
        ("a", None),
        (None, None),
    ]


def test_suffixes_apply_only_to_overlapping_columns(spark):
    left, right = (spark.createDataFrame([], f"c int, {key} int") for key in "ab")
    assert left_join(left, right, {"a": "b"}).columns == ["c_x", "a", "c_y", "b"]
    assert left_join(left, left, ["a"], ("", "_2")).columns == ["c", "a", "c_2"]


def test_suffixed_column_name_collision_raises(spark):
    left = spark.createDataFrame([], "k int, c int, c_2 int")
    with pytest.raises(ValueError, match="c_2"):
        left_join(left, left.drop("c_2"), ["k"], ("", "_2"))


@given(facts=KEYED_ROWS, first=KEYED_ROWS, second=KEYED_ROWS)
def test_salted_and_reordered_joins_match_pandas(
    spark, as_if_large, facts, first, second
):
    hot_rows = [("a", "hot"), (None, "hot")] * 8
    inputs = [
        facts + hot_rows + [("c", "cold")],
        first + hot_rows + [("c", "hot")] * 8,
        second,
    ]
    pandas_dfs = [
        pd.DataFrame(rows, columns=["k", "v"], dtype=object) for rows in inputs
    ]
    expected = pandas_dfs[0].merge(pandas_dfs[1], "left", "k", suffixes=("", "_1"))
    expected = expected.merge(pandas_dfs[2], "left", "v", suffixes=("_0", "_2"))

    spark_dfs = [spark.createDataFrame(rows, "k string, v string") for rows in inputs]
    lookups = [
        Lookup(spark_dfs[1], ["k"], ("", "_1")),
        Lookup(spark_dfs[2], ["v"], ("_0", "_2")),
    ]
    joined = left_join_all(spark_dfs[0], lookups)
    assert joined.columns == list(expected.columns)
    expected_rows = (
        expected.astype(object).where(expected.notna(), None).itertuples(False, None)
    )
    assert Counter(sorted_rows(joined)) == Counter(expected_rows)


def test_hot_fact_key_is_spread_across_partitions(spark, as_if_large, many_partitions):
    facts = spark.range(0, 8000, 1, 8).selectExpr("if(id % 10 = 0, id, 7) AS k")
    int_lookup = spark.range(100).selectExpr("int(id) AS k", "1 AS found")
    for joined in (
        left_join(facts, int_lookup, ["k"]),
        prepare_skew_join(facts, "k")(int_lookup),
    ):
        assert joined.where("found = 1").count() == 7210
        assert largest_partition_share(joined) < 0.55


@pytest.mark.parametrize(("nulls_match", "null_rows"), [(True, 800), (False, 1)])
def test_hot_lookup_key_is_spread_across_partitions(
    spark, as_if_large, many_partitions, nulls_match, null_rows
):
    facts = spark.createDataFrame([(7,), (8,), (None,)], "k bigint")
    lookup = spark.range(0, 8000, 1, 6).selectExpr(
        "if(id % 10 = 0, NULL, 7L) AS k", "1 AS found"
    )
    joined = left_join(facts, lookup, ["k"], nulls_match=nulls_match)
    assert sorted_rows(joined.groupBy("k").count()) == [
        (7, 7200),
        (8, 1),
        (None, null_rows),
    ]
    assert largest_partition_share(joined) < 0.55


def test_aqe_splits_skewed_partition_when_joining_group_aggregates(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 80_000, 1, 8).selectExpr("id", "if(id % 10 = 0, id, 7) AS k")
    with_group_size = with_group_aggregates(df, ["k"], size="count(*)")
    assert with_group_size.where("size = 72000").count() == 72_000
    assert largest_partition_share(with_group_size) < 0.25


def test_hot_keys_are_detected_per_column_set(spark):
    df = spark.range(120_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    hot_keys, hot_ids = find_hot_keys(df, ["k"], ["id"])
    assert not hot_ids
    assert hot_keys.n_rows == pytest.approx(40_000, rel=0.3)
    assert sorted_rows(df.where(hot_keys.test(["k"])).select("k").distinct()) == [(0,)]


def test_repeat_rows_handles_counts_above_per_task_limit(spark):
    large_count = 2 * REPEATED_ROWS_PER_TASK + 1
    df = spark.createDataFrame([(0,), (1,), (large_count,)], "n bigint")
    counts = repeat_rows(df, "n").groupBy("n").agg(count("*"))
    assert sorted_rows(counts) == [(1, 1), (large_count, large_count)]


def test_join_key_counts_include_both_sides(spark):
    left = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    right = spark.createDataFrame([(None,), (None,), ("b",)], "other string")
    counts = count_rows_by_join_key(left, right, {"k": "other"})
    assert sorted_rows(counts) == [("a", 2, 0), ("b", 0, 1), (None, 1, 2)]


def test_hot_key_in_single_input_partition_is_redistributed(
    spark, as_if_large, many_partitions
):
    facts = spark.range(0, 2000, 1, 1).selectExpr("id", "'hot' AS k")
    lookup = spark.range(2).selectExpr("if(id = 0, 'hot', 'cold') AS k", "id AS v")
    assert largest_partition_share(left_join(facts, lookup, ["k"])) < 0.5


@pytest.mark.parametrize(
    ("n_groups", "nulls_match", "n_shuffles"),
    [(30, True, 1), (30, False, 1), (2, True, 3)],
)
def test_facts_in_small_groups_are_shuffled_once(
    spark, n_groups, nulls_match, n_shuffles
):
    keys = [
        f"nullif(id % {n_groups}, 1) AS g",
        "nullif(id % 7, 0) AS a",
        "nullif(id % 4, 0) AS b",
    ]
    facts = spark.range(300).selectExpr(*keys, "id AS payload")
    small_lookup = spark.range(20).union(spark.range(40)).selectExpr(*keys, "id")
    profiles = spark.range(70).selectExpr(
        "int(nullif(least(id, 3), 0)) AS a", "id AS z"
    )
    lookups = [
        Lookup(small_lookup.selectExpr("g", "a", "id AS x"), ["g", "a"]),
        Lookup(small_lookup.selectExpr("g AS h", "b", "id AS y"), {"g": "h", "b": "b"}),
        Lookup(profiles, ["a"]),
    ]
    expected = left_join_all(facts, lookups, nulls_match=nulls_match).toArrow()
    with temporary_settings(spark, LARGE_DATA_SETTINGS | {HOT_KEY_ROWS_SETTING: "40"}):
        joined = left_join_all(facts, lookups, nulls_match=nulls_match, group="g")
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", physical_plan(joined))
        assert sum("payload" in columns for columns in shuffle_inputs) == n_shuffles
        assert joined.columns == expected.column_names and sorted_rows(
            joined
        ) == sorted_rows(expected)

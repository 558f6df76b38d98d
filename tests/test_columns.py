from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from gridlake.operators import columns
from gridlake.operators.ordering import (
    head_rows,
    sort_by_metric,
    with_global_row_number,
)
from gridlake.operators.summaries import class_counts, class_shares, summarize
from gridlake.operators.versions import latest_per_key
from tests.support import sorted_rows


def test_standardize_columns_does_not_collapse_spaces_or_split_camel_case(spark):
    df = spark.createDataFrame(
        [(" Ab ", 1, 2)], [" Driver Name ", "Lap  Time", "bestLap.ms"]
    )
    standardized_df = columns.standardize_columns(df)
    assert standardized_df.columns == ["driver_name", "lap__time", "bestlap.ms"]
    assert sorted_rows(standardized_df) == [(" Ab ", 1, 2)]


def test_standardize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="lap_time"):
        columns.standardize_columns(
            spark.createDataFrame([(1, 2)], ["Lap Time", "lap_time"])
        )


def test_fill_missing_replaces_null_and_nan_but_not_empty_strings(spark):
    rows = [(None, None, math.nan), ("", None, 1.5)]
    df = spark.createDataFrame(rows, "`a.b` string, kept string, x double")
    filled_df = columns.fill_missing(df, {"a.b": "-", "x": 0})
    assert sorted_rows(filled_df) == [("", None, 1.5), ("-", None, 0.0)]


@pytest.mark.parametrize(("column", "value"), [("x", "text"), ("n", 0.5), ("s", 1)])
def test_fill_missing_rejects_type_mismatch(spark, column, value):
    df = spark.createDataFrame([], "x double, n int, s string")
    with pytest.raises(TypeError):
        columns.fill_missing(df, {column: value})


def test_threshold_flag_is_zero_for_missing_values(spark):
    df = spark.createDataFrame(
        enumerate([3.0, 4.0, None, math.nan]), "id int, x double"
    )
    flagged_df = columns.with_threshold_flag(df, "x", 3, "flag")
    assert [flag for _, _, flag in sorted_rows(flagged_df)] == [1, 0, 0, 0]


def test_delta_propagates_nulls_and_drop_missing_rows_removes_nan(spark):
    df = spark.createDataFrame(
        [(5, 2.0), (None, 1.0), (1, math.nan)], "a int, b double"
    )
    filtered_df = columns.drop_missing_rows(
        columns.with_column_delta(df, "a", "b", "d"), ["b"]
    )
    assert sorted_rows(filtered_df) == [(5, 2.0, 3.0), (None, 1.0, None)]


def test_unknown_columns_are_ignored_by_drop_and_rejected_by_select(spark):
    df = spark.createDataFrame([], "a int, `b.c` int")
    assert columns.drop_columns(df, ["a", "absent"]).columns == ["b.c"]
    with pytest.raises(AnalysisException):
        columns.select_columns(df, ["absent"])


def test_selects_columns_by_type(spark):
    schema = "i int, l bigint, d double, m decimal(5, 1), b boolean, s string, t date"
    df = spark.createDataFrame(
        [(None, 1, math.nan, Decimal("2.5"), True, "x", None)], schema
    )
    assert columns.numeric_columns(df) == ["i", "l", "d", "m"]
    assert columns.text_columns(df) == ["s"]
    assert sorted_rows(columns.build_feature_matrix(df, "l")) == [(0.0, 0.0, 2.5, 1)]
    assert columns.build_feature_matrix(df, "l", exclude=["d"]).columns == [
        "i",
        "m",
        "l",
    ]


def test_conform_to_schema_sets_invalid_values_to_null(spark):
    rows = [
        (1, "7", 3.0, "2024-03-02", 0),
        (2, " 7", 12.5, "2024-02-30", 0),
        (3, "7B", 1e30, "2024", 0),
    ]
    df = spark.createDataFrame(
        rows, "id int, text string, real double, day string, spare int"
    )
    target_df = spark.createDataFrame(
        [], "id long, text long, real long, day date, lacking double"
    )
    assert sorted_rows(columns.conform_to_schema(df, target_df.schema)) == [
        (1, 7, 3, date(2024, 3, 2), None),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


@pytest.mark.parametrize(("descending", "order"), [(False, "cdabe"), (True, "acdbe")])
def test_missing_values_sort_last_in_both_directions(spark, descending, order):
    rows = zip("abcde", [2.0, None, 1.0, 1.0, math.nan])
    df = spark.createDataFrame(rows, "name string, x double").repartition(3)
    sorted_df = sort_by_metric(df, "x", ["name"], descending=descending)
    assert "".join(row.name for row in sorted_df.collect()) == order


def test_head_rows_respects_sort_order(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "x int").repartition(3)
    assert [row.x for row in head_rows(df, 2, ["x"]).collect()] == [1, 2]


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark, many_partitions):
    df = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 0, id % 7) AS x")
    numbered_df = with_global_row_number(sort_by_metric(df, "x", ["id"]))
    assert numbered_df.rdd.getNumPartitions() > 1
    ordered_rows = sorted(sorted_rows(numbered_df), key=lambda row: (row[1], row[0]))
    assert [row_number for _, _, row_number in ordered_rows] == list(range(1, 1001))


def test_summaries_skip_missing_keys_and_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", math.nan), (None, 5.0)], "k string, x double"
    )
    assert sorted_rows(summarize(df, ["k"], n="count(x)", mean="avg(x)")) == [
        ("a", 1, 1.0)
    ]


def test_class_balance_ignores_unlabelled_rows(spark):
    df = spark.createDataFrame([(1,), (0,), (1,), (1,), (None,)], "y int")
    assert [tuple(row) for row in class_counts(df, "y").collect()] == [(1, 3), (0, 1)]
    assert sorted_rows(class_shares(df, "y")) == [(0, 1, 25.0), (1, 3, 75.0)]


def test_latest_per_key_keeps_latest_version_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 1, "x")]
    df = spark.createDataFrame(rows, "k string, version int, value string")
    assert sorted_rows(latest_per_key(df, ["k"], ["version"])) == [
        ("a", 2, None),
        (None, 1, "x"),
    ]

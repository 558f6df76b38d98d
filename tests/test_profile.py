from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
from hypothesis import example, given
from hypothesis import strategies as st

from gridlake.operators import profile
from gridlake.operators.cleaning import apply_cleaning, build_cleaning_plan
from gridlake.operators.distributions import describe, histograms
from tests.support import sorted_rows

VALUES = st.one_of(
    st.none(), st.just(math.nan), st.integers(-40, 40).map(lambda n: n / 4)
)


def test_duplicate_rows_treats_null_and_nan_as_equal(spark):
    rows = [(1, None), (1, math.nan), (1, None), (2, 0.0), (2, -0.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a int, b double")
    assert sorted_rows(profile.duplicate_rows(df)) == [(6, 3, 2)]
    assert sorted_rows(profile.duplicate_rows(df.limit(0))) == [(0, 0, 0)]


def test_missing_report_counts_nan_and_excludes_complete_columns(spark):
    rows = [(1.0, None, ""), (math.nan, None, "")]
    df = spark.createDataFrame(rows, "x double, y int, s string")
    assert sorted_rows(profile.missing_report(df)) == [
        ("x", 1, 50.0, 2),
        ("y", 2, 100.0, 1),
    ]
    assert sorted_rows(profile.missing_report(df.limit(0))) == []
    assert sorted_rows(profile.count_missing_cells(df)) == [(2, 3, 3)]


def test_column_profile_is_exact_for_every_type(spark):
    timestamp = datetime(2024, 3, 2, 12, 0, 0, 1)
    rows = [
        ("é", 2**60, 0.0, timestamp, True),
        ("", 2**60 + 1, -0.0, timestamp.replace(microsecond=2), False),
        (None, 0, math.nan, None, None),
    ]
    schema = "`s.x` string, n long, x double, t timestamp_ntz, b boolean"
    df = spark.createDataFrame(rows, schema)
    assert sorted_rows(profile.column_profile(df)) == [
        ("b", 5, "boolean", 3, 2, 2, None),
        ("n", 2, "bigint", 3, 3, 3, None),
        ("s.x", 1, "string", 3, 2, 2, 1),
        ("t", 4, "timestamp_ntz", 3, 2, 2, None),
        ("x", 3, "double", 3, 2, 1, None),
    ]
    empty_input_report = profile.column_profile(df.limit(0), ["s.x"])
    assert sorted_rows(empty_input_report) == [("s.x", 1, "string", 0, 0, 0, 0)]


def test_cardinality_breaks_ties_by_code_point(spark):
    rows = [(value, None) for value in ("b", "b", "B", "B", None, None, None, "a")]
    df = spark.createDataFrame(rows, "s string, blank string")
    assert sorted_rows(profile.categorical_cardinality(df)) == [
        ("blank", 0, 0.0, None, 0, 2),
        ("s", 3, 3 / 8, "B", 2, 1),
    ]
    empty_input_report = profile.categorical_cardinality(df.limit(0))
    assert sorted_rows(empty_input_report)[0] == ("blank", 0, None, None, 0, 1)


def test_key_multiplicity_excludes_keys_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (1, None)], "a int, b string"
    )
    assert sorted_rows(profile.key_multiplicity(df, ["a", "b"])) == [(1, 1), (2, 1)]


@given(rows=st.lists(st.tuples(VALUES, VALUES), min_size=30, max_size=120))
@example(rows=[(1.0, None), (2.0, None), (3.0, None), (10.0, None)])
@example(rows=[(1e12 + step, 7.0 if step == 0 else None) for step in range(50)])
@example(rows=[])
def test_describe_matches_pandas(spark, as_if_large, rows):
    expected = pd.DataFrame(rows, columns=["x", "y"], dtype=float).describe()
    actual = sorted_rows(describe(spark.createDataFrame(rows, "x double, y double")))
    assert [name for name, *_ in actual] == ["x", "y"]
    for name, *stats in actual:
        np.testing.assert_allclose(np.array(stats, float), expected[name], 1e-12, 1e-12)


def test_histograms_include_max_in_last_bin_and_handle_constant_column(spark):
    df = spark.createDataFrame([(0, 5), (4, 5), (5, 5), (10, None)], "x int, flat int")
    assert sorted_rows(histograms(df, 2)) == [
        ("flat", 0, 3, 1.0, 5.0, 5.0),
        ("x", 0, 2, 0.5, 0.0, 4.0),
        ("x", 1, 2, 0.5, 5.0, 10.0),
    ]


def test_cleaning_thresholds_are_exact(spark):
    df = spark.range(10).selectExpr(
        "if(id < 3, NULL, id) AS three_gaps",
        "if(id < 4, NULL, id) AS four_gaps",
        "string(least(id, 7)) AS eight_values",
        "if(id = 9, NULL, string(least(id, 6))) AS seven_values",
    )
    plan = build_cleaning_plan(df)
    assert sorted_rows(plan) == [
        ("eight_values", "drop_identifier", 0, None),
        ("four_gaps", "drop_missing", 4, None),
        ("seven_values", "keep", 1, None),
        ("three_gaps", "fill_median", 3, 6.0),
    ]
    cleaned = apply_cleaning(df, plan)
    assert cleaned.dtypes == [("three_gaps", "double"), ("seven_values", "string")]
    assert cleaned.where("three_gaps = 6").count() == 4

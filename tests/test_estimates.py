"""Check that every estimate is within its stated error bound of the exact pandas result."""

from __future__ import annotations

import pandas as pd
import pytest

from gridlake.operators import sketches
from gridlake.plans import estimates
from gridlake.plans.master import load_master, with_places_gained
from gridlake.sources.catalog import DATASETS
from tests.support import sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_cardinality(spark, data_dir):
    tables = {name: pd.read_parquet(f"{data_dir}/{name}.parquet") for name in DATASETS}
    assert sorted_rows(estimates.approx_cardinality(spark, data_dir)) == [
        (name, column, pdf[column].count(), approx_estimate(pdf[column].nunique()))
        for name, pdf in sorted(tables.items())
        for column in sorted(pdf)
    ]


def test_quantiles(spark, data_dir):
    master = with_places_gained(load_master(spark, data_dir)).toArrow().to_pandas()
    actual = sorted_rows(estimates.approx_quantiles(spark, data_dir))
    assert len(actual) == 49 * 5
    for column, percentile, n_values, estimate in actual:
        values = master[column].dropna()
        quantile = percentile / 100
        assert n_values == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (quantile + 0.001) * n_values + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * n_values - 1


def test_circuit_drivers(spark, data_dir):
    results = pd.read_parquet(f"{data_dir}/race_results.parquet")
    results = results.dropna(subset=["circuit", "driver_name", "race_date"])
    results["season"] = [race_date.year for race_date in results.race_date]
    assert sorted_rows(estimates.approx_circuit_drivers(spark, data_dir)) == [
        (
            circuit,
            season,
            len(season_rows),
            approx_estimate(season_rows.driver_name.nunique()),
            approx_estimate(
                circuit_rows[circuit_rows.season <= season].driver_name.nunique()
            ),
        )
        for circuit, circuit_rows in results.groupby("circuit")
        for season, season_rows in circuit_rows.groupby("season")
    ]


def test_hot_keys(spark, data_dir):
    results = pd.read_parquet(f"{data_dir}/race_results.parquet")
    exact = results[["circuit", "team", "driver_name"]].melt().value_counts()
    actual = {
        (c, value): n
        for c, value, n in sorted_rows(estimates.approx_hot_keys(spark, data_dir))
    }
    assert set(exact[exact >= 0.005 * len(results)].index) <= set(actual)
    for key, n_rows in actual.items():
        assert exact[key] >= 0.004 * len(results)
        assert n_rows == pytest.approx(exact[key], abs=0.001 * len(results))


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    n = 600_000
    name_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 260 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(0, n, 1, 6).selectExpr("id", f"{name_expr} AS name")
    assert sorted_rows(sketches.approx_cardinality(df.select("id"))) == [
        ("id", n, approx_estimate(n))
    ]
    assert sorted_rows(sketches.approx_quantiles(df, [1, 50, 99])) == [
        ("id", p, n, pytest.approx(n * p / 100, abs=0.001 * n)) for p in (1, 50, 99)
    ]
    assert sorted_rows(sketches.frequent_values(df, ["name"], 0.005)) == [
        ("name", "hot", pytest.approx(n / 200, abs=0.001 * n))
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_and_all_null_columns(spark, rows):
    df = spark.createDataFrame(rows, "s string, x double")
    assert sorted_rows(sketches.approx_cardinality(df)) == [("s", 0, 0), ("x", 0, 0)]
    assert sorted_rows(sketches.approx_quantiles(df, [50])) == [("x", 50, 0, None)]
    assert sorted_rows(sketches.frequent_values(df, ["s"], 0.005)) == []

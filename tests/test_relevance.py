from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridlake.operators.comoments import pair_moments
from gridlake.operators.correlation import (
    correlation_matrix,
    rank_correlation,
    find_redundant_groups,
)
from gridlake.operators.information import (
    categorical_mutual_information,
    mutual_information,
)
from gridlake.plans import relevance
from gridlake.plans.standings import pre_race_master, standings_before_each_race
from tests.support import physical_plan, sorted_rows


@pytest.fixture(scope="module")
def awkward_numbers():
    rng = np.random.default_rng(1)
    signal = rng.normal(size=400)
    is_even_row = np.arange(400) % 2 == 0
    return pd.DataFrame(
        {
            "signal": signal,
            "large_id": 1e12 + np.round(50 * signal + rng.normal(size=400)),
            "gappy": np.where(
                is_even_row, rng.integers(0, 5, 400) + signal.round(), np.nan
            ),
            "flat_where_gappy": np.where(is_even_row, 0.1, rng.normal(size=400) + 9),
            "flat": 0.3,
            "blank": np.nan,
            "single": [1.0] + [np.nan] * 399,
        }
    )


def test_correlation_matrix_matches_pandas(spark, awkward_numbers):
    matrix = correlation_matrix(
        spark.createDataFrame(awkward_numbers).repartition(5)
    ).toPandas()
    columns = list(awkward_numbers.columns)
    actual = matrix.pivot(index="column_a", columns="column_b")
    expected = (awkward_numbers - awkward_numbers.iloc[0]).corr()
    non_null = awkward_numbers.notna().astype(int)
    np.testing.assert_allclose(
        actual["corr"].loc[columns, columns], expected, atol=1e-6
    )
    np.testing.assert_array_equal(
        actual["n_rows"].loc[columns, columns], non_null.T @ non_null
    )


def test_moments_do_not_depend_on_batch_boundaries(awkward_numbers):
    values = awkward_numbers.drop(columns="large_id").to_numpy()
    table = pa.table({"row": values.tolist()})
    (single_batch,), (multi_batch,) = (
        list(pair_moments(iter(table.to_batches(size)))) for size in (400, 7)
    )
    np.testing.assert_allclose(
        single_batch.to_pandas(), multi_batch.to_pandas(), atol=1e-9
    )
    assert (single_batch.to_pandas().squares_a == 0).equals(
        multi_batch.to_pandas().squares_a == 0
    )


def test_infinite_value_nulls_only_correlations_that_include_it(spark):
    rows = [(1.0, 2.0, 1.0), (2.0, 4.0, 3.0), (math.inf, None, 2.0)]
    matrix = correlation_matrix(
        spark.createDataFrame(rows, "x double, y double, z double")
    )
    scores = {a + b: corr for a, b, _, corr in sorted_rows(matrix)}
    assert scores["xy"] == pytest.approx(1)
    assert scores["xz"] is None


def test_rank_correlation_matches_pandas(spark, as_if_large, awkward_numbers):
    actual = rank_correlation(
        spark.createDataFrame(awkward_numbers), "gappy"
    ).toPandas()
    expected = awkward_numbers.corr("spearman")["gappy"]
    np.testing.assert_allclose(
        actual.spearman, expected[actual.column_name], atol=1e-12
    )


def test_redundant_groups_are_transitive(spark):
    correlations = {"de": 0.9, "cd": -0.95, "bc": 1.0, "ab": 0.89}
    rows = [
        (a, b, correlations.get(min(a, b) + max(a, b)))
        for a in "abcde"
        for b in "abcde"
    ]
    matrix = spark.createDataFrame(
        rows, "column_a string, column_b string, corr double"
    )
    assert sorted_rows(find_redundant_groups(matrix, 0.9)) == [
        ("a", "a", 1, 0),
        ("b", "b", 4, 1),
        ("c", "b", 4, 2),
        ("d", "b", 4, 2),
        ("e", "b", 4, 1),
    ]


def brute_force_mutual_information(values, labels, draws):
    """Compute the published k-NN estimator from all pairwise distances, averaged over jitter draws."""
    class_sizes = (labels[:, None] == labels).sum(axis=1)
    values, labels, class_sizes = (
        array[class_sizes > 1] for array in (values, labels, class_sizes)
    )
    n, k = len(values), np.minimum(3, class_sizes - 1)
    digamma = np.concatenate([[np.nan, 0.0], np.cumsum(1 / np.arange(1, n))])
    differences = values[:, None] - values
    same_class = labels[:, None] == labels
    rng, scores = np.random.default_rng(0), []
    for _ in range(draws):
        jitter = rng.normal(scale=1e-6, size=n)
        distances = np.abs(differences + (jitter[:, None] - jitter))
        radii = np.sort(np.where(same_class, distances, np.inf))[np.arange(n), k]
        n_within_radius = (distances < radii[:, None]).sum(axis=1)
        scores.append(
            digamma[n]
            + np.mean(digamma[k] - digamma[class_sizes] - digamma[n_within_radius])
        )
    return max(0.0, np.mean(scores))


@pytest.mark.parametrize("sliced", [False, True])
def test_mutual_information_matches_jitter_averaged_brute_force(spark, request, sliced):
    if sliced:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(2)
    labels = np.array([0] * 200 + [1] * 45 + [2] * 3 + [3] * 2 + [4])
    noisy = labels + rng.normal(size=len(labels))
    pdf = pd.DataFrame(
        {
            "distinct": noisy,
            "few_ties": np.round(noisy * 20),
            "decimals": np.round(noisy, 1),
            "many_ties": np.round(noisy),
            "mostly_zero": np.where(noisy > 1.5, np.round(noisy * 4), 0),
            "separator": labels * 10.0,
            "flat": 1.0,
            "label": labels,
        }
    )
    ranking = (
        mutual_information(spark.createDataFrame(pdf), "label")
        .orderBy("place")
        .collect()
    )
    assert [rank for _, _, rank in ranking] == list(range(1, 8))
    assert [mi for _, mi, _ in ranking] == sorted(
        (mi for _, mi, _ in ranking), reverse=True
    )
    for name, mi, _ in ranking:
        expected = brute_force_mutual_information(
            pdf[name].to_numpy(), labels, draws=400
        )
        assert mi == pytest.approx(
            expected, abs=1e-6 if name == "distinct" else 0.004
        ), name


def test_mutual_information_is_zero_without_usable_rows(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, None)], "x double, label int")
    assert sorted_rows(mutual_information(df, "label")) == [("x", 0.0, 1)]


def test_master_feature_scores_match_brute_force(spark, odd_dir):
    features = relevance.feature_matrix(spark, odd_dir).toPandas()
    labels = features.pop("is_podium").to_numpy()
    scores = {
        name: mi
        for name, mi, _ in sorted_rows(relevance.mutual_information(spark, odd_dir))
    }
    expected = {
        n: brute_force_mutual_information(features[n].to_numpy(), labels, 20)
        for n in features
    }
    assert scores == pytest.approx(expected, abs=0.012)


def test_pre_race_ranking_excludes_outcome_columns(spark, small_dir):
    master = pre_race_master(spark, small_dir).toArrow().to_pandas()
    ranking = relevance.pre_race_mutual_information(spark, small_dir)
    scores = {name: mi for name, mi, _ in sorted_rows(ranking)}
    assert not {
        "position",
        "points",
        "race_id",
        "race_wins",
        "podium_rate_percent",
    } & set(scores)
    for name in ("qualifying_position", "podiums"):
        values = master[name].fillna(0).to_numpy()
        labels = master.is_podium.to_numpy()
        assert scores[name] == pytest.approx(
            brute_force_mutual_information(values, labels, 20), abs=0.01
        )


def test_categorical_mutual_information_ranges_from_zero_to_label_entropy(spark):
    df = spark.range(40).selectExpr(
        "int(id < 10) AS label",
        "string(id) AS identifier",
        "'x' AS flat",
        "if(id < 10, NULL, 'x') AS telling_gap",
        "string(id % 2) AS unrelated",
    )
    entropy = -(0.25 * math.log(0.25) + 0.75 * math.log(0.75))
    assert sorted_rows(categorical_mutual_information(df, "label")) == [
        ("flat", 1, 0.0),
        ("identifier", 40, pytest.approx(entropy)),
        ("telling_gap", 2, pytest.approx(entropy)),
        ("unrelated", 2, pytest.approx(0)),
    ]


def test_rank_correlation_preserves_bigint_precision(spark):
    df = spark.range(50).selectExpr(
        "id", f"id + {2**62} AS shifted", f"-id - {2**62} AS target"
    )
    scores = rank_correlation(df, "target").select("column_name", "spearman")
    assert sorted_rows(scores) == [("id", -1.0), ("shifted", -1.0), ("target", 1.0)]


def test_rank_correlation_avoids_sort_merge_join(spark, as_if_large):
    df = spark.range(60).selectExpr("id % 7 AS x", "id DIV 4 AS y")
    scores = rank_correlation(df, "y")
    assert "SortMergeJoin" not in physical_plan(scores)
    expected = df.toPandas().rank().corr().y.tolist()
    assert [spearman for *_, spearman in sorted_rows(scores)] == pytest.approx(expected)


def test_duplicate_standings_add_no_shuffles_or_rows(spark):
    results = spark.range(3).selectExpr(
        "id AS race_id", "1L AS championship_id", "'a' AS team"
    )
    duplicate_standings = spark.range(6).selectExpr(
        "id % 3 AS race_round", "'a' AS team", "id % 3 + 7 AS won"
    )
    pre_race_standings = standings_before_each_race(
        results, duplicate_standings, "team"
    )
    assert not re.search(r"Keys .*won#", physical_plan(pre_race_standings))
    assert sorted_rows(pre_race_standings) == [(1, "a", 7), (2, "a", 8)]

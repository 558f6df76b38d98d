"""Tests that compare the graph and rating operators with brute-force implementations."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pandas as pd
import pytest

from gridlake.operators.duels import fit_bradley_terry
from gridlake.operators.graphs import (
    connected_components,
    member_pairs,
    count_distinct_partners,
)
from gridlake.plans.racing import load_current_results
from gridlake.plans.ratings import STRENGTH_ITERATIONS, driver_team_effects
from gridlake.session import temporary_settings
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def groups():
    rng = Random(5)
    small_groups = [rng.sample(range(30, 70), rng.randint(2, 5)) for _ in range(25)]
    return [range(40), [90], *small_groups]


@pytest.fixture
def memberships(spark, groups):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    return spark.createDataFrame(rows, "group int, member int")


def test_member_pairs_emits_each_pair_once_across_tiles(groups, memberships):
    pairs = member_pairs(memberships, ["group"], "member", tile_side=4)
    assert sorted_rows(pairs.selectExpr("group", "a.member AS a", "b.member AS b")) == [
        (group_id, *pair)
        for group_id, group in enumerate(groups)
        for pair in combinations(sorted(group), 2)
    ]


def test_partners_are_counted_once_across_groups(groups, memberships):
    peers = defaultdict(set)
    for group in groups:
        for member in group:
            peers[member].update(group)
    assert sorted_rows(count_distinct_partners(memberships)) == sorted(
        (m, len(peers[m]) - 1) for m in peers
    )


def test_partner_count_avoids_pair_explosion_for_large_repeated_group(spark):
    repeated_groups = spark.range(100_000).selectExpr(
        "id DIV 5000 AS group", "id % 5000 AS member"
    )
    small_group = spark.sql("SELECT -1L AS group, explode(array(0L, 5000L)) AS member")
    counts = (
        count_distinct_partners(repeated_groups.union(small_group))
        .groupBy("n_partners")
        .count()
    )
    assert sorted_rows(counts) == [(1, 1), (4999, 4999), (5000, 1)]


def test_connected_components_merges_long_chains_across_batches(spark):
    nodes = [f"n{node_id}" for node_id in Random(1).sample(range(10_000), 300)]
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        ("loop", "loop")
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        df = spark.createDataFrame(edges, "a string, b string")
        labelled_nodes = sorted_rows(connected_components(df, links_per_task=3))
    nodes_by_component = defaultdict(list)
    for node, component in labelled_nodes:
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, chains))


def test_bradley_terry_strengths_match_brute_force(spark):
    rng = Random(9)
    # Cover a small league, a league with too many players for one matrix, a large contest and a tie.
    contests = [(1, rng.sample(range(6), 5)) for _ in range(5)]
    contests += [(2, rng.sample(range(3, 30), 6)) for _ in range(4)] + [(3, range(40))]
    entries = [
        (league, contest, f"p{player}", rng.randint(1, 4) + player // 3)
        for contest, (league, players) in enumerate(contests)
        for player in players
    ]
    entries += [(4, 0, "visitor", 2), (5, 99, "tied", 1), (5, 99, "p1", 1)]

    matchups = defaultdict(list)
    for (_, contest, player, rank), (
        _,
        other_contest,
        opponent,
        other_rank,
    ) in permutations(entries, 2):
        if contest == other_contest and rank != other_rank:
            matchups[player].append((opponent, rank < other_rank))
    wins = {
        player: sum(has_won for _, has_won in outcomes)
        for player, outcomes in matchups.items()
    }
    strength = dict.fromkeys(matchups, 1.0)
    for _ in range(STRENGTH_ITERATIONS):
        strength = {
            p: (wins[p] + 1)
            / (2 / (s + 1) + sum(1 / (s + strength[o]) for o, _ in matchups[p]))
            for p, s in strength.items()
        }

    df = spark.createDataFrame(
        entries, "league int, contest int, player string, rank int"
    )
    assert sorted_rows(fit_bradley_terry(df, STRENGTH_ITERATIONS, pool_side=8)) == [
        (p, len(matchups[p]), wins[p], pytest.approx(strength[p], rel=1e-10))
        for p in sorted(matchups)
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_driver_team_effects_solve_normal_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_dir":
        request.getfixturevalue("as_if_large")
    results = load_current_results(spark, data_dir).select(
        "driver_name", "team", "position"
    )
    results = results.toArrow().to_pandas().dropna().query("1 <= position <= 20")
    one_hot = pd.get_dummies(
        results[["driver_name", "team"]], ["driver", "team"], "/", dtype=float
    )
    design = one_hot.to_numpy()
    mean = results.position.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (results.position - mean),
    )
    assert sorted_rows(driver_team_effects(spark, data_dir)) == [
        (*level.split("/", 1), n, pytest.approx(mean + effect, abs=1e-7))
        for level, n, effect in sorted(zip(one_hot, design.sum(axis=0), effects))
    ]

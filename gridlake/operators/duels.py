"""Bradley-Terry strengths from ranked contests, fitted with Hunter's (2004) MM algorithm.

Any two players with different ranks in a contest form one pairwise comparison (a duel). These pairs
are never materialized. The same few players meet repeatedly in a league, so each league is
aggregated once into a small matrix of matchup counts, and every iteration processes one row per
league and player. A contest too large for such a matrix is reduced to a few hundred quadrature sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import derive, union_tables
from gridlake.operators.joins import (
    keyed_join,
    prepare_skew_join,
    with_group_aggregates,
)
from gridlake.operators.sequences import Sequences
from gridlake.operators.summaries import summarize
from gridlake.workspace import checkpointed, written

# Maximum number of players, and of contests, in one pool's matrix.
MAX_POOL_SIDE = 128

ITERATIONS_PER_CHECKPOINT = 4

# Maps rows with current strengths to terms that sum, per player, to the duel counts and the MM
# denominator ("pressure"): the sum of 1 / (own strength + opponent's strength).
DenominatorFn = Callable[[DataFrame], DataFrame]
TERM_COLUMNS = ("player", "strength", "duels", "duels_won")

# 1/x is the integral of exp(y - x exp(y)) over all y. With this step size the trapezoid rule is
# accurate to 1e-12 for any sum of two strengths between 1e-10 and 1e10.
LOG_STEP = 0.3
LOG_RANGE = (-51.0, 27.0)


def fit_bradley_terry(
    entries: DataFrame, iterations: int, pool_side: int = MAX_POOL_SIDE
) -> DataFrame:
    """Return ``duels``, ``duels_won`` and ``strength`` for each ``player`` with at least one duel.

    ``entries`` has one row per ``contest`` and ``player``, and the lower ``rank`` wins. Its
    ``league`` column groups contests that tend to share players, and only affects performance.
    Strengths are initialized to 1. Each player gets one virtual win and one virtual loss against an
    opponent of strength 1, which keeps the estimates finite for unbeaten and winless players.
    """
    subsets = _split_by_size(checkpointed(entries), pool_side)
    join_fns = [prepare_skew_join(df, "player") for df, _ in subsets]
    update_exprs = aliased_exprs(
        duels="sum(duels)",
        duels_won="sum(duels_won)",
        strength="(sum(duels_won) + 1) / (2 / (max(strength) + 1) + sum(pressure))",
    )
    rated_dfs = [derive(df, strength="1D") for df, _ in subsets]
    for iteration in range(1, iterations + 1):
        terms = union_tables(
            denominator_fn(df) for df, (_, denominator_fn) in zip(rated_dfs, subsets)
        )
        ratings = terms.groupBy("player").agg(*update_exprs)
        if len(subsets) > 1:
            # The ratings are read several times, so materialize them to avoid exponential plan growth.
            ratings = written(ratings)
        elif iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ratings = checkpointed(ratings)
        rated_dfs = [
            join_fn(ratings.select("player", "strength")) for join_fn in join_fns
        ]
    return ratings.filter("duels > 0")


def _split_by_size(
    entries: DataFrame, pool_side: int
) -> list[tuple[DataFrame, DenominatorFn]]:
    """Split entries into regular and (if any) large contests, each with its denominator function."""
    contests = checkpointed(_assign_contest_pools(entries, pool_side))
    regular_entries = entries.join(contests.filter(f"field <= {pool_side}"), "contest")
    subsets = [
        (checkpointed(_count_pool_matchups(regular_entries)), _denominator_by_pool)
    ]
    large_contests = contests.filter(f"field > {pool_side}")
    if not large_contests.isEmpty():
        duel_counts = _with_duel_counts(entries.join(large_contests, "contest"))
        subsets.append((checkpointed(duel_counts), _denominator_by_quadrature))
    return subsets


def _assign_contest_pools(entries: DataFrame, pool_side: int) -> DataFrame:
    """Return each contest's size (``field``) and ``pool``: its league if small, otherwise itself."""
    contests = entries.groupBy("contest").agg(
        *aliased_exprs(
            field="count(*)", league="if(min(league) = max(league), min(league), NULL)"
        )
    )
    is_small = (
        f"greatest(count(DISTINCT player), count(DISTINCT contest)) <= {pool_side}"
    )
    leagues = summarize(entries, ["league"], is_small=is_small)
    return keyed_join(contests, leagues, ["league"], "left").selectExpr(
        "contest",
        "field",
        "struct(league, if(is_small, NULL, contest) AS contest) AS pool",
    )


def _count_pool_matchups(entries: DataFrame) -> DataFrame:
    """Count each player's duels against every player in the pool (``meetings``, sorted by player)."""
    pools = (
        entries.groupBy("pool", "player")
        .agg(
            *aliased_exprs(
                ranks="map_from_entries(collect_list(struct(contest, rank)))"
            )
        )
        .groupBy("pool")
        .agg(
            *aliased_exprs(
                ranks="map_from_entries(collect_list(struct(player, ranks)))",
                contests="array_distinct(flatten(collect_list(map_keys(ranks))))",
            )
        )
    )
    # "grid" is the pool's player-by-contest rank matrix, null where a player did not take part.
    rank_matrices = pools.selectExpr(
        "pool",
        "sort_array(map_keys(ranks)) AS players",
        "transform(players, player -> transform(contests, c -> ranks[player][c])) AS grid",
    )

    def count_duels(operator: str) -> str:
        comparisons = f"zip_with(own, other, (a, b) -> (a {operator} b) IS TRUE)"
        return f"size(array_remove({comparisons}, false))"

    players = rank_matrices.selectExpr(
        "pool", "grid", "inline(arrays_zip(players, grid)) AS (player, own)"
    )
    return players.selectExpr(
        "pool",
        "player",
        f"transform(grid, other -> {count_duels('!=')}) AS meetings",
        "aggregate(meetings, 0L, (total, n) -> total + n) AS duels",
        f"aggregate(grid, 0L, (total, other) -> total + {count_duels('<')}) AS duels_won",
    )


def _denominator_by_pool(seats: DataFrame) -> DataFrame:
    """Compute one denominator term per pool and player from the strengths of all pool members."""
    sorted_players = (
        "sort_array(collect_list(struct(player, strength, meetings, duels, duels_won)))"
    )
    terms = "zip_with(meetings, strengths, (n, other) -> n / (strength + other))"
    return (
        seats.groupBy("pool")
        .agg(*aliased_exprs(seats=sorted_players))
        .selectExpr("seats.strength AS strengths", "inline(seats)")
        .selectExpr(
            *TERM_COLUMNS,
            f"aggregate({terms}, 0D, (total, term) -> total + term) AS pressure",
        )
    )


def _with_duel_counts(entries: DataFrame) -> DataFrame:
    """Return each entry's ``duels``, ``duels_won`` and ``tie`` (its rank if tied, otherwise null)."""
    ties = entries.groupBy("contest", "rank").agg(*aliased_exprs(tied="count(*)"))
    cumulative_counts = Sequences.of(entries, ["contest"], "rank").running(
        ties, {"not_behind": ("sum", "tied")}, include_current=True
    )
    return keyed_join(entries, cumulative_counts, ["contest", "rank"]).selectExpr(
        "contest",
        "player",
        "if(tied > 1, rank, NULL) AS tie",
        "field - tied AS duels",
        "field - not_behind AS duels_won",
    )


def _denominator_by_quadrature(entries: DataFrame) -> DataFrame:
    """Compute one denominator term per entry of a large contest, in time linear in its size.

    ``1 / (s + r)`` is approximated by a weighted sum of ``exp(-s t) * exp(-r t)`` over fixed nodes
    ``t``, so each contest needs only one total per node. The contribution of the entry's tie group,
    or of the entry itself if it is not tied, is then subtracted.
    """
    first_node, last_node = (math.floor(bound / LOG_STEP) for bound in LOG_RANGE)
    t = f"exp(node * {LOG_STEP}D)"
    decays = (
        derive(entries, node=f"explode(sequence({first_node}, {last_node}))")
        .groupBy("contest", "tie", "node")
        .agg(*aliased_exprs(decay=f"sum(exp(-strength * {t}))"))
    )
    weight = f"{LOG_STEP}D * {t} * (everyone - if(tie IS NULL, 0, decay))"
    opponent_weights = (
        with_group_aggregates(decays, ["contest", "node"], everyone="sum(decay)")
        .groupBy("contest", "tie")
        .agg(
            *aliased_exprs(nodes=f"collect_list(struct({t} AS t, {weight} AS weight))")
        )
    )
    total = "aggregate(nodes, 0D, (total, node) -> total + node.weight * exp(-strength * node.t))"
    return keyed_join(entries, opponent_weights, ["contest", "tie"]).selectExpr(
        *TERM_COLUMNS, f"{total} - if(tie IS NULL, 0.5D / strength, 0) AS pressure"
    )

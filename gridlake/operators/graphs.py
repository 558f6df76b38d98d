"""Graphs whose edges come from group membership, such as the drivers of a team in a race."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join, with_group_aggregates
from gridlake.workspace import written

# The self-join of a large group is split into tiles of about this many members per side.
TILE_SIDE = 512

# Approximate number of edges that a task contracts in one batch.
EDGES_PER_TASK = 500_000


def member_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each pair of rows in a group as structs ``a`` and ``b``, with ``a`` the lesser member.

    Intended for reports that output the pairs themselves. Large groups are split into tiles to
    spread the self-join across tasks. Members must be unique within a group.
    """
    group_keys = [quoted(column) for column in group_cols]
    member_key = quoted(member_col)
    struct_fields = quoted_list(
        column for column in members.columns if column not in group_cols
    )
    bucket_counts = members.groupBy(*group_keys).agg(
        *aliased_exprs(_bands=f"ceil(count(*) / {tile_side})")
    )
    bucketed = keyed_join(
        members, bucket_counts.where("_bands > 1"), group_cols, "left"
    ).fillna({"_bands": 1})

    def build_join_side(alias: str, other_alias: str) -> DataFrame:
        return bucketed.selectExpr(
            *group_keys,
            f"struct({struct_fields}) AS {alias}",
            f"pmod(xxhash64({member_key}), _bands) AS _band_{alias}",
            f"explode(sequence(0L, _bands - 1)) AS _band_{other_alias}",
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a"), [*group_cols, "_band_a", "_band_b"]
    )
    return pairs.where(f"a.{member_key} < b.{member_key}").drop("_band_a", "_band_b")


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every linked ``node`` with its ``component``, identified by a representative node.

    ``links`` is an edge list with two columns of the same type. Each iteration merges every node
    into the lowest-hash node reachable within a batch of edges, which covers at least its direct
    neighbours. That shrinks the graph by a constant factor (Boegeholz, Brand and Todor, 2020), so
    even a long chain needs only a logarithmic number of iterations. The shrinking graph is coalesced
    into fewer tasks to keep the batches full. Iteration ends once a single batch holds every edge.
    """
    links = written(_deduplicate_edges(links.toDF("a", "b")))
    mappings = []
    while n_tasks := math.ceil(links.count() / links_per_task):
        targets = _find_merge_targets(
            links.coalesce(n_tasks), len(mappings), links_per_task
        )
        mapping = written(targets.coalesce(n_tasks))
        mappings.append(mapping)
        if n_tasks == 1:
            break
        relabelled = links.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        links = written(
            _deduplicate_edges(
                relabelled.selectExpr("new_a AS a", "new_b AS b")
            ).coalesce(n_tasks)
        )

    components = mappings.pop() if mappings else links.toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "root"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(root, component) AS component"
        )
    return components


def _find_merge_targets(links: DataFrame, seed: int, batch_size: int) -> DataFrame:
    def rebatch(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(map(len, buffer)) >= batch_size:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def find_local_roots(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rebatch(chunks):
            endpoints = np.concatenate([batch["a"], batch["b"]])
            hashes = np.concatenate([batch["hash_a"], batch["hash_b"]])
            nodes = pd.Index(endpoints[np.argsort(hashes)]).unique()
            a, b = nodes.get_indexer(endpoints).reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    hashed = derive(links, hash_a=f"xxhash64({seed}, a)", hash_b=f"xxhash64({seed}, b)")
    roots = hashed.mapInPandas(find_local_roots, links.toDF("node", "root").schema)
    return roots.groupBy("node").agg(
        *aliased_exprs(component=f"min_by(root, xxhash64({seed}, root))")
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, putting the lesser endpoint first."""
    return (
        links.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def build_spanning_edges(memberships: DataFrame) -> DataFrame:
    """Build a star graph per ``group``, with the same connectivity as linking all member pairs."""
    return with_group_aggregates(memberships, ["group"], hub="min(member)").select(
        "hub", "member"
    )


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count the distinct members that share a ``group`` with each ``member``, as ``n_partners``.

    A member's largest group is counted from its size, without generating pairs. Only partners from
    the other groups are enumerated, in hash buckets, to find those not yet counted. Groups with the
    same members are deduplicated, so a very large group generates no pairs however often it recurs.
    """
    # Two XOR-aggregated hashes form an order-independent fingerprint of the member set.
    fingerprinted = with_group_aggregates(
        memberships,
        ["group"],
        size="count(*)",
        lineup="struct(bit_xor(xxhash64(1, member)), bit_xor(xxhash64(2, member)))",
    )
    deduplicated = written(
        fingerprinted.selectExpr("lineup AS group", "size", "member").distinct()
    )
    largest_groups = written(
        deduplicated.groupBy("member").agg(
            *aliased_exprs(
                home="max(struct(size, group)).group", n_partners="max(size) - 1"
            )
        )
    )
    n_buckets = f"ceil(size / {TILE_SIDE})"
    partners = deduplicated.selectExpr("group", "member AS partner")
    bucketed = deduplicated.selectExpr(
        "group", "member AS partner", f"pmod(hash(member), {n_buckets}) AS band"
    )
    candidates = (
        deduplicated.join(largest_groups, "member")
        .where("group != home")
        .selectExpr("*", f"explode(sequence(0L, {n_buckets} - 1)) AS band")
        .join(bucketed, ["group", "band"])
        .select("member", "home", "partner")
        .distinct()
    )
    extra_partners = candidates.join(
        partners.toDF("home", "partner"), ["home", "partner"], "left_anti"
    )
    counts = largest_groups.drop("home").unionByName(
        extra_partners.selectExpr("member", "1L AS n_partners")
    )
    return counts.groupBy("member").agg(*aliased_exprs(n_partners="sum(n_partners)"))

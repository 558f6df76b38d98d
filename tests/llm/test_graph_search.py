from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from gridlake.llm import graph_search, jobs, neighbour_graph
from gridlake.llm.arrays import unpack
from gridlake.llm.graph_search import Salts, hub_salts, measure_recall, search_graph
from gridlake.llm.neighbour_graph import build_graph
from gridlake.llm.neighbour_lists import Blocks, Offers
from gridlake.llm.vectors import Vectors
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def test_top_candidates_are_deduplicated_and_sorted():
    rows = np.array([1, 0, 0, 0, 0, 1])
    ids = np.array([7, -3, 4, -3, 5, 8])
    top_k = Offers.best([Offers(rows, ids, np.float32([-2, 0.5, -1, 0.5, 0, -1]))], 2)
    assert (top_k.rows.tolist(), top_k.ids.tolist()) == ([0, 0, 1, 1], [-3, 5, 8, 7])


def test_graph_and_search_recall_with_hub_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 16)) * rng.uniform(0.5, 2, size=(4500, 1))
    points[::3] = points[1] + 0.02 * rng.normal(size=(1500, 16))
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = np.argsort(-scores, axis=1)[:, :20]

    embeddings = table(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    vectors = Vectors.of(embeddings)
    queries = Vectors.of(embeddings.where("vec_id % 20 = 0"))
    graph = build_graph(vectors, degree=20, block_size=600)
    nodes = graph.nodes.orderBy("id").toArrow()
    neighbours = unpack(nodes["neighbours"], np.int64)[0].reshape(len(points), 20)
    assert (neighbours[:, :, None] == expected[:, None, :]).sum() / expected.size > 0.5

    result_df = search_graph(graph, queries, beam=100)
    rows = result_df.orderBy("query_id", "rank").toPandas()
    assert rows["rank"].tolist() == list(range(1, 21)) * queries.count
    assert rows.score.to_numpy() == pytest.approx(
        scores[rows.query_id, rows.vec_id], rel=1e-12
    )
    recall = (expected[rows.query_id] == rows.vec_id.to_numpy()[:, None]).sum() / len(
        rows
    )
    assert recall >= 0.9
    assert measure_recall(
        result_df, vectors, queries, n_queries=queries.count
    ) == pytest.approx(recall)


def exact_nearest_neighbors(
    points: np.ndarray, query_id: int, k: int = 20
) -> list[int]:
    ranked_ids = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def test_degree_and_beam_increase_until_target_recall(spark, caplog):
    points = np.random.default_rng(3).normal(size=(1500, 12))
    embeddings = table(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    vectors = Vectors.of(embeddings)
    queries = Vectors.of(embeddings.where("vec_id % 5 = 0"))
    with caplog.at_level("INFO", graph_search.__name__):
        rows = graph_search.find_nearest_neighbours(
            vectors, queries, degree=5, beam=20
        ).collect()
    first, *_, last = (
        record.args for record in caplog.records if "recall" in record.msg
    )
    assert first[2] < 0.95 <= last[2] and last[0] > 5 and last[1] > 20
    hits = sum(
        row.vec_id in exact_nearest_neighbors(points, row.query_id) for row in rows
    )
    assert hits >= 0.9 * 20 * queries.count


def test_job_recovers_from_low_search_recall(spark, tmp_path, monkeypatch):
    points = np.random.default_rng(4).normal(size=(200, 8))
    points[::3] = points[0]
    embeddings = table(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    monkeypatch.setattr(graph_search, "_hop", lambda graph, beams, *_: beams)
    monkeypatch.setattr(graph_search, "fresh_share", lambda beams: 0.0)
    rows = sorted(jobs.nearest_embeddings(spark, str(tmp_path)).collect())
    expected = [
        n for query in range(0, 200, 20) for n in exact_nearest_neighbors(points, query)
    ]
    assert [row.vec_id for row in rows] == expected


def test_salted_join_splits_skewed_block_across_tasks(spark):
    partitioner, hub_ids = Blocks(8), np.array([7])
    hot_block = int(partitioner.of(hub_ids)[0])
    salts = partitioner.salts(hub_ids, np.array([1.0]))
    assert (
        salts == {hot_block: 4} and partitioner.salts(hub_ids, np.array([0.25])) == {}
    )

    def count_rows(block, probe_batches):
        yield pa.record_batch(
            {"n_residents": [len(block)], "n": [sum(map(len, probe_batches))]}
        )

    cold_block = (hot_block + 1) % 8
    schema = "block int, id long"
    build_df = table(spark, [(hot_block, 7), (hot_block, 8), (cold_block, 9)], schema)
    probe_df = table(
        spark, [(cold_block, 0), *((hot_block, n) for n in range(1000))], schema
    )
    counts_df = partitioner.salted_join(
        build_df, probe_df, count_rows, "n_residents long, n long", salts
    )
    unsalted, *salted = sorted(counts_df.collect())
    assert (
        tuple(unsalted) == (1, 1) and [task.n_residents for task in salted] == [2] * 4
    )
    assert (
        sum(task.n for task in salted) == 1000 and max(task.n for task in salted) < 300
    )


def test_identical_queries_are_salted_without_changing_results(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(240, 4)).tolist()
    vectors = Vectors.of(table(spark, enumerate(points), EMBEDDINGS_SCHEMA))
    graph = build_graph(vectors, degree=2, max_passes=1, block_size=12)
    assert graph.nodes.where("length(neighbours) = 0").count() < 12
    queries = Vectors.of(
        table(spark, enumerate([points[0]] * 90 + points[:9], 1000), EMBEDDINGS_SCHEMA)
    )
    recorded_salts = []

    def spy_hub_salts(*args):
        recorded_salts.append(hub_salts(*args))
        return recorded_salts[-1]

    def run_search(salt_fn):
        monkeypatch.setattr(graph_search, "hub_salts", salt_fn)
        return sorted(search_graph(graph, queries, k=1, beam=1, max_hops=1).collect())

    salted_rows = run_search(spy_hub_salts)
    assert recorded_salts[0].following and recorded_salts[0].scoring
    assert len(salted_rows) == 99 and salted_rows == run_search(lambda *_: Salts())
    assert hub_salts(graph, table(spark, [], "id long, fresh binary"), 0) == Salts()


def test_candidate_ties_are_broken_by_smallest_id():
    ids = np.random.default_rng(5).permutation(300) - 2
    top_k = Offers.best(
        [Offers(np.zeros(300, np.int64), ids, np.ones(300, np.float32))], 4
    )
    assert top_k.ids.tolist() == [-2, -1, 0, 1]


def test_large_duplicate_groups_are_ranked_by_exact_score_and_id(spark):
    points = np.random.default_rng(6).normal(size=(1200, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    # More duplicates than the beam width, plus 150 vectors that differ only in double precision.
    points[::2] = points[0]
    points[1::8] = points[1] * (1 + 1e-13 * np.arange(150))[:, None]
    embeddings = table(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    vectors = Vectors.of(embeddings)
    queries = Vectors.of(embeddings.where("vec_id % 40 < 2"))
    result_df = search_graph(build_graph(vectors), queries)
    expected = [
        n
        for query in range(1200)
        if query % 40 < 2
        for n in exact_nearest_neighbors(points, query)
    ]
    assert [row.vec_id for row in sorted(result_df.collect())] == expected
    assert measure_recall(result_df, vectors, queries) == 1


def test_search_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    rows += [(-7, [2.0, 5.0]), (12, [2.0]), (2**62, [-1e200, 0.0])]
    embeddings = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "vector", "score", "block"
    )
    graph = build_graph(Vectors.of(embeddings))
    queries_df = table(spark, [*rows[:9], (99, [0.0, 1.0, 4.0])], EMBEDDINGS_SCHEMA)
    assert sorted(
        map(tuple, search_graph(graph, Vectors.of(queries_df)).collect())
    ) == [
        *[(10, 1, -7, 2.0), (10, 2, 12, 2.0), (10, 3, 2**62, -1e200)],
        *[(99, 1, -7, 5.0), (99, 2, 10, 0.0), (99, 3, 12, 0.0), (99, 4, 2**62, 0.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors = Vectors.of(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert search_graph(build_graph(vectors), vectors).isEmpty()
    assert graph_search.find_nearest_neighbours(vectors, vectors).isEmpty()


def test_cell_initialization_speeds_up_large_graph_convergence(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CELL_SIZE", 50, raising=False)
    points = np.random.default_rng(7).normal(size=(4000, 12))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[-300:] = points[-1]
    vectors = Vectors.of(table(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA))
    nodes = build_graph(vectors, degree=8, max_passes=2).nodes.orderBy("id").toArrow()
    neighbours = unpack(nodes["neighbours"], np.int64)[0].reshape(len(points), 8)
    hits = sum(
        len({*neighbours[node]} & {*exact_nearest_neighbors(points, node, 8)})
        for node in range(200)
    )
    assert hits > 0.8 * 8 * 200


def test_small_query_set_widens_beam_before_rebuilding_graph(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(300, 4))
    embeddings = table(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    vectors = Vectors.of(embeddings)
    queries = Vectors.of(embeddings.where("vec_id < 5"))
    graphs, recalls = [], [1.0, 0.5]

    def spy_build_graph(vectors, **kwargs):
        graphs.append(build_graph(vectors, **kwargs | {"max_passes": 1}))
        return graphs[-1]

    monkeypatch.setattr(graph_search, "build_graph", spy_build_graph)
    monkeypatch.setattr(graph_search, "measure_recall", lambda *_: recalls.pop())
    monkeypatch.setattr(graph_search, "fresh_share", lambda beams: 0.0)
    assert (
        graph_search.find_nearest_neighbours(
            vectors, queries, 2, degree=4, beam=4
        ).count()
        == 10
    )
    assert len(graphs) == 1 and not recalls

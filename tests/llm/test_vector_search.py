"""Compare graph-based vector search with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jobs, vector_search
from matinee.llm.pruned_graph import (
    Graph,
    GraphSettings,
    build_graph,
    lift_to_unit_sphere,
)
from tests.helpers import read_rows
from tests.llm.corpora import edge_case_tables


def validate_and_get_recall(rows, vectors, query_ids, k):
    """Validate the structure and scores of the search results and return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    assert {row.query_id for row in rows} == set(query_ids)
    hits = 0
    for query_id in query_ids:
        scores = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        expected_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        matches = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in matches] == list(range(1, len(expected_ids) + 1))
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in matches] == [scores[row.vec_id] for row in matches]
        assert len({query_id, *(row.vec_id for row in matches)}) == len(matches) + 1
        hits += len({row.vec_id for row in matches} & set(expected_ids))
    return hits / len(rows)


def test_high_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    rows = jobs.nearest_vectors(spark, sample_dir).collect()
    assert (
        validate_and_get_recall(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )


def test_high_recall_with_varying_norms_duplicates_and_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 32)) * rng.lognormal(0, 0.3, (6_000, 1))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(0, 0.01, (1_000, 32))
    table = pa.table(
        {"vec_id": range(6_000), "embedding": list(matrix.astype(np.float32))}
    )
    vectors_df = vector_search.get_valid_vectors(spark.createDataFrame(table))
    queries_df = vectors_df.filter("id % 91 = 0")
    index_df = vector_search.build_index(vectors_df)
    assert index_df.selectExpr("sum(size(ids))").first()[0] == 6_000
    matches_df = vector_search.search(index_df, queries_df, 10)
    recall = validate_and_get_recall(
        matches_df.collect(), dict(enumerate(matrix)), range(0, 6_000, 91), 10
    )
    assert recall >= 0.9
    assert vector_search.measure_recall(
        index_df, queries_df, matches_df, 10
    ) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_if_fewer_than_k(
    spark, odd_corpus
):
    rows = jobs.nearest_vectors(spark, odd_corpus, k=60).collect()
    assert [row for row in rows if row.query_id >= 50] == [(300, 1, 301, 11.0)]
    vectors = dict(edge_case_tables()["embeddings"][:50])
    assert (
        validate_and_get_recall(
            [row for row in rows if row.query_id < 50], vectors, [0, 20, 40], 60
        )
        == 1
    )


@pytest.mark.parametrize("relaxation, expected", [(1.0, {1, 3}), (1.2, {1, 3, 4})])
def test_pruning_drops_candidates_occluded_by_selected_neighbour(relaxation, expected):
    angles = np.array([0, 0.1, 0.2, -0.3, 1.0], np.float32)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = Graph(points, np.full((5, 4), -1, np.int32), np.arange(1))
    graph.prune(
        np.array([0]), np.array([[4, -1, 2, 1, 3]]), GraphSettings(4, 8, relaxation)
    )
    assert set(graph.edges[0]) - {-1} == expected


def test_search_expands_few_nodes_and_finds_best_match():
    rng = np.random.default_rng(0)
    points = lift_to_unit_sphere(rng.normal(size=(3_000, 12)))
    graph = build_graph(points, GraphSettings(degree=16, beam=32))
    for node, neighbours in enumerate(graph.edges):
        assert len(set(neighbours) - {node, -1}) == sum(neighbours >= 0)
    queries = np.pad(rng.normal(size=(100, 12)), [(0, 0), (0, 1)]).astype(np.float32)
    nodes, expanded = graph.search(queries, 32)
    assert (expanded >= 0).sum(axis=1).max() < 100
    assert (nodes == (queries @ points.T).argmax(axis=1)[:, None]).any(
        axis=1
    ).mean() >= 0.95

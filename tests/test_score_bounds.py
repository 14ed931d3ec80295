"""Exact search prunes pairs that cannot reach the top k. All test vectors are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators.arrays import as_lists, iter_chunks
from matinee.operators.search import neighbours
from matinee.operators.search.bounds import ScoreBounds, order_by_direction
from matinee.operators.search.neighbours import RankingConfig, find_top_k
from matinee.operators.search.tiles import normalize_rows

K = 10


def _make_factors(rng, count):
    """Generate realistic latent factors: a shared direction plus noise of decaying variance."""
    vectors = rng.normal(size=(count, 20)) * 0.5 / np.sqrt(np.arange(1, 21))
    return (vectors + 0.5).astype(np.float32)


def _search(queries, items, ranking=RankingConfig(K), barred=None, bars=None):
    query_columns = {
        "id": np.arange(len(queries)),
        "features": as_lists(queries),
        "bar": np.full(len(queries), -np.inf) if bars is None else bars,
        "barred": pa.array(barred or [[]] * len(queries), pa.list_(pa.int64())),
    }
    item_table = pa.table({"item": np.arange(len(items)), "vector": as_lists(items)})
    matches = neighbours._top_k_in_tile(pa.table(query_columns), item_table, ranking)
    return matches.sort_by([("id", "ascending"), ("position", "ascending")])


def _scores(queries, items):
    return sum(map(np.outer, queries.T.astype(float), items.T.astype(float)))


def _ranked(scores):
    return np.argsort(-scores, axis=1, kind="stable")


def test_larger_search_scores_smaller_fraction_of_pairs(monkeypatch):
    original_add = neighbours._Candidates.add
    sizes = []

    def add_spy(candidates, scores, *args):
        sizes.append(scores.size)
        original_add(candidates, scores, *args)

    def measure_scored_fraction(count):
        rng = np.random.default_rng(0)
        queries = _make_factors(rng, count)
        items = _make_factors(rng, count)
        sizes.clear()
        match_ids = _search(queries, items)["match_id"].to_numpy().reshape(count, K)
        assert (
            match_ids[:50].tolist()
            == _ranked(_scores(queries[:50], items))[:, :K].tolist()
        )
        return sum(sizes) / count**2

    monkeypatch.setattr(neighbours._Candidates, "add", add_spy)
    small = measure_scored_fraction(4_000)
    large = measure_scored_fraction(32_000)
    assert 0 < large < small / 2 < 0.25


@pytest.mark.parametrize("rank", [1, 2, 50])
@pytest.mark.parametrize("spread", [0, 1e-7, 1e-3, 1, 1e3])
def test_no_score_exceeds_its_upper_bound(rank, spread):
    queries, items = 1 + spread * np.random.default_rng(1).normal(size=(2, 300, rank))
    directions = normalize_rows(queries)
    items = items / np.linalg.norm(items, axis=1).max()
    bounds = ScoreBounds(items.astype(np.float32))
    order, upper_bounds = bounds.best_first(directions, np.arange(len(items)), 7)
    assert sorted(order) == list(range(len(items)))
    for chunk, upper_bound in zip(iter_chunks(order, 7), upper_bounds, strict=True):
        assert (items[chunk] @ directions.T <= upper_bound).all()


def test_vectors_with_same_direction_are_batched_together():
    rng = np.random.default_rng(2)
    angles = rng.permutation(np.repeat([0.1, 0.5, 0.9, 1.3], 25))
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.lognormal(
        size=(100, 1)
    )
    order = order_by_direction(vectors, 25)
    assert sorted(order) == list(range(100))
    assert [len(set(angles[batch])) for batch in iter_chunks(order, 25)] == [1] * 4


def test_pruning_handles_ties_zero_vectors_exclusions_and_thresholds():
    rng = np.random.default_rng(3)
    queries = _make_factors(rng, 2_200)
    items = _make_factors(rng, 3_000)
    queries[::97], queries[1::97], items[::89] = 0, -queries[1::97], 0
    items[1::5] = items[items.sum(axis=1).argmax()]
    scores = _scores(queries, items)
    n_seen = rng.choice(
        [0, 3, 700, 2_995, 3_000], len(queries), p=[0.5, 0.44, 0.02, 0.02, 0.02]
    )
    excluded, top_ids = zip(
        *((row[:n], row[n : n + K]) for row, n in zip(_ranked(scores), n_seen))
    )
    top_scores = [row[columns] for row, columns in zip(scores, top_ids)]
    for thresholds in (None, [row.min(initial=np.inf) for row in top_scores]):
        matches = _search(queries, items, barred=excluded, bars=thresholds)
        assert matches["match_id"].to_pylist() == np.concatenate(top_ids).tolist()
        assert matches["score"].to_pylist() == np.concatenate(top_scores).tolist()


def test_nan_query_has_no_matches_and_does_not_affect_other_queries():
    rng = np.random.default_rng(4)
    queries = _make_factors(rng, 2_200)
    items = _make_factors(rng, 1_500)
    queries[0, 3] = np.nan
    expected = _ranked(_scores(queries[1:], items))[:, :K]
    assert _search(queries, items)["match_id"].to_pylist() == expected.ravel().tolist()


def test_peak_memory_stays_bounded_with_near_ties():
    rng = np.random.default_rng(5)
    queries, items = (1 + 2e-7 * rng.normal(size=(count, 7)) for count in (100, 20_000))
    tracemalloc.start()
    try:
        matches, (_, peak_bytes) = (
            _search(queries, items),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    expected = _ranked(_scores(queries, items))[:, :K]
    assert matches["match_id"].to_pylist() == expected.ravel().tolist()
    assert peak_bytes < 8 * len(queries) * len(items)


def test_queries_with_null_or_duplicate_ids_are_matched_independently(spark):
    schema = "id bigint, features array<float>"
    queries_df = spark.createDataFrame([(None, [1.0]), (7, [-1.0]), (7, [0.0])], schema)
    items_df = spark.createDataFrame([(1, [0.0]), (2, [2.0]), (3, [-3.0])], schema)
    matches = find_top_k(queries_df, items_df, 1).orderBy("match_id").collect()
    assert matches == [(7, 1, 1, 0.0), (None, 1, 2, 2.0), (7, 1, 3, 3.0)]
    assert find_top_k(queries_df, items_df.limit(0), 1).isEmpty()
    assert find_top_k(queries_df.limit(0), items_df, 1).isEmpty()

"""Check that multi-block catalogue search is exact and that bytes written scale linearly."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.limits import TILE_VECTORS
from matinee.operators.arrays import as_lists
from matinee.operators.recommender.factor_model import FactorModel
from matinee.operators.search import neighbours
from tests.helpers import written_bytes

K = 2


@pytest.fixture(autouse=True)
def many_blocks_per_core(spark, settings, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    settings(
        {TILE_VECTORS.setting: 150, "spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    )


def _check_and_measure_recommendations(spark, count, n_seen=0):
    """Validate recommendations that exclude each user's top `n_seen` movies; return bytes written."""
    # Use unit vectors so that no block can be pruned by norm.
    vectors = np.random.default_rng(0).normal(size=(2, count, 50))
    users, movies = (vectors / np.linalg.norm(vectors, axis=2, keepdims=True)).astype(
        np.float32
    )
    ids = np.arange(count)
    rankings = np.argsort(-(users.astype(float) @ movies.T), axis=1)
    model = FactorModel(
        spark.createDataFrame(pa.table({"user_id": ids, "features": as_lists(users)})),
        spark.createDataFrame(pa.table({"item_id": ids, "features": as_lists(movies)})),
    )
    seen_pairs = pa.table(
        {"user_id": np.repeat(ids, n_seen), "item_id": rankings[:, :n_seen].ravel()}
    )
    seen_df = spark.createDataFrame(seen_pairs) if n_seen else None
    rows = []
    n_bytes = written_bytes(
        spark, lambda: rows.extend(model.recommend_all(K, seen_df).collect())
    )
    assert [row.item_id for row in sorted(rows)] == rankings[
        :, n_seen : n_seen + K
    ].ravel().tolist()
    return n_bytes


def test_bytes_written_scale_linearly(spark):
    assert _check_and_measure_recommendations(
        spark, 2_400
    ) < 6 * _check_and_measure_recommendations(spark, 600)


def test_bytes_written_scale_linearly_when_excluding_seen_movies(spark):
    assert _check_and_measure_recommendations(
        spark, 2_400, n_seen=3
    ) < 6 * _check_and_measure_recommendations(spark, 600, n_seen=3)


def test_excluding_seen_movies_does_not_reshuffle_vectors(spark):
    count, vector_bytes = 1_200, 200
    assert (
        _check_and_measure_recommendations(spark, count, n_seen=3)
        - _check_and_measure_recommendations(spark, count)
        < count * vector_bytes
    )


def test_merge_input_does_not_grow_with_movie_block_count(spark, monkeypatch):
    count = 2_400
    original_merge = neighbours.first_rows
    input_counts = []

    def merge_spy(matches_df, *args):
        input_counts.append(matches_df.count())
        return original_merge(matches_df, *args)

    monkeypatch.setattr(neighbours, "first_rows", merge_spy)
    _check_and_measure_recommendations(spark, count, n_seen=3)
    # Each user gets one top-K list from the block of highest-norm movie vectors, plus one from
    # each core's panel of the remaining 15 blocks.
    assert 0 < max(input_counts) <= 3 * K * count

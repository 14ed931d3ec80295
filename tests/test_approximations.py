"""Check that approximate results stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from matinee.operators.search import shortlists
from matinee.plans import page_features, profiling
from tests import brute_force
from tests.helpers import add_rows, as_vectors, read_rows


def _read_factors(data_dir):
    users = read_rows(data_dir, "user_factors")
    movies = read_rows(data_dir, "movie_factors")
    return as_vectors(users, "user_id"), as_vectors(movies, "item_id")


def _write_model(data_dir, user_factors, movie_factors):
    add_rows(
        data_dir, "user_factors", list(enumerate(user_factors.tolist())), n_files=2
    )
    return add_rows(
        data_dir, "movie_factors", list(enumerate(movie_factors.tolist())), n_files=2
    )


def _validate_and_get_recall(result_df, exact_rankings):
    """Validate the count, order and scores of each query's matches and return recall@10."""
    matches_by_query = defaultdict(list)
    for query, _, match, score in result_df.orderBy("position").collect():
        matches_by_query[query].append((match, score))
    assert matches_by_query.keys() == exact_rankings.keys()
    hits = []
    for query, (ids, scores) in exact_rankings.items():
        is_retrieved = np.isin(ids, [match for match, _ in matches_by_query[query]])
        assert is_retrieved.sum() == min(10, len(ids))
        assert [match for match, _ in matches_by_query[query]] == ids[
            is_retrieved
        ].tolist()
        assert np.allclose(
            [score for _, score in matches_by_query[query]],
            scores[is_retrieved],
            rtol=1e-12,
        )
        hits.extend(scores[is_retrieved] >= scores[:10][-1] - 1e-9)
    return np.mean(hits)


def _scored_pair_fractions(caplog):
    """Return the fraction of all pairs scored by each logged shortlist search."""
    pair_counts = [
        record.args for record in caplog.records if record.name == shortlists.__name__
    ]
    return [n_scored / n_total for n_scored, n_total in pair_counts]


def _write_random_dataset(output_dir, n_users, n_movies):
    """Write a random model and 15 ratings per user; return the path and mean average precision."""
    rng = np.random.default_rng(6)
    data_dir = _write_model(
        output_dir, *(rng.normal(size=(n, 8)) for n in (n_users, n_movies))
    )
    sampled_movies = rng.integers(n_movies * 11 // 10, size=(n_users, 15)).tolist()
    pairs = [
        (user, movie) for user, movies in enumerate(sampled_movies) for movie in movies
    ]
    add_rows(
        data_dir,
        "ratings",
        [(line_no, *pair, 3, 0) for line_no, pair in enumerate(pairs)],
    )
    rated_movies = brute_force.movies_by_user(brute_force.valid_triples(data_dir))
    rankings = brute_force.rankings(*_read_factors(data_dir))
    precisions = [
        brute_force.average_precision(rankings[user][0], rated_movies[user])
        for user in rated_movies
    ]
    return data_dir, np.mean(precisions)


def test_distinct_counts_are_within_two_percent(spark, data_dir):
    pairs = {triple[:2] for triple in brute_force.valid_triples(data_dir)}
    users = read_rows(data_dir, "user_profiles")
    distinct_values = {
        "users": {user for user, _ in pairs},
        "movies": {movie for _, movie in pairs},
        "pairs": pairs,
        "occupations": {row["occupation"] for row in users} - {None},
        "zip_codes": {row["zip_code"] for row in users} - {None},
    }
    expected = {metric: len(values) for metric, values in distinct_values.items()}
    actual = dict(profiling.approx_distinct_counts(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=0.02)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    features = np.sort(brute_force.points(data_dir)[0], axis=0)
    quantiles = {
        (row.feature, row.cut): row.value
        for row in page_features.approx_feature_quantiles(spark, data_dir).collect()
    }
    assert len(quantiles) == 22 * 31
    for feature_idx, column in enumerate(features.T):
        values = [quantiles[f"f{feature_idx}", cut] for cut in range(1, 32)]
        assert values == sorted(values)
        for cut, value in enumerate(values, 1):
            ranks = np.flatnonzero(column == value) + 1
            assert (
                np.abs(ranks - len(column) * cut / 32).min() <= 0.002 * len(column) + 1
            )

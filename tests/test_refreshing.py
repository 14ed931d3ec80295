"""Test incremental recommendation refresh against brute force and across multiple batches."""

import pytest

from matinee.plans.curation_sql import UPSERT_RATINGS
from matinee.plans.refreshing import refresh_recommendations
from matinee.sources.published import read_table
from tests import brute_force
from tests.helpers import add_rows, as_vectors, query_duckdb, read_rows

TABLES = ("current_ratings", "user_factors", "recommendations", "quarantine")


def _check_against_brute_force(spark, data_dir):
    movie_factors = as_vectors(read_rows(data_dir, "movie_factors"), "item_id")
    merged = [
        tuple(row.values())
        for row in query_duckdb(data_dir, UPSERT_RATINGS).to_pylist()
    ]
    affected_users = {
        row[0] for row in merged if row[1] in movie_factors and row[-1] == "delivered"
    }
    triples = [
        row[:3]
        for row in merged
        if row[1] in movie_factors and row[0] in affected_users
    ]
    rated_movies = brute_force.movies_by_user(triples)
    expected = []
    for user, vector in sorted(brute_force.solve_users(triples, movie_factors).items()):
        scores = {
            movie: vector @ movie_factors[movie]
            for movie in movie_factors.keys() - rated_movies[user]
        }
        top_movies = sorted(
            (-round(score, 9), movie) for movie, score in scores.items()
        )[:10]
        for position, (_, movie) in enumerate(top_movies, 1):
            expected.append(
                (user, position, movie, pytest.approx(scores[movie], abs=1e-8))
            )
    assert sorted(refresh_recommendations(spark, data_dir).collect()) == expected != []


def test_refresh_matches_brute_force_on_sample_data(spark, sample_dir):
    _check_against_brute_force(spark, sample_dir)


def test_refresh_updates_only_affected_users_and_replay_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    batches = {
        "a": [
            (1, None, "1\t20\t4\t200"),
            (2, None, "2\t10\t5\t200"),
            (3, None, "no rating"),
        ],
        # User 3's incoming rating is older than the stored one, and movie 99 has no factor vector.
        "b": [
            (4, None, "1\t40\t5\t300"),
            (5, None, "3\t10\t1\t50"),
            (6, None, "4\t99\t5\t300"),
        ],
    }
    for batch_name, lines in batches.items():
        add_rows(tmp_path / batch_name, "rating_lines", lines)
        add_rows(
            tmp_path / batch_name, "ratings", [(1, 1, 10, 3, 100), (2, 3, 10, 3, 100)]
        )
        add_rows(
            tmp_path / batch_name,
            "movie_factors",
            [(10 * n, [float(n)]) for n in (1, 2, 3, 4)],
        )

    def refresh(batch_name):
        recommendations_df = refresh_recommendations(
            spark, str(tmp_path / batch_name), output_dir, k=1
        )
        tables = {
            table: sorted(read_table(spark, output_dir, table).collect())
            for table in TABLES
        }
        return {
            row.user_id: row.item_id for row in recommendations_df.collect()
        }, tables

    assert refresh("a")[0] == {1: 40, 2: 40}
    recommendations, tables = refresh("b")
    assert recommendations == {1: 30}
    assert [row[:3] for row in tables["recommendations"]] == [(1, 1, 30), (2, 1, 40)]
    assert [row[:2] for row in tables["current_ratings"]] == [
        (1, 10),
        (1, 20),
        (1, 40),
        (2, 10),
    ]
    assert [row.line for row in tables["quarantine"]] == ["no rating"]
    assert refresh("a")[1] == tables

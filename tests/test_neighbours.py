"""Compare exact top-k vector and title search with brute force on inputs with many ties."""

import random
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from matinee.limits import TILE_VECTORS
from matinee.operators.movie_data import title_similarity
from matinee.operators.search import neighbours
from matinee.operators.search.neighbours import find_top_k
from matinee.plans.titles import similar_titles
from matinee.plans.titles_sql import SIMILAR_TITLES
from tests import brute_force
from tests.helpers import add_rows, query_duckdb, assert_same_rows, shuffled_rows

KINDS = ["a third equal", "few values", "nearly equal", "far apart in length"]


def _edge_case_vectors(kind, rng, count):
    vectors = rng.normal(size=(count, 7))
    if kind == "few values":
        return rng.integers(-1, 2, (count, 3))
    if kind == "nearly equal":
        return 1 + 2e-7 * vectors
    if kind == "far apart in length":
        return vectors * 10.0 ** rng.integers(-30, 30, (count, 1))
    vectors[::3], vectors[5::50] = 3, 0
    return vectors


def _make_vectors_df(spark, vectors):
    rows = [(key, vector.tolist()) for key, vector in vectors.items()]
    return spark.createDataFrame(rows, "id bigint, features array<float>")


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize(
    ("cosine", "k", "block"),
    [(False, 10, 10_000), (True, 1, 10_000), (False, 90, 250), (True, 3, 250)],
)
def test_top_k_matches_brute_force(
    spark, settings, monkeypatch, kind, cosine, k, block
):
    settings({TILE_VECTORS.setting: block})
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(neighbours, "ITEMS_AT_ONCE", 67)
    rng = np.random.default_rng(4)
    queries, items = (
        {
            int(key): vector.astype(np.float32).astype(float)
            for key, vector in zip(
                rng.permutation(count) * 2**33, _edge_case_vectors(kind, rng, count)
            )
            if vector.any() or not cosine
        }
        for count in (60, 900)
    )
    exclusion_rates = dict(zip(queries, [1.0, 0.995, 0.5, 0.05, 0, 0.05] * 10))
    excluded = {
        (query, item)
        for query in queries
        for item in [*items, -1]
        if rng.random() < exclusion_rates[query]
    }
    excluded_df = spark.createDataFrame(
        [*excluded, (-1, 0)], "id bigint, match_id bigint"
    )
    matches_df = find_top_k(
        _make_vectors_df(spark, queries),
        _make_vectors_df(spark, items),
        k,
        cosine=cosine,
        excluded=excluded_df,
    )
    matches_by_query = defaultdict(list)
    for row in matches_df.collect():
        matches_by_query[row.id].append((row.position, row.match_id))
    for query, (ids, _) in brute_force.rankings(queries, items, cosine).items():
        eligible_ids = [item for item in ids if (query, item) not in excluded]
        assert sorted(matches_by_query[query]) == list(enumerate(eligible_ids[:k], 1))


def test_low_norm_blocks_are_pruned_without_changing_results(spark, settings, caplog):
    settings({TILE_VECTORS.setting: 100})
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1_650, 7)) * rng.lognormal(0, 1, (1_650, 1))
    vectors = vectors.astype(np.float32).astype(float)
    queries = dict(enumerate(vectors[:50]))
    items = dict(enumerate([*vectors[50:]] * 2))
    with caplog.at_level("INFO", "matinee"):
        matches = find_top_k(
            _make_vectors_df(spark, queries), _make_vectors_df(spark, items), 9
        ).collect()
    assert sorted(row[:3] for row in matches) == [
        (query, position, item)
        for query, (ids, _) in brute_force.rankings(queries, items).items()
        for position, item in enumerate(ids[:9], 1)
    ]
    scored_counts = [
        record.args[0]
        for record in caplog.records
        if record.name == neighbours.__name__
    ]
    assert 0 < sum(scored_counts) < len(queries) * len(items) / 4


def test_rounding_treats_nearly_equal_scores_as_ties(spark):
    queries_df = _make_vectors_df(spark, {0: np.array([1e-6, 0])})
    items_df = _make_vectors_df(
        spark, {key: np.array([1 + key / 1e6, 0]) for key in range(300)}
    )
    for rounded, expected in ((False, [299, 298]), (True, [0, 1])):
        matches_df = find_top_k(queries_df, items_df, 2, rounded=rounded).orderBy(
            "position"
        )
        assert [row.match_id for row in matches_df.collect()] == expected


@pytest.mark.parametrize(("tail_terms", "n_words"), [(8, 40), (2, 12), (3, 600)])
def test_similar_titles_match_brute_force(
    spark, tmp_path, monkeypatch, tail_terms, n_words
):
    monkeypatch.setattr(title_similarity, "TAIL_TERMS", tail_terms)
    rng = random.Random(n_words)
    words, weights = zip(*((f"w{rank}", 1 / rank) for rank in range(1, n_words + 1)))
    lengths = [1, 2, 2, 3, 3, 4, 5, 7, 12, 30, 150]
    titles = [
        " ".join(rng.choices(words, weights, k=rng.choice(lengths))) for _ in range(400)
    ]
    shared_prefix = " ".join(words[:11])
    titles += [shared_prefix] * 30 + ["w2 w3"] * 11 + ["w4 w9"] * 10
    titles += [
        f"{shared_prefix} part{number} book{number % 9} {'new' * (number % 2)}"
        for number in range(60)
    ]
    rng.shuffle(titles)
    rows = [(key, title, None, None, None, None) for key, title in enumerate(titles)]
    data_dir = add_rows(tmp_path, "movies", rows, n_files=3)
    assert_same_rows(
        similar_titles(spark, data_dir), query_duckdb(data_dir, SIMILAR_TITLES)
    )


def test_shuffle_scales_linearly_for_long_titles_of_common_words(spark, tmp_path):
    rng = random.Random(0)
    words = [f"w{number}" for number in range(300)]

    def check_against_sql(count):
        titles = [" ".join(rng.sample(words, 12)) for _ in range(count)]
        data_dir = add_rows(tmp_path / str(count), "movies", list(enumerate(titles)))
        assert_same_rows(
            similar_titles(spark, data_dir), query_duckdb(data_dir, SIMILAR_TITLES)
        )

    n_shuffled_small, n_shuffled_large = (
        shuffled_rows(spark, partial(check_against_sql, count))
        for count in (500, 2_000)
    )
    assert n_shuffled_large < 4.4 * n_shuffled_small

"""Test shuffle volume and edge cases when excluding seen movies. All data is synthetic."""

import pytest

from matinee.limits import TILE_VECTORS
from matinee.operators.search.neighbours import find_top_k
from tests.helpers import shuffled_rows

VECTOR_SCHEMA = "id bigint, features array<float>"
PAIR_SCHEMA = "id bigint, match_id bigint"


@pytest.mark.parametrize("block", [4_000, 1_500], ids=["tiles", "panels"])
def test_excluded_pairs_are_not_shuffled_row_by_row(
    spark, settings, monkeypatch, block
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    settings({TILE_VECTORS.setting: block})
    n_queries, n_items, actual = 100, 2_000, []
    queries_df = spark.range(n_queries).selectExpr("id", "array(1F) AS features")
    items_df = spark.range(n_items).selectExpr("id", "array(float(id)) AS features")
    # Query 0 has seen every item, query 1 all but the first, and so on.
    seen_df = spark.range(n_queries).selectExpr(
        "id", f"explode(sequence(id, {n_items})) AS match_id"
    )
    n_shuffled = shuffled_rows(
        spark,
        lambda: actual.extend(
            find_top_k(queries_df, items_df, 1, excluded=seen_df).collect()
        ),
    )
    assert sorted(actual) == [
        (query, 1, query - 1, query - 1) for query in range(1, n_queries)
    ]
    assert 0 < n_shuffled < seen_df.count() / 10


def test_handles_null_ids_duplicate_ids_and_empty_tables(spark):
    queries_df = spark.createDataFrame(
        [
            (None, [1.0]),
            (1, [1.0]),
            (1, [1.0]),
            (2, None),
            (2**62 + 1, [1.0]),
            (2**62, [0.0]),
        ],
        VECTOR_SCHEMA,
    )
    items_df = spark.createDataFrame(
        [(10, [1.0]), (20, [2.0]), (30, [3.0])], VECTOR_SCHEMA
    )
    seen_df = spark.createDataFrame(
        [
            (None, 30),
            (1, 30),
            (1, 30),
            (1, 20),
            (1, None),
            (2, 30),
            (2**62, 10),
            (9, 30),
            (1, 99),
        ],
        PAIR_SCHEMA,
    )

    def get_top_matches(queries_df, items_df, seen_df):
        matches_df = find_top_k(queries_df, items_df, 1, excluded=seen_df)
        return matches_df.select("id", "match_id").orderBy("id").collect()

    assert get_top_matches(queries_df, items_df, seen_df) == [
        (None, 20),
        (1, 10),
        (2**62, 20),
        (2**62 + 1, 30),
    ]
    assert get_top_matches(queries_df.filter("id = 1"), items_df, seen_df.limit(0)) == [
        (1, 30)
    ]
    assert (
        get_top_matches(queries_df.limit(0), items_df, seen_df)
        == get_top_matches(queries_df, items_df.limit(0), seen_df)
        == []
    )

"""Job that incrementally refreshes recommendations between training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators import merging
from matinee.operators.lookup import join_lookup, anti_join_keys
from matinee.operators.recommender import als
from matinee.operators.recommender.factor_model import (
    TOP_K,
    FactorModel,
    filter_known_movies,
)
from matinee.plans.inputs import load_movie_factors, load_ratings
from matinee.plans.loading import (
    QUARANTINE,
    parse_and_materialize,
    merge_with_quarantine,
)
from matinee.sources.delimited import RATINGS, accepted, get_rejected_rows
from matinee.sources.published import publish_tables, read_table
from matinee.sources.tables import load
from matinee.workspace import materialize, output_folder

__all__ = ["refresh_recommendations"]

_CURRENT_RATINGS = "current_ratings"


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    k: int = TOP_K,
    penalty: float = als.PENALTY,
) -> DataFrame:
    """Recompute factors and recommend unseen movies for users affected by a batch of ratings.

    A user is affected if one of their current ratings, as resolved by `upsert_ratings`, comes from
    the batch. Only movies with a factor vector are used, and the saved model is unchanged. In the
    tables ``current_ratings``, ``user_factors`` and ``recommendations`` at ``output``, only the
    affected users' rows are replaced. Invalid lines go to ``quarantine``. Applying a batch is
    idempotent. Returns the new recommendations.
    """
    output = output_folder(spark, output, "refreshed")
    movie_factors = load_movie_factors(spark, data_dir, model)
    parsed = parse_and_materialize(
        load(spark, data_dir, "rating_lines").drop("delivered_at"), RATINGS
    )
    batch_ratings = accepted(parsed)

    batch_users = _distinct_users(batch_ratings)
    previous_ratings = read_table(spark, output, _CURRENT_RATINGS)
    stored_ratings = _filter_by_users(load_ratings(spark, data_dir), batch_users)
    previous_ratings = (
        None
        if previous_ratings is None
        else _filter_by_users(previous_ratings, batch_users)
    )
    merged_ratings = materialize(
        merging.merge_ratings(stored_ratings, batch_ratings, previous_ratings)
    )
    known_movie_ratings = filter_known_movies(merged_ratings, movie_factors)
    affected_users = _distinct_users(
        known_movie_ratings.filter(col("source") == merging.DELIVERED)
    )
    current_ratings = materialize(_filter_by_users(known_movie_ratings, affected_users))

    user_factors = materialize(als.fold_in(current_ratings, movie_factors, penalty))
    recommendations = materialize(
        FactorModel(user_factors, movie_factors).recommend_all(
            k, current_ratings, rounded=True
        )
    )
    tables = {
        _CURRENT_RATINGS: current_ratings,
        "user_factors": user_factors.withColumn(
            "features", col("features").cast("array<float>")
        ),
        "recommendations": recommendations,
    }
    for name, updates_df in tables.items():
        if (existing_df := read_table(spark, output, name)) is not None:
            tables[name] = updates_df.unionByName(
                anti_join_keys(existing_df, affected_users)
            )
    tables[QUARANTINE] = merge_with_quarantine(
        get_rejected_rows(parsed, RATINGS), output
    )
    publish_tables(spark, output, tables)
    return recommendations


def _distinct_users(ratings: DataFrame) -> DataFrame:
    return materialize(ratings.select("user_id").distinct())


def _filter_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return join_lookup(ratings, users, "user_id", "inner", keys_like=ratings)

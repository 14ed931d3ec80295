"""Rating validation and per-user rating histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, sort_array

from matinee.operators.ordering import first_rows, with_row_numbers

MIN_RATING, MAX_RATING = 1, 5


def is_valid_rating() -> Column:
    """Check that the rating is present and within the valid range; never returns null."""
    return col("rating").isNotNull() & col("rating").between(MIN_RATING, MAX_RATING)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a valid rating. Duplicates are kept."""
    return ratings.filter(is_valid_rating())


def triples(ratings: DataFrame) -> DataFrame:
    """Prepare recommender training data: drop the timestamp and cast the rating to double."""
    return ratings.drop("ts").withColumn("rating", col("rating").cast("double"))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and ``item_id``."""
    return ratings.select("user_id", "item_id").distinct()


def build_item_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's distinct movie ids into an ascending array.

    Pairs are deduplicated across the cluster first, so even the most active user's task
    holds no more than that user's own result row. The metrics use `rated_pairs`.
    """
    item_ids = sort_array(collect_list("item_id")).alias("item_ids")
    return (
        rated_pairs(ratings)
        .groupBy("user_id")
        .agg(count("*").alias("n_items"), item_ids)
    )


def rank_user_ratings(ratings: DataFrame) -> DataFrame:
    """Add a ``position`` column that ranks each user's ratings from highest to lowest."""
    with_sort_key = ratings.withColumn("_worse", -col("rating"))
    ranked = with_row_numbers(
        with_sort_key, ["_worse", "item_id", "line_no"], "position", ["user_id"]
    )
    return ranked.drop("_worse")


def get_top_user_ratings(ratings: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` highest ratings."""
    rows = ratings.select("user_id", "item_id", "rating")
    return first_rows(rows, ["user_id"], [desc("rating"), "item_id"], k)

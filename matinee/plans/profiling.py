"""Jobs that profile the users, the movie catalogue and the rating log.

Strings are compared without normalization. Only ratings from 1 to 5 are used, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from matinee.operators.encoding import dictionary, value_counts
from matinee.operators.movie_data import profiles
from matinee.operators.movie_data.catalogue import with_filled_years, with_titles
from matinee.operators.movie_data.profiles import AS_OF_YEAR
from matinee.operators.movie_data.ratings import rank_user_ratings, build_item_sets
from matinee.plans.inputs import load_ratings
from matinee.sources.tables import load

__all__ = [
    "user_summary",
    "age_distribution",
    "occupation_distribution",
    "occupation_index",
    "movie_summary",
    "release_years",
    "movie_age_distribution",
    "rating_summary",
    "user_rating_values",
    "user_rating_counts",
    "user_item_sets",
    "user_history",
    "movie_rating_stats",
    "ratings_by_occupation_and_movie_age",
    "approx_distinct_counts",
]


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, distinct occupations and distinct zip codes, and list the genders."""
    return profiles.summarize_users(load(spark, data_dir, "user_profiles"))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by reported age, youngest first."""
    return value_counts(
        load(spark, data_dir, "user_profiles"), "age", "n_users"
    ).orderBy("age")


def occupation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by occupation, ranked from least to most frequent."""
    return profiles.rank_values_by_frequency(
        load(spark, data_dir, "user_profiles"), "occupation", "n_users"
    )


def occupation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each occupation a zero-based index for use as a model feature."""
    return dictionary(
        load(spark, data_dir, "user_profiles"),
        "occupation",
        "occupation_index",
        "n_users",
    )


def movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies, movies with a valid year and distinct title terms, and compute the mean year."""
    return profiles.summarize_movies(load(spark, data_dir, "movies"))


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year, plus a copy with missing years imputed with the mean."""
    return with_filled_years(load(spark, data_dir, "movies")).select(
        "item_id", "release_year", "filled_year"
    )


def movie_age_distribution(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF_YEAR
) -> DataFrame:
    """Count movies by their age in the year ``as_of``, imputing missing release years."""
    return profiles.count_movies_by_age(load(spark, data_dir, "movies"), as_of).orderBy(
        "movie_age"
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, range and mean, and the average count per user and per movie."""
    tables = (
        load(spark, data_dir, name) for name in ("ratings", "user_profiles", "movies")
    )
    return profiles.summarize_ratings(*tables)


def user_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by user and rating value."""
    return (
        load_ratings(spark, data_dir)
        .groupBy("user_id", "rating")
        .agg(count("*").alias("times"))
    )


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user, ordered by user ID."""
    return value_counts(load_ratings(spark, data_dir), "user_id", "n_ratings").orderBy(
        "user_id"
    )


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct movies each user rated, used as ground truth for ranking evaluation."""
    return build_item_sets(load_ratings(spark, data_dir))


def user_history(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Rank each user's ratings, highest first, with titles. Optionally filter to ``user_id``."""
    ratings = load_ratings(spark, data_dir).drop("ts")
    if user_id is not None:
        ratings = ratings.filter(col("user_id") == user_id)
    history = with_titles(
        rank_user_ratings(ratings), load(spark, data_dir, "movies"), keys_like=ratings
    )
    return history.select(
        "line_no", "user_id", "position", "item_id", "title", "rating"
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for each movie, including unrated movies."""
    return profiles.ratings_by_movie(
        load_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def ratings_by_occupation_and_movie_age(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF_YEAR
) -> DataFrame:
    """Compute rating counts and mean ratings by occupation and movie age."""
    users = load(spark, data_dir, "user_profiles")
    movies = load(spark, data_dir, "movies")
    return profiles.ratings_by_occupation_and_age(
        load_ratings(spark, data_dir), users, movies, as_of
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinalities that determine the model and feature dictionary sizes."""
    rating_keys = {
        "users": ["user_id"],
        "movies": ["item_id"],
        "pairs": ["user_id", "item_id"],
    }
    user_keys = {"occupations": ["occupation"], "zip_codes": ["zip_code"]}
    return profiles.estimate_distinct(
        load_ratings(spark, data_dir), rating_keys
    ).unionByName(
        profiles.estimate_distinct(load(spark, data_dir, "user_profiles"), user_keys)
    )

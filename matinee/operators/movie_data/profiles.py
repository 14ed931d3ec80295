"""Descriptive statistics of users, movies and ratings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from matinee.functions.text import release_year
from matinee.operators.encoding import value_counts
from matinee.operators.lookup import join_lookup
from matinee.operators.movie_data.catalogue import term_rows, with_filled_years
from matinee.operators.movie_data.ratings import is_valid_rating
from matinee.operators.ordering import with_row_numbers
from matinee.workspace import materialize

# Reference year for computing movie ages.
AS_OF_YEAR = 1998

# 2^16 HyperLogLog buckets give distinct counts a standard error of 0.4%.
_SKETCH_BITS = 16
_SKETCH_GROUPS = 512


def rating_statistics(rating: Column | str = "rating") -> list[Column]:
    """Return aggregate expressions for the count, min, max and mean of non-null ratings."""
    return [
        F.count(rating).alias("n_ratings"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        avg(rating).alias("mean_rating"),
    ]


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def summarize_users(users: DataFrame) -> DataFrame:
    """Return one row with the user count, genders, and distinct occupation and zip code counts."""
    unpivoted = users.unpivot(
        [], ["gender", "occupation", "zip_code"], "field", "value"
    )

    def when_field(field: str, column: str = "value") -> Column:
        return when(col("field") == field, col(column))

    return (
        unpivoted.groupBy("field", "value")
        .count()
        .agg(
            coalesce(F.sum(when_field("gender", "count")), lit(0)).alias("n_users"),
            sort_array(collect_list(when_field("gender"))).alias("genders"),
            F.count(when_field("occupation")).alias("n_occupations"),
            F.count(when_field("zip_code")).alias("n_zip_codes"),
        )
    )


def summarize_movies(movies: DataFrame) -> DataFrame:
    """Return one row with movie, dated movie and distinct title term counts and the mean year."""
    n_terms = row_count(term_rows(movies).select("term").distinct())
    return (
        movies.select(release_year(col("release_date")).alias("year"))
        .agg(
            F.count("*").alias("n_movies"),
            F.count("year").alias("n_dated"),
            avg("year").alias("mean_year"),
        )
        .withColumn("n_terms", n_terms)
    )


def summarize_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return a one-row summary of the ratings.

    Includes valid and skipped counts, the min, max and mean of valid ratings, and the
    average number of ratings per user and per movie.
    """
    count, *other_stats = rating_statistics(when(is_valid_rating(), col("rating")))
    totals = ratings.agg(
        count, count_if(~is_valid_rating()).alias("n_skipped"), *other_stats
    )
    return totals.withColumns(
        {
            "ratings_per_user": try_divide("n_ratings", row_count(users)),
            "ratings_per_movie": try_divide("n_ratings", row_count(movies)),
        }
    )


def rank_values_by_frequency(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return a column's value counts, with a ``position`` by ascending count, then value."""
    return with_row_numbers(
        materialize(value_counts(df, column, count_col)),
        [count_col, column],
        "position",
    )


def count_movies_by_age(movies: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Count movies by age, imputing missing release years with the mean year."""
    by_year = value_counts(with_filled_years(movies), "filled_year", "n_movies")
    age = F.round(as_of - col("filled_year"), 6).alias("movie_age")
    return by_year.groupBy(age).agg(F.sum("n_movies").alias("n_movies"))


def ratings_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the title and rating statistics of every movie in ``ratings`` or ``movies``."""
    per_movie = ratings.groupBy("item_id").agg(
        *rating_statistics(), count_distinct("user_id").alias("n_users")
    )
    return (
        movies.select("item_id", "title")
        .join(per_movie, "item_id", "full")
        .fillna(0, ["n_ratings", "n_users"])
        .select(
            "item_id",
            "title",
            "n_ratings",
            "n_users",
            "min_rating",
            "max_rating",
            "mean_rating",
        )
    )


def ratings_by_occupation_and_age(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, as_of: int = AS_OF_YEAR
) -> DataFrame:
    """Return the rating count, user count and mean rating per occupation and movie age.

    Ratings are pre-aggregated by user and movie age before the join to ``users``. This limits
    even the most active user to one row per release year and avoids a distinct count of users.
    """
    movie_ages = movies.select(
        "item_id", (as_of - release_year(col("release_date"))).alias("movie_age")
    )
    ratings = ratings.select("user_id", "item_id", "rating")
    per_user = (
        join_lookup(ratings, movie_ages, "item_id", "inner", keys_like=ratings)
        .groupBy("user_id", "movie_age")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    return (
        per_user.join(users.select("user_id", "occupation"), "user_id")
        .groupBy("occupation", "movie_age")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_users"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )


def estimate_distinct(df: DataFrame, measures: dict[str, list[str]]) -> DataFrame:
    """Return a distinct count ``estimate`` per named list of columns, ignoring rows with nulls.

    All measures share one scan, and only fixed-size HyperLogLog sketches are shuffled. They
    are merged in two stages so that no task receives a sketch from every partition.
    """

    def build_sketch(columns: list[str]) -> Column:
        all_non_null = reduce(and_, (col(column).isNotNull() for column in columns))
        return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _SKETCH_BITS)

    return (
        df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("_group")
        .agg(*(build_sketch(columns).alias(name) for name, columns in measures.items()))
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in measures)
        )
        .unpivot([], list(measures), "measure", "estimate")
    )

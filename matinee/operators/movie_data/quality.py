"""Data quality rules that rating data should pass before it is used for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from matinee.operators.lookup import join_lookup
from matinee.operators.movie_data.profiles import row_count
from matinee.operators.movie_data.ratings import (
    is_valid_rating,
    rated_pairs,
    filter_valid_ratings,
)
from matinee.workspace import materialize

MIN_RATED_MOVIES = 20

RATING_RULES = (
    "rating_range",
    "missing_time",
    "unknown_user",
    "unknown_movie",
    "repeated_pair",
)
PROFILE_RULES = ("incomplete_profile", "few_ratings")


def has_complete_profile() -> Column:
    """Check that age, gender, occupation and zip code are all populated; never returns null."""
    non_empty = (
        (col("gender") != "") & (col("occupation") != "") & (col("zip_code") != "")
    )
    return col("age").isNotNull() & coalesce(non_empty, lit(False))


def active_users(ratings: DataFrame, min_movies: int = MIN_RATED_MOVIES) -> DataFrame:
    """Return the ids of users with valid ratings for at least ``min_movies`` distinct movies."""
    counts = rated_pairs(filter_valid_ratings(ratings)).groupBy("user_id").count()
    return counts.filter(col("count") >= min_movies).select("user_id")


def filter_eligible_ratings(
    ratings: DataFrame, users: DataFrame, min_movies: int = MIN_RATED_MOVIES
) -> DataFrame:
    """Return the valid ratings of active users with a complete profile."""
    complete_profiles = users.filter(has_complete_profile())
    eligible_users = materialize(
        active_users(ratings, min_movies).join(
            complete_profiles, "user_id", "left_semi"
        )
    )
    valid_ratings = filter_valid_ratings(ratings)
    return join_lookup(
        valid_ratings, eligible_users, "user_id", "inner", keys_like=valid_ratings
    ).select(*ratings.columns)


def violations(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    min_movies: int = MIN_RATED_MOVIES,
) -> DataFrame:
    """Return one row per violated ``rule`` and ``key`` (a rating's line number or a user id)."""
    match_flag = lit(True)
    duplicate_pairs = materialize(
        ratings.groupBy("user_id", "item_id")
        .agg(F.min("line_no").alias("first_line"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    joined = join_lookup(
        ratings,
        users.select("user_id", match_flag.alias("has_user")),
        "user_id",
        keys_like=ratings,
    )
    joined = join_lookup(
        joined,
        movies.select("item_id", match_flag.alias("has_movie")),
        "item_id",
        keys_like=ratings,
    )
    joined = join_lookup(
        joined, duplicate_pairs, ["user_id", "item_id"], keys_like=ratings
    )
    rating_conditions = (
        ~is_valid_rating(),
        col("ts").isNull(),
        col("has_user").isNull(),
        col("has_movie").isNull(),
        col("line_no") > col("first_line"),
    )
    profiles = users.join(
        active_users(ratings, min_movies).withColumn("active", match_flag),
        "user_id",
        "left",
    )
    profile_conditions = (~has_complete_profile(), col("active").isNull())
    return _find_rule_violations(
        joined, "line_no", dict(zip(RATING_RULES, rating_conditions))
    ).unionByName(
        _find_rule_violations(
            profiles, "user_id", dict(zip(PROFILE_RULES, profile_conditions))
        )
    )


def _find_rule_violations(
    df: DataFrame, key_col: str, failure_conditions: dict[str, Column]
) -> DataFrame:
    failed_rule = explode(
        array(
            *(when(condition, rule) for rule, condition in failure_conditions.items())
        )
    )
    return df.select(failed_rule.alias("rule"), col(key_col).alias("key")).dropna(
        subset="rule"
    )


def build_rule_report(
    failures: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Return checked and failed row counts for every rule, including rules with no failures."""
    rules = [*RATING_RULES, *PROFILE_RULES]
    counts = failures.agg(
        *(count_if(col("rule") == rule).alias(rule) for rule in rules)
    )
    is_rating_rule = col("rule").isin(*RATING_RULES)
    n_checked = when(is_rating_rule, row_count(ratings)).otherwise(row_count(users))
    return counts.unpivot([], rules, "rule", "n_failed").select(
        "rule", n_checked.alias("n_checked"), "n_failed"
    )

"""Jobs that validate, filter and upsert rating data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import merging
from matinee.operators.movie_data import quality
from matinee.operators.movie_data.ratings import triples, filter_valid_ratings
from matinee.plans.loading import QUARANTINE, merge_with_quarantine
from matinee.sources import delimited
from matinee.sources.published import publish_tables, read_table
from matinee.sources.tables import load
from matinee.workspace import output_folder

__all__ = [
    "validate_rating_data",
    "rating_triples",
    "eligible_rating_triples",
    "upsert_ratings",
    "upsert_movies",
]


def validate_rating_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_movies: int = quality.MIN_RATED_MOVIES,
) -> DataFrame:
    """Validate ratings and user profiles against the seven data quality rules.

    The ``violations`` table records the rule and key of every failing row. Violations
    do not fail the job, which returns their count per rule.
    """
    ratings, users, movies = (
        load(spark, data_dir, name) for name in ("ratings", "user_profiles", "movies")
    )
    tables = {"violations": quality.violations(ratings, users, movies, min_movies)}
    published = publish_tables(
        spark, output_folder(spark, output, "violations"), tables
    )
    return quality.build_rule_report(published["violations"], ratings, users)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings as (user, movie, rating) triples for recommender training."""
    return triples(filter_valid_ratings(load(spark, data_dir, "ratings")))


def eligible_rating_triples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_movies: int = quality.MIN_RATED_MOVIES,
) -> DataFrame:
    """Write the training ratings of eligible users to the ``triples`` table.

    A user is eligible if their profile is complete and they rated at least ``min_movies`` movies.
    """
    ratings = load(spark, data_dir, "ratings")
    users = load(spark, data_dir, "user_profiles")
    tables = {
        "triples": triples(quality.filter_eligible_ratings(ratings, users, min_movies))
    }
    return publish_tables(spark, output_folder(spark, output, "triples"), tables)[
        "triples"
    ]


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into ``current_ratings``, keeping the latest per user and movie.

    Merges the rating log, the incoming batch and any results previously published at
    ``output``. A late-arriving record never overwrites a newer rating. The ``quarantine``
    table accumulates invalid lines from all batches.
    """
    existing = filter_valid_ratings(load(spark, data_dir, "ratings"))
    lines = load(spark, data_dir, "rating_lines")
    return _upsert(
        existing,
        lines,
        delimited.RATINGS,
        merging.merge_ratings,
        "current_ratings",
        output,
    )


def upsert_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming movies into ``movie_titles``, keeping the last line for each movie.

    Records previously published at ``output`` are included, so replaying a batch cannot
    overwrite a newer one. The ``quarantine`` table accumulates invalid lines from all batches.
    """
    movies = load(spark, data_dir, "movies")
    lines = load(spark, data_dir, "movie_lines")
    return _upsert(
        movies, lines, delimited.MOVIES, merging.merge_movies, "movie_titles", output
    )


def _upsert(
    existing: DataFrame,
    lines: DataFrame,
    line_format: delimited.LineFormat,
    merge_func: Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame],
    table_name: str,
    output: str | None,
) -> DataFrame:
    spark = lines.sparkSession
    output = output_folder(spark, output, table_name)
    parsed = line_format.parse(lines.select("line_no", "line"))
    tables = {
        table_name: merge_func(
            existing, delimited.accepted(parsed), read_table(spark, output, table_name)
        ),
        QUARANTINE: merge_with_quarantine(
            delimited.get_rejected_rows(parsed, line_format), output
        ),
    }
    return publish_tables(spark, output, tables)[table_name].drop("line_no")

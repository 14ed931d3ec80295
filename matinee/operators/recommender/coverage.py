"""Catalogue coverage and genre distribution of recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, zeroifnull

from matinee.operators.stacking import union_all
from matinee.sources.tables import N_GENRES
from matinee.workspace import materialize

WHOLE_CATALOGUE = -1

# Extra group for the share denominators, which include ids missing from the catalogue.
_ALL_IDS_GROUP = -2

_COUNT_COLUMNS = ("n_movies", "n_modelled", "n_recommended", "n_slots", "n_ratings")


def genre_coverage(
    movies: DataFrame,
    movie_factors: DataFrame,
    recommendations: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return coverage metrics for every ``genre``, including empty ones, and `WHOLE_CATALOGUE`.

    Each row counts the genre's movies, those with a factor vector, those recommended at least once,
    their recommendation slots, and their ratings. ``coverage`` is the fraction of the movies that
    are recommended; ``slot_share`` and ``rating_share`` are fractions of all slots and all ratings.
    A ratio is null if its denominator is zero. Counts are pre-aggregated per movie so that
    popular movies do not become hot keys.
    """
    sources = {
        "n_modelled": movie_factors,
        "n_slots": recommendations,
        "n_ratings": ratings,
    }
    per_movie = (
        union_all(
            df.select("item_id", lit(1).alias(name)) for name, df in sources.items()
        )
        .groupBy("item_id")
        .agg(*(count(name).alias(name) for name in sources))
        .join(
            movies.selectExpr("item_id", "genre_flags", "1 AS n_movies"),
            "item_id",
            "full",
        )
        .withColumn("n_recommended", (col("n_slots") > 0).cast("int"))
    )
    is_member = (
        f"CASE genre WHEN {_ALL_IDS_GROUP} THEN true WHEN {WHOLE_CATALOGUE} THEN n_movies = 1 "
        "ELSE get(genre_flags, genre) = 1 END"
    )
    genres = f"explode(filter(sequence({_ALL_IDS_GROUP}, {N_GENRES - 1}), genre -> {is_member}))"
    all_genres = movies.sparkSession.range(_ALL_IDS_GROUP, N_GENRES, 1, 1).selectExpr(
        "int(id) AS genre"
    )
    genre_totals = materialize(
        union_all(
            [per_movie.selectExpr(f"{genres} AS genre", *_COUNT_COLUMNS), all_genres]
        )
        .groupBy("genre")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    grand_totals = genre_totals.filter(col("genre") == _ALL_IDS_GROUP).first()
    return genre_totals.filter(col("genre") != _ALL_IDS_GROUP).withColumns(
        {
            "coverage": try_divide("n_recommended", "n_movies"),
            "slot_share": try_divide("n_slots", lit(grand_totals.n_slots)),
            "rating_share": try_divide("n_ratings", lit(grand_totals.n_ratings)),
        }
    )

"""Feature extraction jobs for movie titles.

Titles are tokenized into words after removing years and other parenthesised single
words. Case and punctuation are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.movie_data import catalogue
from matinee.operators.movie_data.title_similarity import find_similar_titles
from matinee.operators.recommender.factor_model import TOP_K
from matinee.plans.loading import delivery
from matinee.sources.delimited import MOVIE_TITLES, accepted
from matinee.sources.tables import load
from matinee.workspace import materialize

__all__ = [
    "title_tokens",
    "title_vocabulary",
    "title_term_vectors",
    "title_sparse_vectors",
    "new_title_vectors",
    "similar_titles",
]


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize each movie title."""
    return catalogue.with_terms(load(spark, data_dir, "movies")).select(
        "item_id", "clean_title", "terms"
    )


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an uncapped vocabulary with each term's zero-based index and document frequency."""
    return catalogue.vocabulary(load(spark, data_dir, "movies"))


def title_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized bag-of-words vectors, with one row per movie and term."""
    movies = load(spark, data_dir, "movies")
    return catalogue.term_vectors(movies, materialize(catalogue.vocabulary(movies)))


def title_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse bag-of-words vectors for use as model input, with one row per movie."""
    movies = load(spark, data_dir, "movies")
    return catalogue.sparse_vectors(movies, materialize(catalogue.vocabulary(movies)))


def new_title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming titles using the catalogue's vocabulary, without adding new terms to it."""
    known_terms = materialize(
        catalogue.term_rows(load(spark, data_dir, "movies")).select("term").distinct()
    )
    new_titles = accepted(MOVIE_TITLES.parse(delivery(spark, data_dir, "movie_lines")))
    return catalogue.encode_titles(new_titles, "line_no", known_terms)


def similar_titles(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Find the top ``k`` most similar titles for each movie, including unrated movies."""
    return find_similar_titles(load(spark, data_dir, "movies"), k)

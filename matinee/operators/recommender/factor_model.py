"""A matrix factorisation model with prediction and recommendation methods."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee.functions.literals import double_array_literal
from matinee.functions.vectors import dot
from matinee.operators.lookup import (
    Lookup,
    join_lookup,
    join_two_lookups,
    choose_join,
    salted_join,
)
from matinee.operators.ordering import get_top_rows
from matinee.operators.search.neighbours import find_top_k
from matinee.operators.search.shortlists import TARGET_RECALL, find_approximate_top_k
from matinee.sources.published import write_table
from matinee.sources.tables import load
from matinee.workspace import materialize

TOP_K = 10


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors whose dot product estimates a rating.

    ``users`` has ``user_id`` and ``features``; ``movies`` has ``item_id`` and
    ``features``. Both stay distributed. Scores are neither rounded nor clipped,
    and every ranking breaks ties in favour of the smaller movie id.

    Model variants trained together share the two tables and are identified by
    the ``variant_key`` columns. Only `predict` supports multiple variants.
    """

    users: DataFrame
    movies: DataFrame
    variant_key: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load a model from a data folder or a folder written by `save`."""
        return cls(
            load(spark, folder, "user_factors"), load(spark, folder, "movie_factors")
        )

    def save(self, folder: str) -> FactorModel:
        """Write both tables in single precision and return the model as stored."""
        float_features = col("features").cast("array<float>")
        return FactorModel(
            write_table(
                self.users.withColumn("features", float_features),
                folder,
                "user_factors",
            ),
            write_table(
                self.movies.withColumn("features", float_features),
                folder,
                "movie_factors",
            ),
        )

    def as_rows(self) -> DataFrame:
        """Union both tables, with ``side`` ("user" or "movie") and ``id`` as leading columns."""
        users, movies = (
            table.select(
                lit(side).alias("side"), col(key).alias("id"), *table.drop(key).columns
            )
            for side, key, table in (
                ("user", "user_id", self.users),
                ("movie", "item_id", self.movies),
            )
        )
        return users.unionByName(movies)

    def predict(
        self,
        pairs: DataFrame,
        keep_unknown: bool = False,
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add a ``prediction`` column to rows with ``user_id`` and ``item_id``.

        Rows whose user or movie has no vector are dropped, or kept with a null
        prediction if ``keep_unknown`` is set. If ``pairs`` is expensive to scan, pass
        a cheaper DataFrame with the same hot user and movie keys as ``keys_like``.
        """
        movies, users = (
            Lookup(
                table.withColumnRenamed("features", f"_{key}"),
                [*self.variant_key, key],
                join,
            )
            for key, (table, join) in self._lookups.items()
        )
        how = "left" if keep_unknown else "inner"
        scored = join_two_lookups(
            pairs, movies, users, how, pairs if keys_like is None else keys_like
        )
        return scored.select(
            *pairs.columns, dot("_user_id", "_item_id").alias("prediction")
        )

    def for_batch(self, pairs: DataFrame) -> FactorModel:
        """Return an equivalent model for scoring one batch, at a cost suited to the batch size.

        Tables too large to broadcast are filtered to the batch's ids instead of being shuffled.
        """
        if all(join is not salted_join for _, join in self._lookups.values()):
            return self
        movies, users = (
            materialize(
                join_lookup(
                    table, pairs.select(key).distinct(), key, "inner", keys_like=table
                )
            )
            for key, (table, _) in self._lookups.items()
        )
        return FactorModel(users, movies, self.variant_key)

    @cached_property
    def _lookups(self) -> dict[str, tuple[DataFrame, Callable[..., DataFrame]]]:
        """The factor table and join strategy per join key, cached so tables are sized only once."""
        tables = {
            key: table.select(*self.variant_key, key, "features")
            for key, table in (("item_id", self.movies), ("user_id", self.users))
        }
        return {key: (table, choose_join(table)) for key, table in tables.items()}

    def predict_one(self, user_id: int, item_id: int) -> DataFrame:
        """Return one pair with its ``prediction``, or no rows if the user or movie is unknown."""
        movie = self.movies.filter(col("item_id") == item_id)
        pair = with_query_vector(
            movie, get_factor_vector(self.users, "user_id", user_id)
        )
        user_col = lit(user_id).cast("bigint").alias("user_id")
        return pair.select(
            user_col, "item_id", dot("query", "features").alias("prediction")
        )

    def recommend(self, user_id: int, k: int = TOP_K) -> DataFrame:
        """Return a user's top-k movies (``position``, ``item_id``, ``score``); empty if unknown."""
        pairs = with_query_vector(
            self.movies, get_factor_vector(self.users, "user_id", user_id)
        )
        scored = pairs.select("item_id", dot("query", "features").alias("score"))
        return get_top_rows(scored, col("score"), "item_id", k)

    def recommend_all(
        self, k: int = TOP_K, excluded: DataFrame | None = None, rounded: bool = False
    ) -> DataFrame:
        """Return every user's top-k movies as ``user_id``, ``position``, ``item_id``, ``score``.

        ``excluded`` holds distinct (``user_id``, ``item_id``) pairs of known movies to skip.
        With ``rounded``, scores that are equal to nine decimal places count as ties.
        """
        if excluded is not None:
            excluded = excluded.selectExpr("user_id AS id", "item_id AS match_id")
        users = self._user_vectors()
        movies = self._movie_vectors()
        matches = find_top_k(users, movies, k, rounded=rounded, excluded=excluded)
        return matches.toDF("user_id", "position", "item_id", "score")

    def recommend_all_approximately(
        self, k: int = TOP_K, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Approximate `recommend_all` at a lower cost, targeting the given ``recall``."""
        matches = find_approximate_top_k(
            self._user_vectors(), self._movie_vectors(), k, recall=recall
        )
        return matches.toDF("user_id", "position", "item_id", "score")

    def _user_vectors(self) -> DataFrame:
        return self.users.selectExpr("user_id AS id", "features")

    def _movie_vectors(self) -> DataFrame:
        return self.movies.selectExpr("item_id AS id", "features")


def filter_known_movies(ratings: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Keep only ratings of movies that have a factor vector."""
    return join_lookup(
        ratings, movie_factors.select("item_id"), "item_id", "inner", keys_like=ratings
    )


def get_factor_vector(
    factors: DataFrame, key: str, entity_id: int
) -> list[float] | None:
    """Return the factor vector of one user or movie, or ``None`` if it is not found."""
    rows = factors.filter(col(key) == entity_id).select("features").collect()
    return rows[0].features if rows else None


def with_query_vector(factors: DataFrame, query: list[float] | None) -> DataFrame:
    """Add the ``query`` vector as a literal column, or return no rows if it is ``None``."""
    return factors.filter(lit(query is not None)).withColumn(
        "query", double_array_literal(query or ())
    )

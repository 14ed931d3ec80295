"""Loaders for the cleaned inputs shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.classifier.pages import prepare_training_data, to_points
from matinee.operators.movie_data.ratings import filter_valid_ratings
from matinee.operators.recommender.factor_model import FactorModel
from matinee.sources.published import get_current_version
from matinee.sources.tables import load


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings (1 to 5) without deduplicating them."""
    return filter_valid_ratings(load(spark, data_dir, "ratings"))


def load_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> FactorModel:
    """Load the latest model published at ``model_path``, or from ``data_dir`` if it is omitted."""
    return FactorModel.load(spark, _model_folder(spark, data_dir, model_path))


def load_movie_factors(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Load only the movie factors of the model that `load_model` would return."""
    return load(spark, _model_folder(spark, data_dir, model_path), "movie_factors")


def resolve_published_model(spark: SparkSession, model_path: str) -> str:
    """Return the directory of the latest version published at ``model_path``, which must exist."""
    version = get_current_version(spark, model_path)
    if version is None:
        raise FileNotFoundError(f"no model has been published at {model_path}")
    return version.folder


def _model_folder(spark: SparkSession, data_dir: str, model_path: str | None) -> str:
    return (
        data_dir if model_path is None else resolve_published_model(spark, model_path)
    )


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``labeled_pages`` table as labelled points."""
    return to_points(load(spark, data_dir, "labeled_pages"))


def load_training_points(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the labelled points with any ``extra_columns``, materialized for multiple passes."""
    return prepare_training_data(load_points(spark, data_dir), *extra_columns)

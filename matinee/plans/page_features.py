"""Jobs that build and summarize web page features.

Quotes are stripped, pages that are not labelled 0 or 1 are skipped, and feature values
that are not finite numbers are replaced with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from matinee.operators.classifier import pages
from matinee.operators.classifier.classification_quality import compute_curve_areas
from matinee.operators.classifier.scaling import Scaler
from matinee.operators.classifier.tree import BINS
from matinee.operators.encoding import one_hot
from matinee.operators.lookup import join_lookup
from matinee.plans.inputs import load_points, load_training_points
from matinee.sources.tables import load
from matinee.workspace import materialize

__all__ = [
    "labeled_points",
    "category_index",
    "category_feature_vectors",
    "feature_summary",
    "standardized_features",
    "approx_feature_quantiles",
    "feature_curve_areas",
]


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled page's label and features, with a non-negative copy for naive Bayes."""
    points = load_points(spark, data_dir)
    with_vector = points.withColumn("features", pages.feature_vector(points))
    return pages.clamp_negatives(with_vector).select(
        "line_no",
        "label",
        "features",
        pages.feature_vector(points).alias("nonnegative_features"),
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-based category index from all pages, including unlabelled ones."""
    raw_pages = load(spark, data_dir, "labeled_pages")
    return pages.build_category_dictionary(
        raw_pages.select(pages.clean_category().alias("category"))
    )


def category_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each labelled page's one-hot category and numeric features into one vector.

    Categories are indexed in code point order, so the vector layout is deterministic.
    """
    raw_pages = load(spark, data_dir, "labeled_pages")
    labelled_pages = pages.get_labelled_pages(raw_pages)
    category_lookup = materialize(
        pages.build_category_dictionary(labelled_pages).drop("n_rows")
    )
    points = join_lookup(
        pages.to_points(raw_pages),
        category_lookup,
        "category",
        "inner",
        keys_like=labelled_pages,
    )
    vector = concat(
        one_hot(col("category_index"), category_lookup.count()),
        pages.feature_vector(points),
    )
    return points.select("line_no", "label", "category", vector.alias("features"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature: count, mean, sample variance, range, non-zero count and norms."""
    return pages.summarize_features(load_points(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every feature to mean 0 and sample variance 1. Constant features become 0."""
    points = load_training_points(spark, data_dir, "line_no")
    return points.select(
        "line_no", "label", Scaler.fit(points).vector().alias("features")
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each feature, without a full sort."""
    return pages.feature_quantiles(load_points(spark, data_dir), bins)


def feature_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PR AUC and ROC AUC for univariate feature screening."""
    points = load_points(spark, data_dir)
    scored = pages.unpivot_features(points, "label").withColumnRenamed("value", "score")
    areas = pages.with_feature_names(
        compute_curve_areas(scored, "slot"), pages.feature_columns(points)
    )
    return areas.select("feature", "n_thresholds", "area_pr", "area_roc")

"""Convert raw page records to labelled points and compute feature statistics.

*Points* are rows with an integer ``label`` and one double column per feature,
named ``f0``, ``f1`` and so on.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    transform,
    var_samp,
    when,
)

from matinee.functions.numbers import finite_numbers
from matinee.functions.text import strip_quotes
from matinee.operators.encoding import dictionary
from matinee.sources.delimited import MISSING
from matinee.workspace import materialize, spread


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in df.columns if re.fullmatch(r"f\d+", name)]


def clean_category() -> Column:
    """Strip quotes from the category and replace nulls with the missing-value marker."""
    return coalesce(strip_quotes(col("category")), lit(MISSING))


def clean_features(pages: DataFrame) -> DataFrame:
    """Parse the raw feature values, replacing anything that is not a finite number with 0."""
    names = feature_columns(pages)
    parsed = finite_numbers(transform(expr(f"array({', '.join(names)})"), strip_quotes))
    other_cols = pages.drop(*names).columns
    return pages.select(*other_cols, parsed.alias("_numbers")).selectExpr(
        *other_cols,
        *(f"coalesce(get(_numbers, {i}), 0D) AS {c}" for i, c in enumerate(names)),
    )


def get_labelled_pages(pages: DataFrame) -> DataFrame:
    """Filter to pages labelled 0 or 1 and clean the label and category. Features stay raw."""
    label = strip_quotes(col("label"))
    return (
        pages.drop("url", "page_ref", "body")
        .filter(label.isin("0", "1"))
        .withColumns(
            {"label": when(label == "1", 1).otherwise(0), "category": clean_category()}
        )
    )


def to_points(pages: DataFrame) -> DataFrame:
    """Convert the labelled pages to points."""
    return clean_features(spread(get_labelled_pages(pages)))


def prepare_training_data(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the label, features and ``extra_cols`` to avoid reparsing on each pass."""
    return materialize(points.select(*extra_cols, "label", *feature_columns(points)))


def clamp_negatives(points: DataFrame) -> DataFrame:
    """Replace negative feature values with 0."""
    names = feature_columns(points)
    return points.selectExpr(
        *points.drop(*names).columns, *(f"greatest({c}, 0D) AS {c}" for c in names)
    )


def feature_vector(points: DataFrame) -> Column:
    """Assemble the feature columns into a single array column."""
    return expr(f"array({', '.join(feature_columns(points))})")


def build_category_dictionary(pages: DataFrame) -> DataFrame:
    """Map each cleaned ``category`` to its ``category_index`` (code point order) and ``n_rows``."""
    indexed = dictionary(pages, "category", "category_index", "n_rows")
    return indexed.withColumn("category_index", col("category_index").cast("int"))


def unpivot_features(points: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per point and feature, with ``id_cols``, ``slot`` and ``value``."""
    return points.select(
        *id_cols, posexplode(feature_vector(points)).alias("slot", "value")
    )


def with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``slot`` index column with the corresponding ``feature`` name."""
    feature = get(lit(list(names)), col("slot"))
    return df.withColumn("slot", feature).withColumnRenamed("slot", "feature")


def summarize_features(points: DataFrame, *group_cols: str) -> DataFrame:
    """Compute count, mean, sample variance, range, non-zeros and norms per feature and group."""
    value = col("value")
    has_variance = F.min(value) < F.max(value)
    summary = (
        unpivot_features(points, *group_cols)
        .groupBy(*group_cols, "slot")
        .agg(
            count("*").alias("n_rows"),
            avg(value).alias("mean"),
            when(has_variance, var_samp(value)).otherwise(0.0).alias("variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            count_if(value != 0).alias("n_nonzero"),
            F.sum(F.abs(value)).alias("norm_l1"),
            sqrt(F.sum(value * value)).alias("norm_l2"),
        )
    )
    return with_feature_names(summary, feature_columns(points))


def feature_quantiles(
    points: DataFrame, n_bins: int, relative_error: float = 0.001
) -> DataFrame:
    """Compute equal-frequency bin boundaries per feature, within ``relative_error`` in rank."""
    probabilities = [i / n_bins for i in range(1, n_bins)]
    quantiles = percentile_approx("value", probabilities, int(1 / relative_error))
    per_feature = unpivot_features(points).groupBy("slot").agg(quantiles.alias("cuts"))
    cuts_df = per_feature.select("slot", posexplode("cuts").alias("cut", "value"))
    return with_feature_names(
        cuts_df.withColumn("cut", col("cut") + 1), feature_columns(points)
    )

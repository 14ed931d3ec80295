"""Multinomial naive Bayes. Features are treated as counts, so negative values are clamped to 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    log,
    struct,
    transform,
)

from matinee.functions.literals import sql_double
from matinee.operators.classifier.pages import clamp_negatives, feature_columns

SMOOTHING = 1.0


def fit(points: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Fit the model and return its ``label``, ``n_rows``, ``log_prior`` and ``log_weights``."""
    feature_cols = feature_columns(points)
    feature_sums = expr(f"array({', '.join(f'sum({name})' for name in feature_cols)})")
    label_stats = (
        clamp_negatives(points)
        .groupBy("label")
        .agg(count("*").alias("n_rows"), feature_sums.alias("sums"))
    )
    stats_with_total = label_stats.agg(
        collect_list(struct("label", "n_rows", "sums")).alias("labels"),
        F.sum(col("n_rows") + smoothing).alias("all_rows"),
    ).select(inline("labels"), "all_rows")
    denominator = aggregate(
        "sums", lit(smoothing * len(feature_cols)), lambda acc, x: acc + x
    )
    return stats_with_total.select(
        "label",
        "n_rows",
        log((col("n_rows") + smoothing) / col("all_rows")).alias("log_prior"),
        transform("sums", lambda x: log((x + smoothing) / denominator)).alias(
            "log_weights"
        ),
    )


def prediction(model: DataFrame, features: Sequence[str]) -> Column:
    """Return the most likely label, given a model table of at most two rows. Ties predict 0."""
    rows_by_label = {row.label: row for row in model.collect()}
    if len(rows_by_label) < 2:
        return lit(next(iter(rows_by_label), 0))

    def log_likelihood(row: Row) -> str:
        terms = (
            f"greatest({name}, 0D) * {sql_double(weight)}"
            for name, weight in zip(features, row.log_weights)
        )
        return " + ".join([*terms, sql_double(row.log_prior)])

    return expr(
        f"int({log_likelihood(rows_by_label[1])} > {log_likelihood(rows_by_label[0])})"
    )

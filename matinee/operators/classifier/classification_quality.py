"""Binary classification metrics: accuracy and area under the precision-recall and ROC curves.

The precision-recall curve starts at recall 0 and precision 1. Both areas are null
unless both classes are present.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from matinee.operators.ordering import with_running_totals
from matinee.workspace import materialize

# Each cell of the confusion matrix as (prediction, label).
_OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

REPORT_COLUMNS = (*_OUTCOMES, "accuracy", "area_pr", "area_roc")


def evaluate_predictions(
    points: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Compute the confusion matrix, accuracy, PR AUC and ROC AUC per ``model`` in one pass.

    Predictions are 0 or 1, so each curve has a single point between its endpoints. The
    result also includes ``n_rows``, ``n_positive`` and ``n_correct``.
    """
    predictions_df = points.select(
        "label",
        *(
            prediction.alias(f"p{i}")
            for i, prediction in enumerate(predictions.values())
        ),
    )
    confusion_matrices = (
        struct(
            lit(model).alias("model"),
            *(
                expr(f"count_if(p{i} = {predicted} AND label = {actual}) AS {cell}")
                for cell, (predicted, actual) in _OUTCOMES.items()
            ),
        )
        for i, model in enumerate(predictions)
    )
    metrics_df = (
        predictions_df.agg(array(*confusion_matrices).alias("matrices"))
        .select(inline("matrices"))
        .selectExpr(
            "*",
            "tp + fp + fn + tn AS n_rows",
            "tp + fn AS n_positive",
            "tp + tn AS n_correct",
            "try_divide(tp, tp + fn) AS recall",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
            "try_divide(fp, fp + tn) AS fallout",
        )
    )
    area_pr = "(recall * (1 + precision) + (1 - recall) * (precision + n_positive / n_rows)) / 2"
    return metrics_df.selectExpr(
        "* EXCEPT (recall, precision, fallout)",
        "try_divide(n_correct, n_rows) AS accuracy",
        f"IF(fallout IS NULL, NULL, {area_pr}) AS area_pr",
        "(1 + recall - fallout) / 2 AS area_roc",
    )


def compute_curve_areas(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact PR AUC and ROC AUC per group from ``label`` and a continuous ``score``.

    Every distinct score is used as a threshold, with no binning. The result also includes
    ``n_rows``, ``n_positive`` and ``n_thresholds``.
    """
    thresholds = materialize(
        scored_df.groupBy(*group_cols, (0.0 - col("score")).alias("depth")).agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
    )
    curve = with_running_totals(
        thresholds,
        ["depth"],
        {"tp": col("positives"), "fp": col("negatives")},
        group_cols,
    )
    prev_precision = (
        "coalesce(try_divide(tp - positives, tp + fp - positives - negatives), 1D)"
    )
    sums = curve.groupBy(*group_cols).agg(
        count("*").alias("n_thresholds"),
        expr("coalesce(sum(positives), 0) AS n_positive"),
        expr("coalesce(sum(negatives), 0) AS n_negative"),
        expr(f"sum(positives * (tp / (tp + fp) + {prev_precision}) / 2) AS under_pr"),
        expr("sum(negatives * (tp - positives / 2)) AS under_roc"),
    )
    return sums.selectExpr(
        *group_cols,
        "n_positive + n_negative AS n_rows",
        "n_positive",
        "n_thresholds",
        "IF(n_negative > 0, try_divide(under_pr, n_positive), NULL) AS area_pr",
        "try_divide(under_roc, double(n_positive) * n_negative) AS area_roc",
    )

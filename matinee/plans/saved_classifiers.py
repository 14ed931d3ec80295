"""Jobs that save page classifiers and use saved classifiers to score incoming pages.

``model`` is the path where the classifiers are published. Inference reads only that path and
``page_lines``. Each classifier stores the number of numeric features it was trained on, and lines
with a mismatched field count go to the ``quarantine`` table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators.classifier.categories import CategoryModel
from matinee.operators.classifier.classification_quality import (
    REPORT_COLUMNS,
    evaluate_predictions,
)
from matinee.operators.classifier.linear import STEPS
from matinee.operators.classifier.pages import (
    clean_category,
    clean_features,
    get_labelled_pages,
)
from matinee.operators.classifier.suite import ClassifierSuite
from matinee.operators.classifier.tree import DEPTH
from matinee.plans.inputs import resolve_published_model, load_training_points
from matinee.plans.loading import QUARANTINE, delivery, parse_and_materialize
from matinee.sources.delimited import accepted, raw_page_format, get_rejected_rows
from matinee.sources.published import publish_tables
from matinee.sources.tables import table_path
from matinee.workspace import materialize, output_folder

__all__ = [
    "apply_saved_category_model",
    "predict_with_category_model",
    "apply_saved_classifiers",
    "predict_with_classifiers",
]

CATEGORY_MODEL = "category_model"
PREDICTIONS = "predictions"

log = logging.getLogger(__name__)


def apply_saved_category_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    steps: int = STEPS,
) -> DataFrame:
    """Fit a classifier on numeric features and categories, save it, and score incoming pages.

    Its categories, scaling parameters and weights are saved in one table. See
    `predict_with_category_model` for the scoring step.
    """
    model = output_folder(spark, model, "category-model")
    classifier = CategoryModel.fit(
        load_training_points(spark, data_dir, "category"), steps
    )
    publish_tables(spark, model, {CATEGORY_MODEL: classifier.as_table()})
    return predict_with_category_model(spark, data_dir, model, output)


def predict_with_category_model(
    spark: SparkSession, data_dir: str, model: str, output: str | None = None
) -> DataFrame:
    """Classify incoming pages with a saved category model and write the ``predictions`` table.

    Categories not seen during training are flagged and one-hot encoded as all zeros.
    """
    classifier = CategoryModel.from_table(
        _snapshot_reader(spark, model)(CATEGORY_MODEL)
    )
    pages, rejected_df = _parse_incoming_pages(
        spark, data_dir, len(classifier.measurements.weights)
    )
    predictions = classifier.classify(clean_features(pages), keys_like=pages).select(
        "line_no", "category", "is_unseen", "probability", "prediction"
    )
    return _publish(spark, output, {PREDICTIONS: predictions, QUARANTINE: rejected_df})[
        PREDICTIONS
    ]


def apply_saved_classifiers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    steps: int = STEPS,
    depth: int = DEPTH,
) -> DataFrame:
    """Fit all four classifiers on the numeric features, save them, and score incoming pages.

    Each classifier is saved as one table. See `predict_with_classifiers` for the scoring step.
    """
    model = output_folder(spark, model, "classifiers")
    suite = ClassifierSuite.fit(load_training_points(spark, data_dir), steps, depth)
    publish_tables(spark, model, suite.as_tables())
    return predict_with_classifiers(spark, data_dir, model, output)


def predict_with_classifiers(
    spark: SparkSession, data_dir: str, model: str, output: str | None = None
) -> DataFrame:
    """Classify incoming pages with the four saved classifiers and write the ``predictions`` table.

    Each row includes the page's decision path through the tree. Each classifier is evaluated on
    the incoming pages labelled 0 or 1, and its metrics are written to ``quality`` and logged.
    """
    suite = ClassifierSuite.from_tables(_snapshot_reader(spark, model))
    pages, rejected_df = _parse_incoming_pages(spark, data_dir, len(suite.features))
    prediction_cols = suite.predictions()
    scored = materialize(
        clean_features(pages)
        .withColumns(prediction_cols)
        .select(
            "line_no",
            "category",
            "label",
            *prediction_cols,
            suite.tree.path().alias("path"),
        )
    )
    path_exprs = "path.features AS path_features", "path.thresholds AS path_thresholds"
    metrics = evaluate_predictions(
        get_labelled_pages(scored), {name: col(name) for name in prediction_cols}
    )
    tables = {
        PREDICTIONS: scored.selectExpr("line_no", *prediction_cols, *path_exprs),
        "quality": metrics.select("model", "n_rows", *REPORT_COLUMNS),
        QUARANTINE: rejected_df,
    }
    published = _publish(spark, output, tables)
    for row in (
        published["quality"]
        .select("model", "accuracy", "area_pr", "area_roc")
        .collect()
    ):
        log.info("%s: accuracy %s, precision-recall area %s, ROC area %s", *row)
    return published[PREDICTIONS]


def _snapshot_reader(spark: SparkSession, model: str) -> Callable[[str], DataFrame]:
    """Return a table reader pinned to the current model version, even if a new one is published."""
    folder = resolve_published_model(spark, model)
    return lambda name: spark.read.parquet(table_path(folder, name))


def _parse_incoming_pages(
    spark: SparkSession, data_dir: str, n_features: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pages with ``n_features`` features (categories cleaned) and the rejected rows."""
    line_format = raw_page_format(n_features)
    parsed = parse_and_materialize(delivery(spark, data_dir, "page_lines"), line_format)
    return accepted(parsed).withColumn("category", clean_category()), get_rejected_rows(
        parsed, line_format
    )


def _publish(
    spark: SparkSession, output: str | None, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    return publish_tables(spark, output_folder(spark, output, PREDICTIONS), tables)

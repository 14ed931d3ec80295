"""Jobs that train and evaluate web page classifiers.

Metrics are computed on the training set unless a job states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from matinee.functions.literals import double_array_literal
from matinee.operators.classifier import bayes, linear, newton
from matinee.operators.classifier.classification_quality import (
    REPORT_COLUMNS,
    compute_curve_areas,
    evaluate_predictions,
)
from matinee.operators.classifier.linear import LOGISTIC, STEPS, SVM
from matinee.operators.classifier.pages import clean_features, feature_columns
from matinee.operators.classifier.scaling import Scaler
from matinee.operators.classifier.suite import (
    DECISION_TREE,
    NAIVE_BAYES,
    ClassifierSuite,
)
from matinee.operators.classifier.tree import DEPTH, Tree
from matinee.operators.splits import N_FOLDS
from matinee.operators.stacking import union_all
from matinee.plans.inputs import load_training_points
from matinee.plans.loading import QUARANTINE, delivery
from matinee.sources.delimited import accepted, raw_page_format, get_rejected_rows
from matinee.sources.published import publish_tables
from matinee.workspace import materialize, output_folder, run_concurrently

__all__ = [
    "logistic_regression",
    "linear_svm",
    "naive_bayes",
    "decision_tree",
    "converged_linear_models",
    "compare_linear_models",
    "naive_bayes_metrics",
    "decision_tree_metrics",
    "classifier_comparison_run",
    "logistic_curve_areas",
    "logistic_cross_validation",
    "score_new_pages",
]

# Round scores before comparing them so that floating-point summation order cannot
# split tied scores into separate thresholds.
_SCORE_DECIMALS = 9


def logistic_regression(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Fit logistic regression to the unscaled features with a few gradient descent steps."""
    return _gradient_descent_report(
        load_training_points(spark, data_dir), LOGISTIC, steps
    )


def linear_svm(spark: SparkSession, data_dir: str, steps: int = STEPS) -> DataFrame:
    """Fit a hinge-loss classifier to the unscaled features with a few gradient descent steps."""
    return _gradient_descent_report(load_training_points(spark, data_dir), SVM, steps)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes and return its parameters and correct prediction count per label."""
    points = load_training_points(spark, data_dir)
    model = materialize(bayes.fit(points))
    is_correct = bayes.prediction(model, feature_columns(points)) == col("label")
    return model.join(
        points.groupBy("label").agg(count_if(is_correct).alias("n_correct")), "label"
    )


def decision_tree(spark: SparkSession, data_dir: str, depth: int = DEPTH) -> DataFrame:
    """Fit an entropy-based decision tree and list its nodes; node n has children 2n and 2n + 1."""
    points = load_training_points(spark, data_dir)
    return Tree.fit(points, depth).describe(points)


def converged_linear_models(
    spark: SparkSession, data_dir: str, penalty: float = newton.PENALTY
) -> DataFrame:
    """Fit both linear models to convergence on standardised features, with an intercept.

    Use this for a better fit when a few gradient descent steps are not enough.
    """
    points = load_training_points(spark, data_dir)
    scaler = Scaler.fit(points)
    losses = (LOGISTIC, SVM)
    models = newton.fit_newton(points, scaler, losses, penalty)
    return union_all(
        newton.describe(points, model, loss, penalty)
        for loss, model in zip(losses, models)
    )


def compare_linear_models(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Compare logistic regression and the linear SVM by accuracy, PR AUC and ROC AUC."""
    points = load_training_points(spark, data_dir)
    logistic, svm = linear.fit_unscaled(points, (LOGISTIC, SVM), steps)
    predictions = {LOGISTIC: logistic.prediction(), SVM: svm.prediction()}
    return evaluate_predictions(points, predictions).select("model", *REPORT_COLUMNS)


def naive_bayes_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, accuracy, PR AUC and ROC AUC of naive Bayes."""
    points = load_training_points(spark, data_dir)
    prediction = bayes.prediction(bayes.fit(points), feature_columns(points))
    return evaluate_predictions(points, {NAIVE_BAYES: prediction}).select(
        *REPORT_COLUMNS
    )


def decision_tree_metrics(
    spark: SparkSession, data_dir: str, depth: int = DEPTH
) -> DataFrame:
    """Return the confusion matrix, accuracy, PR AUC and ROC AUC of the decision tree."""
    points = load_training_points(spark, data_dir)
    predictions = {DECISION_TREE: Tree.fit(points, depth).prediction()}
    return evaluate_predictions(points, predictions).select(
        "n_rows", "n_positive", *REPORT_COLUMNS
    )


def classifier_comparison_run(
    spark: SparkSession,
    data_dir: str,
    steps: int = STEPS,
    depth: int = DEPTH,
    model: str | None = None,
) -> DataFrame:
    """Clean the pages once, fit all four classifiers, and compare their metrics.

    If a ``model`` path is given, also save the classifiers there for `predict_with_classifiers`.
    """
    points = load_training_points(spark, data_dir)
    suite = ClassifierSuite.fit(points, steps, depth)
    if model:
        publish_tables(spark, model, suite.as_tables())
    return evaluate_predictions(points, suite.predictions()).select(
        "model", "n_rows", *REPORT_COLUMNS
    )


def logistic_curve_areas(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Compute the scaled logistic model's PR AUC and ROC AUC over all score thresholds."""
    points = load_training_points(spark, data_dir)
    score = F.round(linear.fit_scaled_logistic(points, steps).margin(), _SCORE_DECIMALS)
    return compute_curve_areas(points.select("label", score.alias("score"))).drop(
        "n_thresholds"
    )


def logistic_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, steps: int = STEPS
) -> DataFrame:
    """Estimate the scaled logistic model's accuracy with k-fold cross-validation.

    Each fold is evaluated with a scaler and weights fitted on the other folds only.
    """
    return linear.cross_validate(
        load_training_points(spark, data_dir, "line_no"), n_folds, steps
    )


def score_new_pages(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = STEPS
) -> DataFrame:
    """Score incoming pages with the scaled logistic model and write the ``predictions`` table.

    The model is trained on the labelled pages only. Incoming lines with the wrong number
    of fields are written to the ``quarantine`` table.
    """
    line_format = raw_page_format()
    model, parsed = run_concurrently(
        spark,
        lambda: linear.fit_scaled_logistic(
            load_training_points(spark, data_dir), steps
        ),
        lambda: materialize(line_format.parse(delivery(spark, data_dir, "page_lines"))),
    )
    new_pages = clean_features(accepted(parsed))
    scored = linear.with_probability(new_pages, model).select(
        "line_no", "probability", "prediction"
    )
    tables = {"predictions": scored, QUARANTINE: get_rejected_rows(parsed, line_format)}
    return publish_tables(spark, output_folder(spark, output, "predictions"), tables)[
        "predictions"
    ]


def _gradient_descent_report(points: DataFrame, loss: str, steps: int) -> DataFrame:
    (model,) = linear.fit_unscaled(points, [loss], steps)
    return evaluate_predictions(points, {loss: model.prediction()}).select(
        "n_rows",
        lit(model.n_steps).alias("n_steps"),
        double_array_literal(model.weights).alias("weights"),
        "n_correct",
        "accuracy",
    )

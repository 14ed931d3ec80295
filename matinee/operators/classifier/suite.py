"""Four classifiers on unscaled features that are fitted, stored and applied together."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from matinee.operators.classifier import bayes, linear
from matinee.operators.classifier.linear import LOGISTIC, STEPS, SVM, LinearModel
from matinee.operators.classifier.tree import DEPTH, Tree
from matinee.workspace import materialize, run_concurrently

NAIVE_BAYES = "naive_bayes"
DECISION_TREE = "decision_tree"


@dataclass(frozen=True)
class ClassifierSuite:
    """Fitted logistic regression, linear SVM, naive Bayes and decision tree models."""

    logistic: LinearModel
    svm: LinearModel
    naive_bayes: DataFrame
    tree: Tree

    @classmethod
    def fit(
        cls, points: DataFrame, steps: int = STEPS, max_depth: int = DEPTH
    ) -> ClassifierSuite:
        """Fit all four classifiers concurrently on materialized points."""
        linear_models, *other_models = run_concurrently(
            points.sparkSession,
            lambda: linear.fit_unscaled(points, (LOGISTIC, SVM), steps),
            lambda: materialize(bayes.fit(points)),
            lambda: Tree.fit(points, max_depth),
        )
        return cls(*linear_models, *other_models)

    @classmethod
    def from_tables(cls, read_table: Callable[[str], DataFrame]) -> ClassifierSuite:
        """Load the suite from `as_tables` results, using a function that reads a table by name."""
        linear_models = (
            LinearModel.from_table(read_table(name)) for name in (LOGISTIC, SVM)
        )
        return cls(
            *linear_models,
            read_table(NAIVE_BAYES),
            Tree.from_table(read_table(DECISION_TREE)),
        )

    def as_tables(self) -> dict[str, DataFrame]:
        """Return each classifier as a small DataFrame, keyed by model name."""
        spark = self.naive_bayes.sparkSession
        return {
            LOGISTIC: self.logistic.as_table(spark),
            SVM: self.svm.as_table(spark),
            NAIVE_BAYES: self.naive_bayes,
            DECISION_TREE: self.tree.as_table(spark),
        }

    @property
    def features(self) -> list[str]:
        """The names of the feature columns used by the classifiers."""
        return list(self.logistic.scaler.features)

    def predictions(self) -> dict[str, Column]:
        """Return each classifier's 0/1 prediction column, keyed by model name."""
        return {
            LOGISTIC: self.logistic.prediction(),
            SVM: self.svm.prediction(),
            NAIVE_BAYES: bayes.prediction(self.naive_bayes, self.features),
            DECISION_TREE: self.tree.prediction(),
        }

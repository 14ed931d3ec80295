"""Standardise features to zero mean and unit sample variance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import explode, expr, lit

from matinee.functions.literals import sql_double
from matinee.operators.classifier.pages import feature_columns, summarize_features


@dataclass(frozen=True, eq=False)
class Scaler:
    """The means and sample variances of ``features``, computed from ``n_rows`` training points.

    A constant feature is scaled to 0.
    """

    features: Sequence[str]
    n_rows: int
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame) -> Scaler:
        """Compute the feature means and variances in one pass."""
        return cls._from_summary(
            feature_columns(points), summarize_features(points).collect()
        )

    @classmethod
    def fit_without_each(cls, points: DataFrame, folds: Sequence[int]) -> list[Scaler]:
        """Fit one scaler per held-out ``fold`` on the remaining folds, all in one pass."""
        exploded_df = points.withColumn("left_out", explode(lit(list(folds))))
        summary = summarize_features(
            exploded_df.filter("fold != left_out"), "left_out"
        ).collect()
        names = feature_columns(points)
        return [
            cls._from_summary(names, (row for row in summary if row.left_out == fold))
            for fold in folds
        ]

    @classmethod
    def identity(cls, points: DataFrame) -> Scaler:
        """Return a scaler that leaves the features unchanged."""
        names = feature_columns(points)
        return cls(names, 0, np.zeros(len(names)), np.ones(len(names)))

    @classmethod
    def _from_summary(cls, names: Sequence[str], summary: Iterable[Row]) -> Scaler:
        stats = {row.feature: row for row in summary}
        if not stats:
            return cls(names, 0, np.zeros(len(names)), np.zeros(len(names)))
        means, variances = np.array(
            [(stats[name].mean, stats[name].variance) for name in names]
        ).T
        return cls(names, stats[names[0]].n_rows, means, variances)

    @property
    def factors(self) -> np.ndarray:
        """The scale factor of each centred feature: 1 / standard deviation, or 0 if constant."""
        std_devs = np.sqrt(self.variances)
        return np.divide(1.0, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)

    def vector(self) -> Column:
        """Return the standardised features as a single array column."""
        terms = (
            f"({name} - {sql_double(mean)}) * {sql_double(factor)} + 0D"
            for name, mean, factor in zip(self.features, self.means, self.factors)
        )
        return expr(f"array({', '.join(terms)})")

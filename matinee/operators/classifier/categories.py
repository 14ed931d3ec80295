"""Logistic regression on standardised numeric features and a standardised one-hot category.

Category cardinality is unbounded, so the category weights stay in a DataFrame that is joined
to the input. The one-hot vectors are never built: each slot's mean and variance are derived
from its category's relative frequency, and its gradient from that category's residuals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, zeroifnull

from matinee.functions.literals import sql_double
from matinee.functions.numbers import above, sigmoid
from matinee.operators.classifier.linear import (
    LOGISTIC,
    STEPS,
    LinearModel,
    ModelSpec,
    has_converged,
    sum_residuals,
)
from matinee.operators.classifier.scaling import Scaler
from matinee.operators.lookup import join_lookup, choose_join
from matinee.operators.stacking import union_all
from matinee.workspace import materialize, run_concurrently

_SLOT_COLUMNS = ("category", "mean", "variance", "weight")

# The scale factor of a centred one-hot slot, and the margin added for rows in its category.
_SCALE_FACTOR = "IF(variance > 0, 1 / sqrt(variance), 0D)"
_SCALED_WEIGHT = f"weight * {_SCALE_FACTOR}"

# After a gradient step, the slot weights are a linear combination of these three columns.
_DIRECTIONS = ("weight", f"residuals * {_SCALE_FACTOR}", f"mean * {_SCALE_FACTOR}")


@dataclass(frozen=True)
class CategoryModel:
    """A linear model of the numeric features, plus per-category scaling and weights in ``slots``.

    The intercept of ``measurements`` is the margin contribution of an all-zero one-hot vector.
    """

    measurements: LinearModel
    slots: DataFrame

    @classmethod
    def fit(cls, points: DataFrame, steps: int = STEPS) -> CategoryModel:
        """Fit as in `linear.fit_gradient_descent`, on materialized points with a ``category``."""
        scaler, counts = run_concurrently(
            points.sparkSession,
            lambda: Scaler.fit(points),
            lambda: materialize(points.groupBy("category").count()),
        )
        frequency = col("count") / max(scaler.n_rows, 1)
        variance = (
            frequency * (1 - frequency) * scaler.n_rows / max(scaler.n_rows - 1, 1)
        )
        slots = counts.select("category", frequency, variance, lit(0.0)).toDF(
            *_SLOT_COLUMNS
        )
        model = cls(LinearModel(scaler, np.zeros_like(scaler.means)), slots)
        join = choose_join(slots)
        for step in range(1, steps + 1 if scaler.n_rows else 0):
            joined = join(points, model.slots, ["category"], "inner", points)
            model, update_norm, weight_norm = model._step(
                joined, 1 / (scaler.n_rows * math.sqrt(step))
            )
            if has_converged(step, update_norm, weight_norm):
                break
        return model

    def _step(
        self, df: DataFrame, step_size: float
    ) -> tuple[CategoryModel, float, float]:
        """Take one gradient step and return the new model, update norm and weight norm."""
        scaler = self.measurements.scaler
        state = ModelSpec(LOGISTIC, scaler), self.measurements
        sums = materialize(sum_residuals(df, {0: state}, _SLOT_COLUMNS, _SCALED_WEIGHT))
        products = ", ".join(f"sum(products[{i}])" for i in range(len(scaler.features)))
        gram_sql = ", ".join(
            f"sum({a} * {b})" for a in _DIRECTIONS for b in _DIRECTIONS
        )
        totals = sums.selectExpr(
            "sum(residuals)", f"array({products})", f"array({gram_sql})"
        )
        ((residual_sum, feature_products, inner_products),) = totals.collect()

        # The Gram matrix of the three columns gives both norms without another pass.
        gram = np.reshape(inner_products, (3, 3))
        update = -step_size * np.array(feature_products) * scaler.factors
        weights = self.measurements.weights + update
        update_coefs = np.array([0, -step_size, step_size * residual_sum])
        weight_coefs = update_coefs + [1, 0, 0]
        weight_sql = " + ".join(
            f"{sql_double(c)} * {d}" for c, d in zip(weight_coefs, _DIRECTIONS)
        )
        model = CategoryModel(
            LinearModel(scaler, weights, intercept=-weight_coefs @ gram[2]),
            sums.withColumn("weight", expr(weight_sql)).select(*_SLOT_COLUMNS),
        )
        norms = (
            math.sqrt(dense @ dense + max(0.0, coefs @ gram @ coefs))
            for dense, coefs in ((update, update_coefs), (weights, weight_coefs))
        )
        return model, *norms

    @classmethod
    def from_table(cls, table: DataFrame) -> CategoryModel:
        """Load a model from a stored `as_table` result."""
        slots = table.filter("category IS NOT NULL").select(*_SLOT_COLUMNS)
        (intercept,) = slots.selectExpr(
            f"coalesce(-sum(mean * {_SCALED_WEIGHT}), 0D)"
        ).first()
        return cls(
            LinearModel.from_table(table.filter("category IS NULL"), intercept), slots
        )

    def as_table(self) -> DataFrame:
        """Return ``mean``, ``variance``, ``weight`` and a nullable ``category`` per ``feature``."""
        slots = self.slots.withColumn("feature", concat(lit("category="), "category"))
        return union_all([self.measurements.as_table(slots.sparkSession), slots])

    def classify(
        self, points: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``is_unseen`` (category not seen in training), ``probability`` and ``prediction``."""
        category_weights = self.slots.selectExpr(
            "category", f"{_SCALED_WEIGHT} AS _gain"
        )
        margin = self.measurements.margin() + zeroifnull("_gain")
        return join_lookup(
            points, category_weights, "category", keys_like=keys_like
        ).select(
            *points.columns,
            col("_gain").isNull().alias("is_unseen"),
            sigmoid(margin).alias("probability"),
            above(margin, 0.0).alias("prediction"),
        )

"""Logistic regression and the linear support vector machine."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide

from matinee.functions.literals import create_small_dataframe, sql_double
from matinee.functions.numbers import above, sigmoid
from matinee.operators.classifier.scaling import Scaler
from matinee.operators.splits import with_fold
from matinee.operators.stacking import union_all

LOGISTIC, SVM = "logistic", "svm"

# Gradient descent settings: the maximum number of steps, the relative convergence tolerance,
# and the L2 penalty for each loss.
STEPS = 10
TOLERANCE = 0.001
PENALTIES = {LOGISTIC: 0.0, SVM: 0.01}

# The derivative of each loss with respect to the margin, called the residual below.
_LOGISTIC_GRADIENT = "1 / (1 + exp(-margin)) - label"
_HINGE_GRADIENT = "IF((2 * label - 1) * margin < 1, 1D - 2 * label, 0D)"

_WEIGHTS_SCHEMA = "feature string, mean double, variance double, weight double"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model whose weights apply to features scaled by ``scaler``."""

    scaler: Scaler
    weights: np.ndarray
    intercept: float = 0.0
    n_steps: int = 0

    @classmethod
    def from_table(cls, table: DataFrame, intercept: float = 0.0) -> LinearModel:
        """Load a model from an `as_table` result."""
        rows = sorted(table.collect(), key=lambda row: int(row.feature[1:]))
        means, variances, weights = np.array(
            [(r.mean, r.variance, r.weight) for r in rows]
        ).T
        return cls(
            Scaler([row.feature for row in rows], 0, means, variances),
            weights,
            intercept,
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``mean``, ``variance`` and ``weight``."""
        columns = (
            self.scaler.features,
            self.scaler.means,
            self.scaler.variances,
            self.weights,
        )
        rows = (
            dict(zip(("feature", "mean", "variance", "weight"), row))
            for row in zip(*columns)
        )
        return create_small_dataframe(spark, rows, _WEIGHTS_SCHEMA)

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients of the centred, unscaled features."""
        return self.weights * self.scaler.factors

    def margin(self) -> Column:
        """Return the margin (signed decision score) of each row."""
        terms = (
            f"({name} - {sql_double(mean)}) * {sql_double(slope)}"
            for name, mean, slope in zip(
                self.scaler.features, self.scaler.means, self.slopes
            )
        )
        return expr(" + ".join([*terms, sql_double(self.intercept)]))

    def prediction(self) -> Column:
        """Return 1 where the margin is positive, otherwise 0."""
        return above(self.margin(), 0.0)


@dataclass(frozen=True)
class ModelSpec:
    """Training settings for one model: its loss, scaler and optional held-out ``fold``."""

    loss: str
    scaler: Scaler
    held_out: int | None = None


def fit_gradient_descent(
    points: DataFrame, specs: Sequence[ModelSpec], steps: int = STEPS
) -> list[LinearModel]:
    """Fit one model per spec by full-batch gradient descent from zero, without an intercept.

    Step ``t`` has size ``1 / sqrt(t)``. All models share one pass over ``points``
    per step, so the input should be materialized. The specs must have the same
    features, and either all or none of them must hold out a fold.
    """
    models = [
        LinearModel(spec.scaler, np.zeros(len(spec.scaler.means))) for spec in specs
    ]
    active_ids = set(range(len(specs)))
    for step in range(1, steps + 1):
        if not active_ids:
            break
        sums = sum_residuals(
            points, {i: (specs[i], models[i]) for i in active_ids}
        ).collect()
        active_ids = set()
        for i, n_rows, _, products in sums:
            model = models[i]
            gradient = np.array(products) * model.scaler.factors / n_rows
            update = (gradient + PENALTIES[specs[i].loss] * model.weights) / math.sqrt(
                step
            )
            models[i] = replace(model, weights=model.weights - update, n_steps=step)
            if not has_converged(
                step, np.linalg.norm(update), np.linalg.norm(models[i].weights)
            ):
                active_ids.add(i)
    return models


def has_converged(step: int, update_norm: float, weight_norm: float) -> bool:
    """Check for convergence, given the norms of the latest update and of the new weights."""
    return step > 1 and update_norm < TOLERANCE * max(1.0, weight_norm)


def sum_residuals(
    points: DataFrame,
    states: dict[int, tuple[ModelSpec, LinearModel]],
    group_cols: Sequence[str] = (),
    margin_offset: str = "0D",
) -> DataFrame:
    """Aggregate ``n_rows``, ``residuals`` and residual-feature products per ``model`` and group.

    ``margin_offset`` is added to each row's margin. The models are passed as one constant array
    of structs rather than as separate literals, so that every step reuses the same compiled code.
    """
    spec, model = next(iter(states.values()))
    features = model.scaler.features
    model_structs = ", ".join(
        _as_struct(model_id, *state) for model_id, state in states.items()
    )
    exploded_df = points.selectExpr("*", f"inline(array({model_structs}))")
    if spec.held_out is not None:
        exploded_df = exploded_df.filter("fold != held_out")

    terms = " + ".join(f"({name} - mean_{name}) * slope_{name}" for name in features)
    products = ", ".join(f"sum(residual * ({name} - mean_{name}))" for name in features)
    return (
        exploded_df.selectExpr("*", f"{terms} + intercept + {margin_offset} AS margin")
        .selectExpr(
            "*",
            f"coalesce(IF(hinge, {_HINGE_GRADIENT}, {_LOGISTIC_GRADIENT}), 0D) AS residual",
        )
        .groupBy("model", *group_cols)
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(residual) AS residuals"),
            expr(f"array({products}) AS products"),
        )
    )


def _as_struct(model_id: int, spec: ModelSpec, model: LinearModel) -> str:
    fields = {
        "model": model_id,
        "hinge": spec.loss == SVM,
        "held_out": spec.held_out or 0,
    }
    fields["intercept"] = sql_double(model.intercept)
    for name, mean, slope in zip(
        model.scaler.features, model.scaler.means, model.slopes
    ):
        fields |= {f"mean_{name}": sql_double(mean), f"slope_{name}": sql_double(slope)}
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def fit_unscaled(
    points: DataFrame, losses: Sequence[str], steps: int = STEPS
) -> list[LinearModel]:
    """Fit one model per loss by gradient descent on the unscaled features."""
    return fit_gradient_descent(
        points, [ModelSpec(loss, Scaler.identity(points)) for loss in losses], steps
    )


def fit_scaled_logistic(points: DataFrame, steps: int = STEPS) -> LinearModel:
    """Fit logistic regression by gradient descent on the standardised features."""
    return fit_gradient_descent(
        points, [ModelSpec(LOGISTIC, Scaler.fit(points))], steps
    )[0]


def cross_validate(points: DataFrame, n_folds: int, steps: int = STEPS) -> DataFrame:
    """Cross-validate logistic regression on standardised features and return per-fold accuracy."""
    points, folds = with_fold(points, n_folds), range(1, n_folds + 1)
    scalers = Scaler.fit_without_each(points, folds)
    specs = [ModelSpec(LOGISTIC, scaler, fold) for scaler, fold in zip(scalers, folds)]
    report = union_all(
        points.filter(col("fold") == fold).agg(
            lit(fold).alias("fold"),
            lit(model.scaler.n_rows).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            count_if(model.prediction() == col("label")).alias("n_correct"),
        )
        for fold, model in zip(folds, fit_gradient_descent(points, specs, steps))
    )
    return report.withColumn("accuracy", try_divide("n_correct", "n_test"))


def with_probability(points: DataFrame, model: LinearModel) -> DataFrame:
    """Add a logistic model's ``probability`` of label 1 and the resulting ``prediction``."""
    scored_df = points.withColumn("probability", sigmoid(model.margin()))
    return scored_df.withColumn("prediction", above(col("probability")))

"""Linear models with an intercept, fitted to convergence by Newton's method.

The logistic loss is a smoothed hinge loss, so one solver handles both models. For the
support vector machine, the smoothing is reduced until the duality gap shows that its
effect is negligible. That takes about ten passes over the data, whereas ``pyspark.ml``'s
``LinearSVC`` takes hundreds and can still stop more than 1% from the optimum.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log1p

from matinee.functions.literals import double_array_literal
from matinee.functions.numbers import above
from matinee.operators.arrays import as_matrix
from matinee.operators.classifier.linear import SVM, LinearModel
from matinee.operators.classifier.scaling import Scaler

PENALTY = 0.01

# The fit converges when the objective is within this relative tolerance of its minimum.
TOLERANCE = 0.0005
MAX_PASSES = 200

# Line search: each pass evaluates all these multiples of the Newton step and keeps the best.
_STEP_SIZES = (1.0, 0.5, 0.2, 0.05, 0.0)
_SHARPENING = 4.0

log = logging.getLogger(__name__)


@dataclass
class _FitState:
    """Solver state for one model. ``point`` holds the weights followed by the intercept."""

    hinge: bool
    point: np.ndarray
    step: np.ndarray
    softness: float = 1.0
    reach: float = 1.0
    done: bool = False

    def trials(self) -> list[tuple[np.ndarray, float, float]]:
        """Return the next line search trials as (parameters, hinge threshold, smoothing)."""
        return [
            (self.point + step_size * self.step, float(self.hinge), self.softness)
            for step_size in _STEP_SIZES
        ]

    def advance(self, trial_stats: np.ndarray, penalty: float) -> None:
        """Accept the best trial from the `_evaluate_trials` results and compute the next step."""
        candidates = np.array([params for params, _, _ in self.trials()])
        ridge = np.r_[np.full(len(self.point) - 1, penalty), 0.0]
        objectives = trial_stats[:, 0] + candidates**2 @ ridge / 2
        best = objectives.argmin()
        self.point = candidates[best]
        # If even the smallest non-zero step overshot, start the next line search from that size.
        self.reach = self.reach * _STEP_SIZES[-2] if _STEP_SIZES[best] == 0 else 1.0

        _, (duality_gap,), gradient, hessian = np.split(
            trial_stats[best], [1, 2, 2 + len(ridge)]
        )
        gradient = gradient + ridge * self.point
        newton = np.linalg.solve(
            hessian.reshape(len(ridge), -1) + np.diag(ridge + 1e-9), -gradient
        )
        self.step = self.reach * newton
        squared_decrement = -gradient @ newton
        duality_gap = duality_gap * self.hinge
        self.done = (
            squared_decrement + duality_gap <= TOLERANCE * objectives[best] + 1e-6
        )
        if squared_decrement < duality_gap:
            self.softness /= _SHARPENING


def fit_newton(
    points: DataFrame, scaler: Scaler, losses: Sequence[str], penalty: float = PENALTY
) -> list[LinearModel]:
    """For each loss, minimise its mean plus ``penalty / 2 * |w|^2``. Models share each pass."""
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    zeros = np.zeros(len(scaler.features) + 1)
    states = [
        _FitState(loss == SVM, zeros, zeros, done=not scaler.n_rows) for loss in losses
    ]
    for n_passes in range(MAX_PASSES):
        active = [state for state in states if not state.done]
        if not active:
            log.info("converged after %d passes", n_passes)
            return [
                LinearModel(scaler, state.point[:-1], float(state.point[-1]))
                for state in states
            ]
        stats = _evaluate_trials(
            points, scaler, [trial for state in active for trial in state.trials()]
        )
        for state, model_stats in zip(active, np.split(stats, len(active))):
            state.advance(model_stats, penalty)
    raise RuntimeError(f"the fit did not converge in {MAX_PASSES} passes")


def describe(
    points: DataFrame, model: LinearModel, loss: str, penalty: float
) -> DataFrame:
    """Return one row with the model's parameters and its objective and accuracy on ``points``."""
    margin, label = col("margin"), col("label")
    signed_margin = (2 * label - 1) * margin
    if loss == SVM:
        row_loss = greatest(1 - signed_margin, lit(0.0))
    else:
        row_loss = greatest(-signed_margin, lit(0.0)) + log1p(
            exp(-F.abs(signed_margin))
        )
    return points.select("label", model.margin().alias("margin")).agg(
        lit(loss).alias("model"),
        count("*").alias("n_rows"),
        double_array_literal(model.weights).alias("weights"),
        lit(model.intercept).alias("intercept"),
        (avg(row_loss) + penalty / 2 * float(model.weights @ model.weights)).alias(
            "objective"
        ),
        avg((above(margin, 0.0) == label).cast("int")).alias("accuracy"),
    )


def _evaluate_trials(
    points: DataFrame, scaler: Scaler, trials: list[tuple[np.ndarray, float, float]]
) -> np.ndarray:
    """Return one row per trial with the mean smoothed loss, duality gap, gradient and Hessian."""
    n_params = len(scaler.features) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(trials), 2 + n_params + n_params**2))
        for batch in batches:
            signs = 2.0 * batch["label"].to_numpy() - 1
            signed_x = np.column_stack(
                [as_matrix(batch["features"]) * signs[:, None], signs]
            )
            for trial_sums, (params, threshold, smoothing) in zip(sums, trials):
                violation = threshold - signed_x @ params
                dual_coefs = (1 + np.tanh(violation / smoothing / 2)) / 2
                weighted_x = (
                    signed_x
                    * np.sqrt(dual_coefs * (1 - dual_coefs) / smoothing)[:, None]
                )
                trial_sums[0] += (
                    smoothing * np.logaddexp(0, violation / smoothing).sum()
                )
                trial_sums[1] += (
                    np.maximum(violation, 0) - dual_coefs * violation
                ).sum()
                trial_sums[2:] += np.r_[
                    -dual_coefs @ signed_x, (weighted_x.T @ weighted_x).ravel()
                ]
        yield pa.record_batch({"at": np.arange(sums.size), "part": sums.ravel()})

    scaled_df = points.select("label", scaler.vector().alias("features"))
    partial_sums = scaled_df.mapInArrow(sum_partition, "at bigint, part double")
    totals = (
        partial_sums.groupBy("at")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("at")
    )
    return totals["total"].to_numpy().reshape(len(trials), -1) / scaler.n_rows

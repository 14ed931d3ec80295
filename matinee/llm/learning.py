"""Shared training utilities: label joins, bounded sampling and optimisers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, struct, xxhash64

from matinee.llm.texts import sanitize_text
from matinee.operators.lookup import fits_broadcast
from matinee.workspace import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def join_labels(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 in ``labels``.

    Other label values and null ids are ignored. Conflicting labels resolve to 1.
    """
    doc_labels = materialize(
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    # Unlike a salted join, a plain join lets a sampling filter be pushed down to the text scan.
    doc_labels = broadcast(doc_labels) if fits_broadcast(doc_labels) else doc_labels
    labelled = documents.select("doc_id", "text").join(doc_labels, "doc_id")
    return labelled.withColumn("text", sanitize_text("text"))


def bounded_sample(
    examples: DataFrame, max_rows: int, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Sample the examples with the ``max_rows`` lowest ``key`` hashes, deduplicated by key.

    The hash is returned as ``draw``. Selection uses only the hashes, so it is independent of
    partitioning and only the sampled texts are shuffled.
    """
    hashed = examples.withColumn("draw", xxhash64(*key))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_rows)
    (cutoff,) = lowest_hashes.agg(F.max("draw")).first()
    grouped = hashed.filter(col("draw") <= lit(cutoff)).groupBy("draw")
    deduplicated = grouped.agg(F.max(struct("label", "text")).alias("example"))
    return deduplicated.select("draw", "example.*")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the summed cross-entropy between the targets and ``sigmoid(logits)``."""
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


class Adam:
    """Adam optimiser that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update of roughly ``learning_rate`` per coordinate."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS. It must return its value and gradient."""
    value, gradient = objective(point)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        next_value, next_gradient = objective(point + direction)
        while next_value > value + 1e-4 * (gradient @ direction):
            direction = direction / 4
            next_value, next_gradient = objective(point + direction)
        point = point + direction
        if value - next_value <= tolerance * max(value, 1.0):
            break
        history.append((direction, next_gradient - gradient))
        value, gradient = next_value, next_gradient
    return point

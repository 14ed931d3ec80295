"""Score upper bounds that let a batch of similar queries prune most items.

Relative to the item centroid, each item has components parallel and orthogonal to the batch's
mean direction. A unit query at a given angle to that direction scores at most

    query . centroid + cos(angle) * parallel + sin(angle) * orthogonal.

Items are scanned best-first, and a query stops early once no remaining item can enter its current
top k (based on Abuzaid et al., "To Index or Not to Index", 2019). More queries give tighter
batches and more items give higher top-k scores, so larger searches prune a larger fraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from matinee.operators.arrays import iter_chunks
from matinee.operators.search.tiles import normalize_rows


def order_by_direction(vectors: np.ndarray, batch_size: int) -> np.ndarray:
    """Return row indices ordered so that each batch holds vectors with similar directions.

    Rows are recursively bisected along the first principal component of their directions.
    """

    def get_unit_vectors(rows: np.ndarray) -> np.ndarray:
        return normalize_rows(vectors[rows].astype(np.float64))

    def bisect_rows(rows: np.ndarray) -> np.ndarray:
        n_batches = math.ceil(len(rows) / batch_size)
        if n_batches <= 1:
            return rows
        sample = np.nan_to_num(get_unit_vectors(rows[::n_batches]))
        sample -= sample.mean(axis=0)
        axis = np.linalg.eigh(sample.T @ sample)[1][:, -1]
        projections = [
            get_unit_vectors(chunk) @ axis for chunk in iter_chunks(rows, batch_size)
        ]
        halves = np.split(
            rows[np.argsort(np.concatenate(projections))], [n_batches // 2 * batch_size]
        )
        return np.concatenate([bisect_rows(half) for half in halves])

    return bisect_rows(np.arange(len(vectors)))


class ScoreBounds:
    """Score upper bounds for a single-precision item matrix whose row norms are at most 1."""

    def __init__(self, items: np.ndarray):
        self._items = items
        self._centre = centroid = items.mean(axis=0)
        # Exceeds the worst-case float32 rounding error of a score or a squared distance.
        self._margin = 16 * (items.shape[1] + 2) * np.finfo(np.float32).eps
        sq_dists = (
            np.einsum("ij,ij->i", items, items)
            - 2 * (items @ centroid)
            + centroid @ centroid
        )
        self._squared_distances = sq_dists + self._margin

    def best_first(
        self, directions: np.ndarray, item_indices: np.ndarray, chunk_size: int
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return ``item_indices`` in descending priority for a batch of unit queries.

        Also returns an iterator of per-query score upper bounds for each chunk of that order.
        """
        axis, angles = _axis_and_angles(directions)
        parallel = (self._items @ axis)[item_indices] - self._centre @ axis
        orthogonal = np.sqrt(self._squared_distances[item_indices] - parallel**2)

        # The priority is an item's upper bound at the median angle; the slope is its derivative.
        median_angle = np.median(angles)
        priority = (
            math.cos(median_angle) * parallel + math.sin(median_angle) * orthogonal
        )
        slope = math.cos(median_angle) * orthogonal - math.sin(median_angle) * parallel
        order = np.argsort(-priority)

        base = directions @ self._centre + self._margin
        cosines = np.cos(angles - median_angle)
        sines = np.sin(angles - median_angle)
        upper_bounds = (
            base
            + _max_product(cosines, priority[chunk])
            + _max_product(sines, slope[chunk])
            for chunk in iter_chunks(order, chunk_size)
        )
        return item_indices[order], upper_bounds


def _axis_and_angles(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean direction of the finite rows as float32, and each row's angle to it."""
    directions = np.nan_to_num(directions)
    (axis,) = normalize_rows(directions.sum(axis=0, keepdims=True))
    return axis.astype(np.float32), np.arccos(np.clip(directions @ axis, -1, 1))


def _max_product(factors: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.maximum(factors * values.min(), factors * values.max())

"""Between Arrow columns and NumPy, for the functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Lists = pa.ListArray | pa.ChunkedArray


def flatten_lists(lists: Lists) -> np.ndarray:
    """The elements of all lists, one after the other."""
    return pc.list_flatten(lists).to_numpy()


def parent_indices(lists: Lists) -> np.ndarray:
    """For each element of `flat`, the row that it came from."""
    return pc.list_parent_indices(lists).to_numpy()


def as_matrix(vectors: Lists) -> np.ndarray:
    """Equally long, non-null lists as a matrix of doubles."""
    values = flatten_lists(vectors).astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """For each count in turn, that many consecutive integers from its start."""
    bounds = run_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Consecutive pieces of ``size`` values; the last may have fewer."""
    return (values[start : start + size] for start in range(0, len(values), size))


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """The indexes of the entries, grouped by equal key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys_of: Callable[[pa.RecordBatch], pa.Array]
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Like `itertools.groupby` for the rows of a stream of batches, by a non-null integer key."""

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = keys_of(batch).to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            ):
                yield int(keys[start]), batch[start:end]

    for key, run in groupby(pieces(), lambda piece: piece[0]):
        yield key, (batch for _, batch in run)

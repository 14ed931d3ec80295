"""A small neural network that predicts a symbol from its left and right context."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matinee.llm.learning import Adam, sigmoid
from matinee.operators.arrays import run_offsets

# Most table rows are rarely updated, so they start with a higher learning rate than dense layers.
_ROW_LEARNING_RATE = 10


class NetworkShape(NamedTuple):
    """Network dimensions.

    The context is ``reach`` symbols on each side, each embedded in ``width`` dimensions. The
    output is two ``branches``-way softmaxes: one over groups, then one over the group's members.
    With more than ``branches ** 2`` symbols, the later members become binary trees to fit the rest.
    """

    reach: int = 2
    width: int = 8
    hidden: int = 16
    branches: int = 32


def _exp_with_normalizer(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentiate the logits in place and return them with each row's normalization factor.

    Clipping prevents float32 overflow.
    """
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    return logits, 1 / (logits @ np.ones(logits.shape[1], logits.dtype))


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of each row's target column. Overwrites ``logits``."""
    exp_logits, scale = _exp_with_normalizer(logits)
    return np.log(exp_logits.take(_flat_indices(exp_logits, targets)) * scale)


def _softmax_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the cross-entropy gradient (softmax minus one-hot targets) in place."""
    errors, scale = _exp_with_normalizer(logits)
    errors *= scale[:, None]
    errors.ravel()[_flat_indices(errors, targets)] -= 1
    return errors


@lru_cache(maxsize=1)
def _assign_members(n_symbols: int, branches: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the member assigned to each symbol and the start offset of each member.

    Half the members hold one symbol each. The others split the rest into ranges of increasing
    size, which makes them about equally likely if the symbols are sorted by frequency.
    """
    n_members = branches**2
    n_single = n_members // 2
    growth = np.geomspace(1, n_symbols / n_single, n_members - n_single + 1) - 1
    offsets = np.arange(n_members + 1)
    offsets[n_single:] += np.rint((n_symbols - n_members) * growth / growth[-1]).astype(
        np.int64
    )
    members = np.arange(n_members, dtype=np.min_scalar_type(n_members))
    return np.repeat(members, np.diff(offsets)), offsets


def _build_tree_paths(
    symbols: np.ndarray, n_symbols: int, branches: int
) -> tuple[np.ndarray, list]:
    """Return the indices of symbols in binary trees, deepest first, and their leaf-to-root paths.

    Each step holds the parent node and child side for the prefix of indices still below the root.
    """
    members, offsets = _assign_members(n_symbols, branches)
    member = members.take(symbols)
    start = offsets.take(member)
    end = offsets.take(member + 1)
    # Trees use heap numbering: node n has children 2n and 2n + 1, and leaves (symbols) come last.
    nodes = symbols + end - 2 * start
    indices = np.flatnonzero(nodes > 1)
    indices = indices[
        np.argsort(-np.log2(nodes[indices]).astype(np.int8), kind="stable")
    ]
    nodes = nodes[indices]
    start = start[indices]
    steps = []
    while len(nodes):
        parents = nodes >> 1
        steps.append((start[: len(nodes)] + parents, (nodes & 1).astype(np.int8)))
        nodes = parents[parents > 1]
    return indices, steps


def _as_row_view(table: np.ndarray) -> np.ndarray:
    """View each row as a single item, which NumPy copies much faster than individual elements."""
    return table.view(f"V{table.shape[1] * table.itemsize}")


class RowGradient(NamedTuple):
    """Sparse gradient of a parameter table, which is zero outside the distinct ``rows``."""

    rows: np.ndarray
    slopes: np.ndarray

    @classmethod
    def summed(cls, rows: np.ndarray, grads: np.ndarray, n_rows: int) -> RowGradient:
        """Sum gradients by row index for a table with ``n_rows`` rows."""
        # Writing in reverse records each row's first occurrence without a sort.
        positions = np.arange(len(rows), dtype=np.int32)
        first_seen = np.empty(n_rows, np.int32)
        first_seen.put(rows[::-1], positions[::-1])
        earliest = first_seen.take(rows)
        unique_idx = np.flatnonzero(earliest == positions)
        duplicate_idx = np.flatnonzero(earliest != positions)
        output_idx = np.empty(len(rows), np.intp)
        output_idx[unique_idx] = np.arange(len(unique_idx))
        sums = grads.take(unique_idx, axis=0)
        scatter_idx = output_idx.take(earliest.take(duplicate_idx))
        for column, updates in zip(sums.T, grads.take(duplicate_idx, axis=0).T):
            np.add.at(column, scatter_idx, updates)
        return cls(rows.take(unique_idx), sums)


class _ForwardCache(NamedTuple):
    """Intermediate results of a forward pass, with rows sorted by target group.

    ``states`` is ``hidden`` with a column of ones appended, so matrix products include the bias.
    ``of_group`` and ``of_member`` are logits.
    """

    order: np.ndarray
    group: np.ndarray
    member: np.ndarray
    groups: list[tuple[int, slice]]
    contexts: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    states: np.ndarray
    of_group: np.ndarray
    of_member: np.ndarray


class WindowNetwork(NamedTuple):
    """Embeddings, one tanh layer over their concatenation, and a hierarchical softmax.

    Each row of ``forks`` holds the weights of one internal tree node, followed by its bias.
    """

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    group_weights: np.ndarray
    group_bias: np.ndarray
    member_weights: np.ndarray
    member_bias: np.ndarray
    forks: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, shape: NetworkShape) -> WindowNetwork:
        """Initialize a network that predicts the unigram distribution given by ``counts``.

        Requires a positive count for each symbol and at least ``branches ** 2`` symbols.
        """
        rng = np.random.default_rng(0)
        n_inputs = 2 * shape.reach * shape.width
        members, _ = _assign_members(len(counts), shape.branches)
        member_counts = np.bincount(members, counts).reshape(
            shape.branches, shape.branches
        )
        symbols, steps = _build_tree_paths(
            np.arange(len(counts)), len(counts), shape.branches
        )
        side_counts = np.zeros((len(counts), 2))
        for nodes, sides in steps:
            np.add.at(
                side_counts.ravel(), 2 * nodes + sides, counts[symbols[: len(nodes)]]
            )
        node_params = np.zeros((len(counts), shape.hidden + 1), np.float32)
        is_used = side_counts[:, 0] > 0
        node_params[is_used, -1] = np.log(
            side_counts[is_used, 1] / side_counts[is_used, 0]
        )
        params = (
            rng.normal(0, 0.3, (len(counts), shape.width)),
            rng.normal(0, n_inputs**-0.5, (n_inputs, shape.hidden)),
            np.zeros(shape.hidden),
            np.zeros((shape.hidden, shape.branches)),
            np.log(member_counts.sum(axis=1) / counts.sum()),
            np.zeros((shape.branches, shape.hidden, shape.branches)),
            np.log(member_counts / member_counts.sum(axis=1, keepdims=True)),
            node_params,
        )
        return cls(*(param.astype(np.float32, copy=False) for param in params))

    @property
    def reach(self) -> int:
        """Number of context symbols on each side."""
        return len(self.hidden_weights) // self.embeddings.shape[1] // 2

    def values(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, values: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape with parameters from the flat vector ``values``."""
        chunks = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return self._make(
            chunk.reshape(param.shape) for chunk, param in zip(chunks, self)
        )

    def _forward(self, contexts: np.ndarray, targets: np.ndarray) -> _ForwardCache:
        members, _ = _assign_members(len(self.forks), len(self.group_bias))
        group, member = np.divmod(members.take(targets), len(self.group_bias))
        order = np.argsort(group, kind="stable")
        bounds = pairwise(run_offsets(np.bincount(group)).tolist())
        groups = [
            (i, slice(start, end))
            for i, (start, end) in enumerate(bounds)
            if end > start
        ]
        contexts = contexts.take(order, axis=0).astype(np.intp, copy=False)
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(order), -1)
        hidden = inputs @ self.hidden_weights
        hidden += self.hidden_bias
        states = np.empty((len(order), hidden.shape[1] + 1), hidden.dtype)
        states[:, :-1], states[:, -1] = np.tanh(hidden, out=hidden), 1
        group_logits = states @ np.vstack([self.group_weights, self.group_bias])
        member_logits = np.empty_like(group_logits)
        member_params = np.concatenate(
            [self.member_weights, self.member_bias[:, None]], axis=1
        )
        for group_id, rows in groups:
            np.matmul(states[rows], member_params[group_id], out=member_logits[rows])
        layers = contexts, inputs, hidden, states, group_logits, member_logits
        return _ForwardCache(
            order, group.take(order), member.take(order), groups, *layers
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its context."""
        cache = self._forward(contexts, targets)
        log_probs = _log_softmax(cache.of_group, cache.group) + _log_softmax(
            cache.of_member, cache.member
        )
        tree_idx, steps = _build_tree_paths(
            targets[cache.order], len(self.forks), len(self.group_bias)
        )
        states = cache.states.take(tree_idx, axis=0)
        tree_log_probs = log_probs.take(tree_idx)
        for nodes, sides in steps:
            neg_margins = (1 - 2 * sides) * np.einsum(
                "ij,ij->i", self.forks.take(nodes, axis=0), states[: len(nodes)]
            )
            tree_log_probs[: len(nodes)] -= np.maximum(neg_margins, 0) + np.log1p(
                np.exp(-abs(neg_margins))
            )
        log_probs[tree_idx] = tree_log_probs
        result = np.empty_like(log_probs)
        result[cache.order] = log_probs
        return result

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> list:
        """Return the gradient of the total negative log-likelihood for each parameter array.

        Embeddings and tree nodes use a sparse `RowGradient`, so the cost does not depend on
        the number of symbols.
        """
        cache = self._forward(contexts, targets)
        order = cache.order
        groups = cache.groups
        inputs = cache.inputs
        hidden = cache.hidden
        group_error = _softmax_gradient(cache.of_group, cache.group)
        member_error = _softmax_gradient(cache.of_member, cache.member)

        ones = np.ones(len(order), hidden.dtype)
        hidden_grad = group_error @ self.group_weights.T
        member_weights_grad = np.zeros_like(self.member_weights)
        member_bias_grad = np.zeros_like(self.member_bias)
        member_hidden_grad = np.empty_like(hidden_grad)
        for group_id, rows in groups:
            error = member_error[rows]
            np.matmul(hidden[rows].T, error, out=member_weights_grad[group_id])
            np.matmul(ones[rows], error, out=member_bias_grad[group_id])
            np.matmul(
                error, self.member_weights[group_id].T, out=member_hidden_grad[rows]
            )
        hidden_grad += member_hidden_grad
        node_grad = self._fork_gradient(cache.states, targets.take(order), hidden_grad)
        hidden_grad *= 1 - hidden * hidden

        input_grad = (hidden_grad @ self.hidden_weights.T).reshape(
            -1, self.embeddings.shape[1]
        )
        embedding_grad = RowGradient.summed(
            cache.contexts.ravel(), input_grad, len(self.embeddings)
        )
        layer_grads = (
            inputs.T @ hidden_grad,
            ones @ hidden_grad,
            hidden.T @ group_error,
            ones @ group_error,
        )
        return [
            embedding_grad,
            *layer_grads,
            member_weights_grad,
            member_bias_grad,
            node_grad,
        ]

    def _fork_gradient(
        self, states: np.ndarray, targets: np.ndarray, hidden_grad: np.ndarray
    ) -> RowGradient:
        """Return the tree nodes' gradient and backpropagate into ``hidden_grad`` in place."""
        tree_idx, steps = _build_tree_paths(
            targets, len(self.forks), len(self.group_bias)
        )
        states = states.take(tree_idx, axis=0)
        rows = np.concatenate([tree_idx[:0], *(nodes for nodes, _ in steps)])
        state_grad = np.zeros_like(states)
        grads = self.forks.take(rows, axis=0)
        offset = 0
        for nodes, sides in steps:
            # Reuse the buffer: each step's gradients overwrite its weights after they are used.
            weights = grads[offset : offset + len(nodes)]
            state = states[: len(nodes)]
            error = sigmoid(np.einsum("ij,ij->i", weights, state)) - sides
            weights *= error[:, None]
            state_grad[: len(nodes)] += weights
            np.multiply(error[:, None], state, out=weights)
            offset += len(nodes)
        _as_row_view(hidden_grad).put(
            tree_idx,
            _as_row_view(hidden_grad.take(tree_idx, axis=0) + state_grad[:, :-1]),
        )
        return RowGradient.summed(rows, grads, len(self.forks))


class Trainer:
    """Trains a network in place, using Adam for dense layers and row-wise AdaGrad for tables."""

    def __init__(self, network: WindowNetwork):
        self._network = network
        self._layers = Adam(network[1:-1])
        self._squares = np.ones((2, len(network.forks)), np.float32)

    def step(
        self, contexts: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Train on one batch, updating only the table rows that it uses."""
        embedding_grad, *layer_grads, node_grad = self._network.gradients(
            contexts, targets
        )
        self._layers.step(layer_grads, learning_rate)
        tables = self._network.embeddings, self._network.forks
        for table, accumulator, (rows, grads) in zip(
            tables, self._squares, (embedding_grad, node_grad)
        ):
            sum_squares = (
                accumulator.take(rows)
                + np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
            )
            accumulator[rows] = sum_squares
            grads *= (_ROW_LEARNING_RATE * learning_rate / np.sqrt(sum_squares))[
                :, None
            ]
            np.subtract(table.take(rows, axis=0), grads, out=grads)
            _as_row_view(table).put(rows, _as_row_view(grads))

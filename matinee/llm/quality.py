"""Text quality classifier: a small neural network over mean-pooled random-indexing word vectors.

Every token has a sparse random index vector. Its context vector is the sum of the index
vectors of its neighbours throughout the corpus (Sahlgren, "An Introduction to Random
Indexing", 2005), so tokens used in similar contexts get similar vectors. Tokenisation preserves
case, symbols and line breaks, because they are strong signals of text quality.
Tokens are hashed into a fixed-size table, so no vocabulary or unknown token is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from matinee.llm.hashing import mix, top_bits
from matinee.llm.learning import Adam, bounded_sample, log_loss, sigmoid
from matinee.llm.texts import (
    hash_tokens,
    map_texts,
    run_indices,
    sanitize_text,
    iter_text_chunks,
)
from matinee.operators.arrays import as_lists, flatten_lists

# Number of equal-width sections in an index vector. Each has one non-zero entry, 1 or -1.
_SECTIONS = 4

# Every Nth example is held out of training for temperature calibration.
_CALIBRATION_INTERVAL = 5

_TEMPERATURES = np.geomspace(1 / 8, 16, 141)
_BATCH_SIZE = 128


def _hash_tokens_to_rows(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row in the vector table and the index of its text."""
    hashes, counts = hash_tokens(texts, fold_case=False)
    return top_bits(hashes, bits), run_indices(counts)


def _build_index_entries(bits: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and sign of the non-zero index vector entry per section and table row."""
    hashes = top_bits(mix(np.arange(_SECTIONS << bits, dtype=np.uint64)), 32).reshape(
        _SECTIONS, -1
    )
    section_width = width // _SECTIONS
    positions = (hashes >> 1) % section_width + section_width * np.arange(_SECTIONS)[
        :, None
    ]
    return positions, 2 * (hashes & 1) - 1


def _sum_contexts(
    bits: int, width: int, window: int, batches: Iterator[pa.RecordBatch]
):
    """Yield a partition's partial sums of the context vectors, with one column per dimension."""
    positions, signs = _build_index_entries(bits, width)
    sums = np.zeros(width << bits, np.int64)
    for chunk in iter_text_chunks(batches):
        rows, text_idx = _hash_tokens_to_rows(chunk["text"], bits)
        pairs = [
            (rows[:-shift] << bits | rows[shift:])[
                text_idx[:-shift] == text_idx[shift:]
            ]
            for shift in range(1, window + 1)
        ]
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        left, right = pairs >> bits, pairs & (2**bits - 1)
        for token, neighbour in ((left, right), (right, left)):
            for position, sign in zip(positions, signs):
                np.add.at(
                    sums, token * width + position[neighbour], sign[neighbour] * counts
                )
    sums = sums.reshape(-1, width)
    used_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": used_rows} | {f"c{i}": sums[used_rows, i] for i in range(width)}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def build_word_vectors(
    corpus: DataFrame, bits: int = 15, width: int = 64, window: int = 2
) -> np.ndarray:
    """Build a table of ``2 ** bits`` word vectors from the ``text`` column; no labels are needed.

    The context spans ``window`` tokens on each side. The component common to all context
    vectors is removed. Each token's own index vector is added to distinguish tokens that
    have identical contexts or never occur in the corpus.
    """
    columns = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{name} bigint" for name in ["row", *columns])
    sums = (
        corpus.select(sanitize_text("text").alias("text"))
        .mapInArrow(partial(_sum_contexts, bits, width, window), schema)
        .groupBy("row")
        .agg(array(*map(F.sum, columns)).alias("context"))
        .toArrow()
    )
    contexts, index_vectors = np.zeros((2, 2**bits, width))
    contexts[sums["row"].to_numpy()] = flatten_lists(sums["context"]).reshape(-1, width)
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    contexts -= np.outer(contexts @ mean_direction, mean_direction)
    positions, signs = _build_index_entries(bits, width)
    index_vectors[np.arange(2**bits), positions] = signs
    return _l2_normalize(
        _l2_normalize(contexts) + 0.5 * _l2_normalize(index_vectors)
    ).astype(np.float32)


def _n_features(vectors: np.ndarray) -> int:
    return vectors.shape[1] + 3


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean vector, its norm, and log1p of total and distinct token counts."""
    bits = len(vectors).bit_length() - 1
    rows, text_idx = _hash_tokens_to_rows(texts, bits)
    keys, counts = np.unique(text_idx << bits | rows, return_counts=True)
    rows = keys & (2**bits - 1)
    counts = counts.astype(np.float32)
    offsets = np.searchsorted(keys >> bits, np.arange(len(texts) + 1))
    n_tokens = np.bincount(text_idx, minlength=len(texts))
    means = np.zeros((len(texts), vectors.shape[1]))
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        means[i] = counts[start:end] @ vectors.take(rows[start:end], axis=0)
    means /= np.maximum(n_tokens, 1)[:, None]
    norms = np.linalg.norm(means, axis=1)
    return np.column_stack(
        [means, norms, np.log1p(n_tokens), np.log1p(np.diff(offsets))]
    )


class Network(NamedTuple):
    """A feed-forward network with one ReLU hidden layer and a single output."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit for each row of features."""
        hidden = np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    steps: int,
    weight_decay: float,
) -> Network:
    rng = np.random.default_rng(0)
    weights = rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], n_hidden))
    network = Network(weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(1))
    if not len(labels):
        return network
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    features = (features - mean) / scale
    optimiser = Adam(network)
    for step in range(steps):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = network.forward(features[batch])
        logit_grads = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        gradients = Network(
            features[batch].T @ hidden_grads + weight_decay * network.hidden_weights,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden + weight_decay * network.output_weights,
            logit_grads.sum(keepdims=True),
        )
        optimiser.step(gradients, 0.01 * (1 - step / steps))
    # Fold the feature standardisation into the first layer.
    weights = network.hidden_weights / scale[:, None]
    return Network(weights, network.hidden_bias - mean @ weights, *network[2:])


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Targets are smoothed with one pseudo-count per class (Platt, 1999), so that a perfectly
    classified sample does not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, targets),
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier: word vectors, a network and a calibration temperature."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that a text is good, or 0 if it has no tokens."""
        return map_texts(self._probabilities, text, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        features = _pool_features(texts, self.vectors)
        _, logits = self.network.forward(features)
        # Round off floating-point noise that depends on a row's position in the matrix product.
        return pa.array(
            np.round(sigmoid(logits / self.temperature), 9) * features.any(axis=1)
        )


def fit(
    examples: DataFrame,
    vectors: np.ndarray,
    max_examples: int = 30_000,
    n_hidden: int = 32,
    steps: int = 2_000,
    weight_decay: float = 1e-3,
) -> QualityModel:
    """Train a classifier on rows of ``doc_id``, ``text`` and ``label`` (1 for good, 0 for poor).

    ``vectors`` come from `build_word_vectors`. At most ``max_examples`` rows are used: 80% for
    training and 20% for temperature calibration. Rows with any other label are ignored.
    If there are no examples, every text with at least one token scores 0.5.
    """
    pooled = map_texts(
        lambda texts: as_lists(_pool_features(texts, vectors)), "text", "array<double>"
    )
    sample = bounded_sample(examples.filter(col("label").isin(0, 1)), max_examples)
    sample = (
        sample.select("draw", "label", pooled.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = flatten_lists(sample["features"]).reshape(-1, _n_features(vectors))
    labels = sample["label"].to_numpy()
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_INTERVAL == 0
    network = _train(
        features[~is_holdout], labels[~is_holdout], n_hidden, steps, weight_decay
    )
    _, logits = network.forward(features[is_holdout])
    return QualityModel(vectors, network, fit_temperature(logits, labels[is_holdout]))

"""Masked pseudo-likelihood scoring of texts, using a model trained on the whole corpus.

A window network predicts each token from its left and right context, and a text's score is the
sum of those conditional log-probabilities (Salazar et al., "Masked Language Model Scoring",
2020). Tokens are lower-cased words, runs of symbols and line breaks. Every token that meets a
minimum count gets its own symbol id, so the network grows with the corpus. Rare tokens are
bucketed by suffix, and each bucket's probability is split equally among its tokens.

Training is data-parallel: each task trains a replica of the network on its partition, and Spark
averages the updates. Each pass is split into phases of increasing size, so replicas synchronise
more often early on, while the weights are still changing quickly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from matinee.llm.texts import map_texts, run_indices, sanitize_text, iter_text_chunks
from matinee.llm.vocabulary import Vocabulary
from matinee.llm.window_network import NetworkShape, Trainer, WindowNetwork

# Padding symbol for context positions before the start or after the end of a text.
_BOUNDARY_SYMBOL = 0

# Texts are hashed into 64 buckets. Each phase trains on the buckets between two adjacent bounds.
_PHASES = (0, 2, 8, 24, 64)

# Additive smoothing for vocabulary counts, so that unseen tokens have non-zero probability.
_PRIOR_COUNT = 0.01

# Parameters per shuffled row when averaging replicas. Updates are serialised as float16.
_BLOCK_SIZE = 2**14

_SCORING_BATCH_SIZE = 8_192
_RESULT_SCHEMA = (
    "struct<n_tokens: bigint, log_likelihood: double, unigram_log_likelihood: double>"
)


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: a network plus lookup arrays indexed by vocabulary entry.

    The arrays hold each entry's symbol id, and the log-probability of one of its tokens both
    given that symbol and in the corpus as a whole.
    """

    network: WindowNetwork
    vocabulary: Vocabulary
    symbols: np.ndarray
    log_share_of_symbol: np.ndarray
    log_share_of_corpus: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``n_tokens`` and ``log_likelihood`` in nats.

        ``unigram_log_likelihood`` is a baseline from token frequencies alone, so the difference
        measures how well the tokens fit their context. All three fields are 0 for a text that
        is null or has no tokens.
        """
        return map_texts(self._score, text, _RESULT_SCHEMA)

    def windows(
        self, entries: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context window and target symbol for each token of the concatenated texts."""
        radius = self.network.reach
        targets = self.symbols.take(entries)
        positions = np.arange(len(entries)) + radius * (run_indices(counts) + 1)
        padded = np.full(
            len(entries) + radius * (len(counts) + 1), _BOUNDARY_SYMBOL, targets.dtype
        )
        padded[positions] = targets
        contexts = [
            padded.take(positions + shift)
            for shift in range(-radius, radius + 1)
            if shift
        ]
        return np.column_stack(contexts), targets

    def _score(self, texts: pa.Array) -> pa.Array:
        entries, counts = self.vocabulary.entries(texts)
        contexts, targets = self.windows(entries, counts)
        log_probs = self.log_share_of_symbol.take(entries)
        for start in range(0, len(entries), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[batch] += self.network.log_probabilities(
                contexts[batch], targets[batch]
            )
        log_likelihoods = (
            np.bincount(run_indices(counts), values, len(texts)).astype(np.float64)
            for values in (log_probs, self.log_share_of_corpus.take(entries))
        )
        names = ["n_tokens", "log_likelihood", "unigram_log_likelihood"]
        return pa.StructArray.from_arrays([counts, *log_likelihoods], names)


def _init_unigram_model(
    texts: DataFrame, shape: NetworkShape, min_count: int
) -> MaskedModel:
    """Build the vocabulary and initialise a model that predicts from unigram counts alone."""
    vocabulary = Vocabulary.of(texts, min_count)
    counts = vocabulary.counts + _PRIOR_COUNT
    n_distinct = np.maximum(vocabulary.n_distinct, 1)
    symbols = 1 + np.argsort(np.argsort(-counts, kind="stable"))
    symbol_counts = np.maximum(
        np.bincount(symbols, counts, shape.branches**2), _PRIOR_COUNT
    )
    return MaskedModel(
        WindowNetwork.from_counts(symbol_counts, shape),
        vocabulary,
        symbols.astype(np.int32),
        -np.log(n_distinct).astype(np.float32),
        np.log(counts / counts.sum() / n_distinct).astype(np.float32),
    )


def _train_replica(
    sent: Broadcast, rate: float, batch_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a replica of the broadcast model for one pass over a partition and yield its deltas."""
    model = sent.value
    network = model.network._make(param.copy() for param in model.network)
    trainer = Trainer(network)
    rng = np.random.default_rng(0)
    n_tokens = 0
    for chunk in iter_text_chunks(batches, 2**22):
        encoded = [
            model.vocabulary.entries(subchunk["text"])
            for subchunk in iter_text_chunks([chunk])
        ]
        contexts, targets = model.windows(*map(np.concatenate, zip(*encoded)))
        order = rng.permutation(len(targets))
        for batch_start in range(0, len(order), batch_tokens):
            batch = order[batch_start : batch_start + batch_tokens]
            step_size = rate * len(batch) / batch_tokens
            trainer.step(contexts.take(batch, axis=0), targets[batch], step_size)
        n_tokens += len(targets)
    offset = 0
    for trained, initial in zip(map(np.ravel, network), map(np.ravel, model.network)):
        for start in range(0, len(initial), _BLOCK_SIZE):
            delta = (
                trained[start : start + _BLOCK_SIZE]
                - initial[start : start + _BLOCK_SIZE]
            )
            if delta.any():
                delta_bytes = delta.astype(np.float16).tobytes()
                row = {
                    "at": [offset + start],
                    "change": [delta_bytes],
                    "weight": [n_tokens],
                }
                yield pa.record_batch(row)
        offset += len(initial)


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the weighted mean delta of each parameter in a block, ignoring zero deltas.

    Otherwise, replicas that never saw a token would dilute the updates from those that did.
    """
    weighted_sums = weights = 0.0
    for batch in batches:
        for row in batch.to_pylist():
            delta = np.frombuffer(row["change"], np.float16).astype(np.float64)
            weighted_sums += row["weight"] * delta
            weights += row["weight"] * (delta != 0)
    mean_delta = (weighted_sums / np.maximum(weights, 1)).astype(np.float32)
    yield pa.record_batch({"at": [row["at"]], "change": [mean_delta.tobytes()]})


def fit(
    corpus: DataFrame,
    shape: NetworkShape = NetworkShape(),
    passes: int = 1,
    rate: float = 0.02,
    batch_tokens: int = 4_096,
    min_count: int = 5,
) -> MaskedModel:
    """Train a model on all tokens in the corpus's ``text`` column for ``passes`` epochs.

    Tokens that occur at least ``min_count`` times are modelled individually, the rest by suffix.
    Texts are not deduplicated. An empty corpus produces a model with a uniform distribution
    over tokens. The weights depend slightly on how the corpus is partitioned.
    """
    texts = corpus.select(sanitize_text("text").alias("text"))
    model = _init_unigram_model(texts, shape, min_count)
    bucket = pmod(xxhash64("text"), lit(_PHASES[-1]))
    for phase, (start_bucket, end_bucket) in enumerate(
        list(pairwise(_PHASES)) * passes, 1
    ):
        broadcast_model = corpus.sparkSession.sparkContext.broadcast(model)
        train_partition = partial(
            _train_replica, broadcast_model, rate / phase**0.5, batch_tokens
        )
        mean_updates = (
            corpus.filter((bucket >= start_bucket) & (bucket < end_bucket))
            .select(sanitize_text("text").alias("text"))
            .mapInArrow(train_partition, "at bigint, change binary, weight bigint")
            .groupBy("at")
            .applyInArrow(_average_updates, "at bigint, change binary")
            .toArrow()
        )
        broadcast_model.destroy()
        params = model.network.values()
        for offset, block in zip(
            mean_updates["at"].to_pylist(), mean_updates["change"]
        ):
            delta = np.frombuffer(block.as_py(), np.float32)
            params[offset : offset + len(delta)] += delta
        model = replace(model, network=model.network.with_values(params))
    return model

"""Toxicity classifier: a linear model on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Spark computes the per-class document
frequency of each hashed n-gram over all distinct examples. An n-gram's feature value is its
log-count ratio if the text contains it and 0 otherwise, so an insult has the same weight
regardless of text length. Logistic regression on these features then corrects for n-grams
that overlap or merely co-occur with the predictive ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from matinee.llm.hashing import HASH_INCREMENT, top_bits
from matinee.llm.learning import bounded_sample, log_loss, minimise, sigmoid
from matinee.llm.texts import (
    SPACE,
    WORD,
    Characters,
    kind_of,
    map_texts,
    sanitize_text,
    iter_text_chunks,
)
from matinee.operators.arrays import run_offsets, flatten_lists, parent_indices
from matinee.workspace import materialize

NGRAM_SIZES = (3, 4, 5, 6)

_BITS = 22

# Number of characters hashed at a time, regardless of text length.
_WINDOW = 2**15

# Counting sorts all n-grams in a chunk, which needs over 100 bytes of memory per byte of text.
_COUNTING_BYTES = 2**17

# Critical value of the likelihood-ratio statistic at p = 0.0001.
_SIGNIFICANT = 15.1

# Number of examples whose n-grams are flattened at a time while fitting the weights.
_FITTING_ROWS = 512


def _hash_ngrams(
    texts: pa.Array, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, for each window and n-gram size.

    Text is case-folded and non-word characters become spaces. Bucket 0 marks invalid n-grams.
    """
    characters = Characters(texts)
    max_size = max(sizes)
    codes = np.where(characters.classify(kind_of) == WORD, characters.codes, SPACE)
    # Each text includes its leading space, and an n-gram may end on its trailing space.
    char_to_text = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(characters.starts)
    )
    n_chars = len(char_to_text)
    codes = np.pad(codes, (0, max_size))
    char_to_text = np.pad(char_to_text, (0, max_size), constant_values=-1)
    for start in range(0, max(n_chars, 1), _WINDOW):
        end = min(start + _WINDOW, n_chars)
        text_idx = char_to_text[start:end].astype(np.int64)
        hashes = np.zeros(end - start, np.uint64)
        for size in range(1, max_size + 1):
            hashes += codes[start + size - 1 : end + size - 1]
            hashes *= HASH_INCREMENT
            if size in sizes:
                buckets = top_bits(hashes, _BITS)
                offset = max(size - 2, 0)
                buckets[
                    char_to_text[start + offset : end + offset]
                    != char_to_text[start:end]
                ] = 0
                yield text_idx, buckets


def _deduplicate_pairs(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and unpack (text index, value) pairs packed as ``text_idx << _BITS | value``."""
    sorted_keys = np.sort(np.concatenate(keys))
    sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
    return sorted_keys >> _BITS, sorted_keys & (2**_BITS - 1)


def _count_document_frequencies(
    sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
):
    """Count a partition's clean and toxic texts that have an n-gram in each hash bucket."""
    counts = np.zeros(2 << _BITS, np.int32)
    for chunk in iter_text_chunks(batches, _COUNTING_BYTES):
        keys = [
            text_idx << _BITS | buckets
            for text_idx, buckets in _hash_ngrams(chunk["text"], sizes)
        ]
        text_idx, buckets = _deduplicate_pairs(keys)
        np.add.at(
            counts, 2 * buckets + chunk["label"].to_numpy()[text_idx], np.int32(1)
        )
    clean, toxic = counts.reshape(-1, 2).T
    buckets = np.flatnonzero(clean[1:] + toxic[1:]).astype(np.int32) + 1
    yield pa.record_batch(
        {"cell": buckets, "clean": clean[buckets], "toxic": toxic[buckets]}
    )


def _select_discriminative_ngrams(
    examples_df: DataFrame, sizes: Sequence[int]
) -> pa.Table:
    """Return the hash bucket (``cell``) and log-count ``ratio`` of each significant n-gram."""
    counts_df = materialize(
        examples_df.distinct()
        .mapInArrow(
            partial(_count_document_frequencies, sizes),
            "cell int, clean int, toxic int",
        )
        .groupBy("cell")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    prior = ((total_toxic or 0) + 1) / ((total_clean or 0) + (total_toxic or 0) + 2)
    clean, toxic = col("clean"), col("toxic")

    def g_test_term(count: Column, class_prior: float) -> Column:
        expected = (clean + toxic) * class_prior
        return when(count > 0, 2 * count * log(count / expected)).otherwise(0.0)

    # Smoothing in proportion to the class priors gives an unseen n-gram a ratio of 0.
    ratio = log((toxic / prior + 2) / (clean / (1 - prior) + 2))
    return (
        counts_df.withColumn(
            "evidence", g_test_term(toxic, prior) + g_test_term(clean, 1 - prior)
        )
        .filter(col("evidence") >= _SIGNIFICANT)
        .select("cell", ratio.alias("ratio"))
        .toArrow()
        .sort_by("cell")
    )


def _find_ngram_indices(
    texts: pa.Array, sizes: Sequence[int], cells: np.ndarray
) -> pa.ListArray:
    """Return the indices into ``cells`` of the n-grams present in each text."""
    lookup = np.zeros(2**_BITS, np.min_scalar_type(len(cells)))
    lookup[cells] = np.arange(1, len(cells) + 1)
    keys = []
    for text_idx, buckets in _hash_ngrams(texts, sizes):
        positions = lookup.take(buckets)
        hits = np.flatnonzero(positions > 0)
        keys.append(text_idx[hits] << _BITS | positions[hits])
    text_idx, positions = _deduplicate_pairs(keys)
    offsets = run_offsets(np.bincount(text_idx, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (positions - 1).astype(np.int32)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with the hash bucket, log-count ratio and weight of each selected n-gram."""

    sizes: tuple[int, ...]
    cells: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic.

        A text with none of the model's n-grams, such as a null or empty one, is scored
        using only the bias.
        """
        return map_texts(self._probabilities, text, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        features = _find_ngram_indices(texts, self.sizes, self.cells)
        terms = (self.ratios * self.weights)[flatten_lists(features)]
        return pa.array(
            sigmoid(
                self.bias + np.bincount(parent_indices(features), terms, len(texts))
            )
        )


def fit(
    examples_df: DataFrame,
    sizes: Sequence[int] = NGRAM_SIZES,
    max_examples: int = 20_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on rows of ``text`` and ``label`` (1 for toxic, 0 for clean).

    Examples are deduplicated by text and label, because duplicates add no evidence. Ratios are
    computed over all examples. The model keeps every statistically significant n-gram, at most
    one per hash bucket, and fits their weights with an L2 ``penalty`` on a sample of at most
    ``max_examples`` rows. Rows with any other label are ignored. If only one class is present,
    every text is assigned that class. With no examples, every text scores 0.5.
    """
    sizes = tuple(sizes)
    examples_df = examples_df.filter(col("label").isin(0, 1)).select(
        sanitize_text("text").alias("text"), col("label").cast("int")
    )
    ngrams = _select_discriminative_ngrams(examples_df, sizes)
    buckets = ngrams["cell"].to_numpy()
    ratios = ngrams["ratio"].to_numpy()

    features = map_texts(
        partial(_find_ngram_indices, sizes=sizes, cells=buckets), "text", "array<int>"
    )
    sample = bounded_sample(examples_df, max_examples, key=("text", "label"))
    sample = (
        sample.select("draw", "label", features.alias("ngrams"))
        .toArrow()
        .sort_by("draw")
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = params[0], params[1:]
        loss = (penalty * weights @ weights + 0.1 * bias**2) / 2
        terms = ratios * weights
        gradient = np.append(0.1 * bias, penalty * weights)
        for batch in sample.to_batches(_FITTING_ROWS):
            labels = batch["label"].to_numpy()
            text_idx = parent_indices(batch["ngrams"])
            ngram_idx = flatten_lists(batch["ngrams"])
            margins = bias + np.bincount(text_idx, terms[ngram_idx], len(labels))
            errors = sigmoid(margins) - labels
            loss += log_loss(margins, labels)
            gradient[0] += errors.sum()
            gradient[1:] += ratios * np.bincount(
                ngram_idx, errors[text_idx], len(buckets)
            )
        return loss, gradient

    params = minimise(objective, np.zeros(len(buckets) + 1))
    return ToxicityModel(sizes, buckets, ratios, params[1:], float(params[0]))

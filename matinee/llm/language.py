"""Language identification with span-level labels for mixed-language text.

A word is a run of letters in a single script. The script restricts the candidates to languages
that used it in training, and the word's character n-grams give each candidate a naive Bayes
score. Viterbi decoding then finds the sequence of word labels with the highest total score,
minus a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from matinee.llm.hashing import SpanHasher, top_bits
from matinee.llm.texts import (
    SPACE,
    Characters,
    map_texts,
    run_indices,
    sanitize_text,
    iter_text_chunks,
)
from matinee.operators.arrays import run_offsets, concat_ranges
from matinee.workspace import materialize

UNDETERMINED = "und"

# The first code point of each Unicode range, and the script of the letters in it.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "other"),
    (0x0750, "Arabic"),
    (0x0780, "other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1780, "Khmer"),
    (0x1800, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3000, "Han"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB13, "other"),
    (0xFB50, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "other"),
    (0x20000, "Han"),
)
_SCRIPTS = ("no letter", *dict.fromkeys(script for _, script in SCRIPT_RANGES))
_MARK = len(_SCRIPTS)

# A language is a candidate for any script that makes up at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.01

_NGRAM_ORDERS = (1, 2, 3, 4)
_HASH_BITS = 17
_N_HASH_BUCKETS = 2**_HASH_BITS

# Fraction of each language's probability mass spread uniformly over all hash buckets.
_SMOOTHING = 0.01

# Memory per chunk grows with the number of languages, so this budget is divided among them.
_CHUNK_BYTES = 2**23

_RESULT_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


def _get_script(character: str) -> int:
    if character.isalpha():
        index = bisect_right(SCRIPT_RANGES, ord(character), key=lambda entry: entry[0])
        return _SCRIPTS.index(SCRIPT_RANGES[index - 1][1])
    return _MARK if unicodedata.category(character).startswith("M") else 0


class _Words:
    """Words in a batch of texts. ``form`` indexes the distinct words, each analysed only once."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        scripts = characters.classify(_get_script)
        if (is_mark := scripts == _MARK).any():
            # A combining mark inherits the script of the preceding character.
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
            ]
        self.starts, self.ends, self.bounds = characters.runs(scripts)
        self.text_starts = characters.starts
        self._hash = SpanHasher(np.where(scripts > 0, characters.codes, SPACE))
        forms = pa.array(self._hash(self.starts - 1, self.ends + 1)).dictionary_encode()
        self.form = forms.indices.to_numpy()
        representatives = np.zeros(len(forms.dictionary), np.int64)
        representatives[self.form] = np.arange(len(self.form))
        self._form_starts = self.starts[representatives]
        self.form_letters = self.ends[representatives] - self._form_starts
        self.form_scripts = scripts[self._form_starts]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield form indices and hash buckets for each n-gram order, including word boundaries."""
        for order in _NGRAM_ORDERS:
            counts = np.maximum(self.form_letters + 3 - order, 0)
            starts = concat_ranges(counts, self._form_starts - 1)
            yield run_indices(counts), top_bits(
                self._hash(starts, starts + order), _HASH_BITS
            )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language. Extra buckets hold per-script letter counts."""
    counts = defaultdict(lambda: np.zeros(_N_HASH_BUCKETS + len(_SCRIPTS)))
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES // 4):
        for lang in pc.unique(chunk["lang"]).to_pylist():
            words = _Words(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            form_counts = np.bincount(words.form).astype(float)
            for form_ids, buckets in words.ngrams():
                counts[lang][:_N_HASH_BUCKETS] += np.bincount(
                    buckets, form_counts[form_ids], _N_HASH_BUCKETS
                )
            letter_counts = form_counts * words.form_letters
            counts[lang][_N_HASH_BUCKETS:] += np.bincount(
                words.form_scripts, letter_counts, len(_SCRIPTS)
            )
    for lang, lang_counts in counts.items():
        buckets = np.flatnonzero(lang_counts).astype(np.int32)
        langs = pa.repeat(lang, len(buckets))
        yield pa.record_batch(
            {"lang": langs, "cell": buckets, "n": lang_counts[buckets]}
        )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each row of scores, in consecutive sequences of ``lengths`` rows.

    Sequences are batched longest first, so each time step is one contiguous array slice.
    Ties prefer staying in the same state, then the lowest state index.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = concat_ranges(lengths)
    offsets = run_offsets(np.bincount(time_steps))
    positions = offsets[time_steps] + np.repeat(length_rank, lengths)
    # After the forward pass, holds each state's best path score relative to the best at that step.
    trellis = np.empty(scores.shape[::-1], np.float32)
    trellis[:, positions] = scores.T
    step_ranges = list(pairwise(offsets.tolist()))
    previous = np.zeros((len(trellis), len(lengths)), np.float32)
    for start, end in step_ranges:
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    states = trellis.argmax(axis=0)
    keeps_state = trellis >= -penalty
    columns = np.arange(len(positions))
    for (start, end), (prev_start, _) in pairwise(reversed(step_ranges)):
        next_states = states[start:end]
        rows = slice(prev_start, prev_start + end - start)
        np.copyto(
            states[rows], next_states, where=keeps_state[next_states, columns[rows]]
        )
    return states[positions]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, and the scripts each language uses."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    switch_penalty: float

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's primary ``lang``, a ``score`` in [0, 1] and its ``spans``.

        Spans are zero-based ``[start, end)`` character ranges that together cover all words.
        A language's score is the fraction of the text's letters in its spans, with each span
        weighted by the probability of its label. The highest score wins, with ties broken by
        language sort order. Letters in a script that no language uses add to no language's score.
        Texts that are null or have no letters get ``und``, a score of 0 and no spans, as do
        all texts if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
        return map_texts(
            self._identify,
            text,
            _RESULT_SCHEMA,
            _CHUNK_BYTES // (len(self.languages) + 2),
        )

    def _form_scores(self, words: _Words) -> np.ndarray:
        """Score each distinct word for every language, relative to its best-scoring language."""
        scores = np.zeros((len(self.languages), len(words.form_letters)))
        for form_ids, buckets in words.ngrams():
            for totals, log_probs in zip(scores, self.log_probabilities):
                totals += np.bincount(
                    form_ids, log_probs.take(buckets), len(totals)
                ) / len(_NGRAM_ORDERS)
        is_candidate = self.uses_script[:, words.form_scripts]
        scores -= scores.max(axis=0, where=is_candidate, initial=scores.min(initial=0))
        # One outlier word never justifies switching away and back, but a script change always does.
        scores = np.maximum(scores, -self.switch_penalty)
        scores[~is_candidate] = -4 * self.switch_penalty
        return np.ascontiguousarray(scores.T, np.float32)

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = _Words(texts)
        scores = self._form_scores(words)[words.form]
        word_counts = np.diff(words.bounds)
        states = viterbi(scores, word_counts, self.switch_penalty)
        text_ids = run_indices(word_counts)

        first_words = np.flatnonzero(
            np.diff(text_ids * len(self.languages) + states, prepend=-1)
        )
        last_words = np.append(first_words, len(states))[1:] - 1
        span_text_ids = text_ids[first_words]
        span_states = states[first_words]
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(first_words)), span_states
        ] / likelihoods.sum(axis=1)

        known_letters = (
            words.form_letters * self.uses_script.any(axis=0)[words.form_scripts]
        )
        weighted_letters = np.zeros((len(texts), len(self.languages)))
        span_letters = np.add.reduceat(known_letters[words.form], first_words)
        np.add.at(
            weighted_letters, (span_text_ids, span_states), span_letters * confidence
        )
        total_letters = np.bincount(text_ids, words.ends - words.starts, len(texts))

        labels = pa.array([*self.languages, UNDETERMINED])
        offsets = words.text_starts[span_text_ids]
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first_words] - offsets,
                words.ends[last_words] - offsets,
                labels.take(span_states),
            ],
            ["start", "end", "lang"],
        )
        span_bounds = np.searchsorted(first_words, words.bounds).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                labels.take(
                    np.where(
                        word_counts > 0,
                        weighted_letters.argmax(axis=1),
                        len(self.languages),
                    )
                ),
                np.minimum(
                    weighted_letters.max(axis=1) / np.maximum(total_letters, 1), 1.0
                ),
                pa.ListArray.from_arrays(span_bounds, spans),
            ],
            ["lang", "score", "spans"],
        )


def fit(
    examples: DataFrame, switch_penalty: float = 10.0, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    ``switch_penalty`` is in nats. Languages whose texts contain no letters are omitted.
    The model uses 0.5 MB per language; exceeding ``max_languages`` raises ``ValueError``.
    """
    counts_df = materialize(
        examples.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitize_text("text").alias("text"))
        .mapInArrow(_count, "lang string, cell int, n double")
        .groupBy("lang", "cell")
        .agg(F.sum("n").cast("float").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    counts = counts_df.toArrow()
    matrix = np.zeros((len(languages), _N_HASH_BUCKETS + len(_SCRIPTS)), np.float32)
    lang_indices = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    matrix[lang_indices.to_numpy(), counts["cell"].to_numpy()] = counts["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1)[:, None]
        for part in np.hsplit(matrix, [_N_HASH_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _N_HASH_BUCKETS
    )
    return LanguageModel(
        tuple(languages),
        log_probabilities,
        script_freqs >= _MIN_SCRIPT_SHARE,
        switch_penalty,
    )

"""A token vocabulary that grows with the corpus and falls back to suffixes for rare tokens."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from matinee.llm.hashing import SpanHasher, mix, top_bits
from matinee.llm.texts import Characters, kind_of, iter_text_chunks
from matinee.operators.arrays import run_offsets

_SUFFIX_LENGTH = 3

# Out-of-vocabulary key. As the largest unsigned value, it is a sentinel that ends every lookup.
_OTHER = -1

# Number of counts a task buffers before merging and emitting them.
_MAX_BUFFERED_COUNTS = 2**19


class _Tokens:
    """A tokenized batch of texts: 64-bit token hashes (``keys``) and per-text ``counts``."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        self._starts, self._ends, offsets = characters.runs(
            characters.classify(kind_of)
        )
        self._hasher = SpanHasher(characters.codes)
        self.keys = self._hasher(self._starts, self._ends)
        self.counts = np.diff(offsets)

    def endings(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the suffix hashes of the selected tokens."""
        starts = self._starts[indices]
        ends = self._ends[indices]
        return mix(self._hasher(np.maximum(starts, ends - _SUFFIX_LENGTH), ends))


def _merge_counts(counts: pa.Table) -> pa.Table:
    by_token = counts.group_by("token", use_threads=False)
    sums = by_token.aggregate([("ending", "min"), ("n", "sum")])
    return sums.select(["token", "ending_min", "n_sum"]).rename_columns(
        counts.column_names
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in iter_text_chunks(batches):
        tokens = _Tokens(chunk["text"])
        keys = tokens.keys.view(np.int64)
        suffixes = tokens.endings().view(np.int64)
        counts = pa.table({"token": keys, "ending": suffixes, "n": np.ones_like(keys)})
        buffer.append(_merge_counts(counts))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(pa.concat_tables(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from _merge_counts(pa.concat_tables(buffer)).to_batches()


class Vocabulary(NamedTuple):
    """Entries sorted by key, each with an occurrence count and a distinct token count.

    ``starts`` maps a key's top bits to the index at which its lookup begins.
    """

    keys: np.ndarray
    counts: np.ndarray
    n_distinct: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame, min_count: int) -> Vocabulary:
        """Build a vocabulary of tokens that occur at least ``min_count`` times in column ``text``.

        Rarer tokens are grouped by their three-character suffix. Groups that are still below
        ``min_count`` map to the last (out-of-vocabulary) entry.
        """

        def merge_rare(entries_df: DataFrame, key: str, fallback: str) -> DataFrame:
            group_key = expr(f"if(n >= {int(min_count)}, {key}, {fallback})").alias(
                "key"
            )
            sums = (F.sum(name).alias(name) for name in ("n", "n_distinct"))
            return entries_df.groupBy(group_key).agg(*sums)

        tokens_df = (
            texts_df.mapInArrow(_count_tokens, "token bigint, ending bigint, n bigint")
            .groupBy("token", "ending")
            .agg(F.sum("n").alias("n"), lit(1).alias("n_distinct"))
        )
        counts = merge_rare(
            merge_rare(tokens_df, "token", "ending"), "key", str(_OTHER)
        ).toArrow()
        keys = np.append(counts["key"].to_numpy(), _OTHER).view(np.uint64)
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = (
            np.bincount(inverse[:-1], counts[name], len(keys))
            for name in ("n", "n_distinct")
        )
        starts = run_offsets(np.bincount(top_bits(keys, len(keys).bit_length())))
        return cls(keys, *sums, starts.astype(np.min_scalar_type(len(keys))))

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index of every token and the number of tokens in each text."""
        tokens = _Tokens(texts)
        indices = self._find(tokens.keys)
        rare = np.flatnonzero(indices == len(self.keys) - 1)
        indices[rare] = self._find(tokens.endings(rare))
        return indices, tokens.counts

    def _find(self, keys: np.ndarray) -> np.ndarray:
        indices = self.starts.take(top_bits(keys, len(self.keys).bit_length())).astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys.take(indices) < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.keys.take(indices[pending]) < keys[pending]]
        return np.where(self.keys.take(indices) == keys, indices, len(self.keys) - 1)

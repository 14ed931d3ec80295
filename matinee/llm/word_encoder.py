"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library.

The library is slow on full texts, which mostly repeat the same words. This module splits texts
into words, encodes only those missing from a per-task cache, and concatenates the ids. The
result is identical to encoding the whole text with the library.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from matinee.llm.packed import as_binary, get_id_width, unpack
from matinee.llm.texts import chunk_slices, sanitize_text
from matinee.operators.arrays import run_offsets

# Possible leading bytes of a UTF-8 whitespace character.
_BLANK_LEADS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

_CHUNK_BYTES = 2**22
_CALL_BYTES = 2**13

# A task clears its cache when the cached words exceed this size.
_KNOWN_BYTES = 2**24


def _byte_mask(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_IS_SOLID = ~_byte_mask(_BLANK_LEADS)
_IS_LETTER = _byte_mask(string.ascii_letters.encode())


def _find_safe_boundaries(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space or newline that is followed by non-whitespace in the same string.

    The tokenizer's split pattern always starts a match there, regardless of the preceding text.
    """
    is_boundary = np.zeros(len(raw) + 1, bool)
    whitespace_idx = np.flatnonzero((raw[:-1] == ord(" ")) | (raw[:-1] == ord("\n")))
    is_boundary[whitespace_idx] = _IS_SOLID[raw[whitespace_idx + 1]]
    is_boundary[offsets - 1] = False
    return is_boundary


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the offset of each text's first word.

    Splits occur at safe boundaries and between a letter and a following comma or period.
    """
    raw, sizes = unpack(texts, 1)
    text_offsets = run_offsets(sizes)
    is_boundary = _find_safe_boundaries(raw, text_offsets)
    before_punctuation = np.flatnonzero((raw[1:] == ord(",")) | (raw[1:] == ord(".")))
    is_boundary[before_punctuation + 1] = _IS_LETTER[raw[before_punctuation]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return as_binary(raw, np.diff(word_offsets)), np.searchsorted(
        word_offsets, text_offsets
    )


class _WordCache:
    """A per-task tokenizer with a cache of encoded words."""

    def __init__(self, definition: str, id_bytes: int):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._kind = f"<u{id_bytes}"
        self._tokenizer.encode_special_tokens = True
        # A byte-level token string has one character per byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses."""
        if self._words.nbytes > _KNOWN_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        n_cached = len(self._ids)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        self._words = dict_array.dictionary
        return self._ids.take(dict_array.indices[n_cached:])

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode words concatenated at safe boundaries, which is much faster than one at a time."""
        raw, sizes = unpack(words, 1)
        offsets = run_offsets(sizes)
        is_run_start = ~_find_safe_boundaries(raw, offsets)[offsets]
        is_run_start |= np.diff(offsets // _CALL_BYTES, prepend=-1) > 0
        runs = (
            as_binary(raw, np.diff(offsets[is_run_start])).cast(pa.string()).to_pylist()
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([run])[0].ids for run in runs), self._kind
        )
        return as_binary(
            ids, np.diff(np.searchsorted(run_offsets(self._token_sizes[ids]), offsets))
        )


@dataclass(frozen=True)
class WordEncoder:
    """A tokenizer definition, serialized with each task so executors do not need the file."""

    definition: str
    n_ids: int

    @classmethod
    def from_file(cls, path: str) -> WordEncoder:
        """Load a tokenizer, which must split by the byte-level pattern and leave text unchanged."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(map(config.get, ("normalizer", "truncation", "padding")))
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        return cls(
            definition, len(config["model"]["vocab"]) + len(config["added_tokens"])
        )

    @property
    def id_bytes(self) -> int:
        """Number of bytes per token id in the output of `encode`."""
        return get_id_width(self.n_ids)

    def encode(self, text: Column | str, end_id: int) -> Column:
        """Encode a text as packed token ids, followed by ``end_id``.

        A null text yields only ``end_id``. Special token strings are treated as ordinary text.
        """

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _WordCache(self.definition, self.id_bytes)
            for texts in batches:
                for rows in chunk_slices(texts, _CHUNK_BYTES):
                    words, text_offsets = _words(texts[rows])
                    ids, counts = unpack(cache.ids_of(words), self.id_bytes)
                    offsets = run_offsets(counts)[text_offsets]
                    yield as_binary(
                        np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
                    )

        # Marked nondeterministic only so that Spark never encodes a text twice in one plan.
        return arrow_udf(encode_texts, "binary").asNondeterministic()(
            sanitize_text(text)
        )

"""Text columns as NumPy arrays, in chunks of bounded size, for the work inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from matinee.llm.hashing import SpanHasher
from matinee.operators.arrays import run_offsets

CHUNK_BYTES = 2**20

# What a row counts for besides its text, so that empty texts fill a chunk too.
_ROW_BYTES = 256

BLANK, WORD, SYMBOL, LINE_BREAK = range(4)
SPACE = np.uint32(ord(" "))


def sanitize_text(text: Column | str) -> Column:
    """The text with null as empty, and bytes that are not UTF-8 as replacement characters."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column), lit(""))


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Runs of rows that hold at most ``size`` bytes besides their last text."""
    before = run_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    cuts = np.flatnonzero(np.diff(before // size)) + 1
    return [slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(texts)])]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut into `chunks`."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch["text"], size))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    returns: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """A column with the values that ``function`` gives each chunk of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in chunk_slices(texts, size)]
        )

    return arrow_udf(apply, returns)(sanitize_text(text))


def kind_of(character: str) -> int:
    """Whether a character is a blank, a line break, part of a word or any other symbol."""
    if character.isspace():
        return LINE_BREAK if character == "\n" else BLANK
    return WORD if unicodedata.category(character)[0] in "LMN" else SYMBOL


class Spans(NamedTuple):
    """Stretches of characters; those of text ``t`` are ``bounds[t]`` up to ``bounds[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Characters:
    """The code points of several texts in one array, with a space before and after each text."""

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        strings = (pc.utf8_lower(texts) if fold_case else texts).to_pylist()
        self.codes = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        self.starts = 1 + run_offsets(np.fromiter(map(len, strings), np.int64) + 1)

    def classify(self, rule: Callable[[str], int]) -> np.ndarray:
        """The class from 0 to 255 of each character. ``rule`` sees each distinct one once."""
        occurs = np.bincount(self.codes[self.codes > 127], minlength=128) > 0
        occurs[:128] = True
        table = np.zeros(len(occurs), np.uint8)
        table[occurs] = [rule(chr(code)) for code in np.flatnonzero(occurs).tolist()]
        return table.take(self.codes)

    def runs(self, classes: np.ndarray) -> Spans:
        """The longest stretches of one class, other than class 0, which must hold the space."""
        edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        inside = np.flatnonzero(classes[edges])
        starts = edges[inside]
        return Spans(starts, edges[inside + 1], np.searchsorted(starts, self.starts))


def hash_tokens(
    texts: pa.Array, rule: Callable[[str], int] = kind_of, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of characters of one class, and the number of runs in each text."""
    characters = Characters(texts, fold_case)
    starts, ends, bounds = characters.runs(characters.classify(rule))
    return SpanHasher(characters.codes)(starts, ends), np.diff(bounds)


def run_indices(counts: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs of the given sizes, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)

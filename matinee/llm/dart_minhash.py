"""Weighted shingle sets and their DartMinHash signatures, computed inside executor tasks.

Follows Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has its
own weight-time plane. The weight axis is divided into regions of doubling height, and each region
into unit areas along the time axis. An area contains a Poisson-distributed number of darts, seeded
only by the element and the area, so all sets share the same darts. A dart hits a set if it lands
below the element's weight in that set. Each dart is hashed to one signature coordinate, which
keeps the earliest hit. The probability that two signatures agree in a coordinate then equals the
weighted Jaccard similarity of their sets.

Only the first few darts per coordinate are generated, so a signature of size k costs about
``k log k`` darts plus one per region, rather than k hashes per element.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.llm.hashing import HASH_INCREMENT, SpanHasher, mix, top_bits
from matinee.llm.texts import hash_tokens, run_indices
from matinee.operators.arrays import run_offsets, concat_ranges

# Inverse CDF lookup table for Poisson(1): maps a 16-bit random value to an area's dart count.
_N_DARTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# A dart is a 64-bit hash, interpreted as a position within its area and a signature coordinate.
_DART = np.dtype([("time", "<u4"), ("height", "<u2"), ("coordinate", "<u2")])


class WeightedSets(NamedTuple):
    """Non-empty sets of ``sizes`` distinct, positively weighted elements, stored contiguously."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-element values within each set."""
        return np.add.reduceat(values, run_offsets(self.sizes)[:-1])


def _is_word_char(character: str) -> int:
    return int(not character.isspace())


def build_shingle_sets(texts: pa.Array, n_words: int) -> WeightedSets:
    """Build each text's shingles of ``n_words`` lowercased words, weighted by frequency.

    Words are split on whitespace. An empty text, or one with fewer words, yields a single shingle.
    """
    word_hashes, word_counts = hash_tokens(texts, _is_word_char)
    word_offsets = run_offsets(word_counts)
    n_shingles = np.maximum(word_counts - n_words + 1, 1)
    starts = concat_ranges(n_shingles, word_offsets[:-1])
    ends = np.minimum(starts + n_words, np.repeat(word_offsets[1:], n_shingles))
    shingles = SpanHasher(word_hashes)(starts, ends)
    offsets = run_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    sizes = np.diff(np.searchsorted(run_starts, offsets))
    return WeightedSets(shingles[run_starts[:-1]], np.diff(run_starts), sizes)


class _Regions(NamedTuple):
    """Per-region arrays: set index, seed, height, and fraction covered by the element's weight."""

    owner: np.ndarray
    seed: np.ndarray
    height: np.ndarray
    covered: np.ndarray

    @classmethod
    def of(cls, sets: WeightedSets) -> _Regions:
        n_regions = np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
        element_idx = run_indices(n_regions)
        level = concat_ranges(n_regions)
        seed = mix(sets.elements[element_idx] ^ mix(level.view(np.uint64)))
        height = 1 << level
        coverage = (sets.weights[element_idx] - (height - 1)) / height
        return cls(
            run_indices(sets.sizes)[element_idx], seed, height.astype(float), coverage
        )

    def throw(self, start: np.ndarray, end: np.ndarray, min_times: np.ndarray) -> None:
        """Update ``min_times`` in place with darts from areas starting in each set's time range."""
        first, stop = (
            np.ceil(time[self.owner] * self.height).astype(int) for time in (start, end)
        )
        region = run_indices(stop - first)
        area = concat_ranges(stop - first, first)
        seeds = mix(self.seed[region] + HASH_INCREMENT * area.view(np.uint64))
        n_darts = _N_DARTS.take(top_bits(seeds, 16))
        area_idx = run_indices(n_darts)
        dart_idx = np.arange(len(area_idx)) - run_offsets(n_darts).take(area_idx)
        darts = mix(
            seeds.take(area_idx) + HASH_INCREMENT * dart_idx.view(np.uint64)
        ).view(_DART)

        region = region.take(area_idx)
        size = min_times.shape[1]
        times = (area.take(area_idx) + darts["time"] * 2.0**-32) / self.height.take(
            region
        )
        times[darts["height"] * 2.0**-16 >= self.covered.take(region)] = np.inf
        coordinates = darts["coordinate"] * np.int64(size) >> 16
        np.minimum.at(
            min_times.ravel(), self.owner.take(region) * size + coordinates, times
        )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute ``size`` 16-bit fingerprints per set, one for each coordinate's earliest dart."""
    regions, min_times = _Regions.of(sets), np.full((len(sets.sizes), size), np.inf)
    # Each set receives about one hit per coordinate per period.
    period = size / sets.totals(sets.weights)
    start = np.zeros_like(period)
    end = (math.log(size) + 1) * period
    while len(regions.owner):
        regions.throw(start, end, min_times)
        pending_idx = np.flatnonzero((min_times.max(axis=1) > end)[regions.owner])
        regions = _Regions(*(column.take(pending_idx) for column in regions))
        start, end = end, end + 2 * period
    return mix(min_times.view(np.uint64)).astype("<u2")

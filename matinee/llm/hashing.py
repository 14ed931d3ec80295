"""Vectorised hash functions that are deterministic across machines."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + HASH_INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** bits`` slots."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


class SpanHasher:
    """A polynomial rolling hash that hashes any array span in O(1), independent of its position."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._powers = np.cumprod(np.full(self._size + 1, HASH_INCREMENT))
        self._sums = np.zeros(self._size + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unscale = np.uint64(pow(int(HASH_INCREMENT), -self._size, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # Each span's polynomial is scaled by a power that depends on its offset; divide it out.
        polynomial = (self._sums[ends] - self._sums[starts]) * self._powers[
            self._size - starts
        ]
        return mix(polynomial * self._unscale + (ends - starts).astype(np.uint64))

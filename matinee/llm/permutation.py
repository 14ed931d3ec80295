"""Keyed pseudorandom permutation of an index range of any size, without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

from matinee.llm.hashing import mix


class Permutation:
    """A bijection on ``0 .. size - 1``, determined by a key.

    An eight-round Feistel network permutes the smallest domain of ``4 ** k`` values that covers
    ``size``. Out-of-range results are permuted again until in range (cycle walking), preserving
    the bijection (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._keys)

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"numbers must lie from 0 up to {self._size}")
        mask = (np.uint64(1) << self._half) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix(right ^ key) & mask)
            values[pending] = right << self._half | left
            pending = pending[values[pending] >= self._size]
        return values.view(np.int64)

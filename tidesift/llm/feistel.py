"""Pseudorandom permutations of any size, without a lookup table or sort (Black and Rogaway, CT-RSA 2002)."""

from collections.abc import Callable

import numpy as np

from tidesift.llm.arrays import splitmix64_mix, random_keys

_N_KEYS = 8


class Permutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``seed``.

    A Feistel network permutes a domain whose size is rounded up to a power of four. Cycle walking re-encrypts
    out-of-range values until they fall below ``size``, which takes fewer than four steps on average.
    """

    def __init__(self, size: int, seed: int):
        self._size = size
        self._half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._keys = random_keys(seed, _N_KEYS)

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Return the permuted position of each value."""
        return self._walk(values, self._encipher)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each permuted position. Inverse of :meth:`forward`."""
        return self._walk(positions, self._decipher)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (splitmix64_mix(right + key) & self._mask)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (splitmix64_mix(left + key) & self._mask), left
        return left << self._half_bits | right

    def _walk(
        self, values: np.ndarray, cipher_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        result = np.asarray(values).astype(np.uint64)
        if (result >= self._size).any():
            raise ValueError(f"Only values from 0 to {self._size - 1} have a place.")
        pending_indices = np.arange(len(result))
        while len(pending_indices):
            result[pending_indices] = cipher_fn(result[pending_indices])
            pending_indices = pending_indices[result[pending_indices] >= self._size]
        return result.astype(np.int64)

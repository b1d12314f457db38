"""A keyed permutation of 0..n-1 that any task can evaluate without a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from tripledger.llm.arrays import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle-walking (Black and Rogaway, 2002).

    An output of ``size`` or greater is re-encrypted, on average fewer than four times.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8")

    def _walk(self, values: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = values.astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only values from 0 to {self.size - 1} can be permuted.")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = np.uint64((1 << half_bits) - 1)
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            left = values[pending_indices] >> half_bits
            right = values[pending_indices] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            # Undo the final swap so that running the rounds in reverse order gives the inverse.
            values[pending_indices] = right << half_bits | left
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)

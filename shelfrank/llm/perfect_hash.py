"""Minimal perfect hash function for 128-bit keys, based on Limasset et al. (2017)."""

from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.arrays import lengths_to_offsets, mix_bits
from shelfrank.llm.bits import BitVector

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps `n` keys one-to-one to `0 .. n - 1` in about 3.5 bits per key, without storing the keys.

    Each level is a bit array into which the remaining keys are hashed. A key with no collision
    sets its bit; colliding keys move to the next level. A key's index is the rank of its bit.
    Keys are passed as two uint64 arrays holding their high and low halves.
    """

    level_sizes: list[int]
    bits: BitVector

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build the hash function from one or more distinct keys."""
        levels = []
        while len(high):
            if len(levels) == 64:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(64, _BITS_PER_KEY * len(high))
            positions = _places(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        return cls([*map(len, levels)], BitVector.of(np.concatenate(levels)))

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            positions = start + _places(high[pending], low[pending], level, size)
            is_set = self.bits.get(positions)
            indices[pending[is_set]] = self.bits.rank(positions[is_set])
            pending = pending[~is_set]
        return indices


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix_bits(high + mix_bits(low + np.uint64(level))) % np.uint64(size)).astype(
        np.int64
    )

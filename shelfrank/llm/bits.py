"""A bit vector with rank and select, used by the succinct data structures in this package."""

from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BITS = np.array([(1 << n) - 1 for n in range(65)], dtype=np.uint64)


class BitVector(NamedTuple):
    """A vector of fewer than 2**32 bits in 512-bit blocks, with the set-bit count before each.

    The counts add 1/16 space overhead. All lookups are vectorized.
    """

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Build a bit vector from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed)
        padded = np.concatenate([packed, np.zeros(padding, dtype=np.uint8)])
        blocks = padded.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1))[:-1].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        n_blocks = len(data) // (_BLOCK_BITS // 8 + 4)
        blocks = np.frombuffer(data, "<u8", n_blocks * _BLOCK_WORDS).reshape(
            -1, _BLOCK_WORDS
        )
        return cls(blocks, np.frombuffer(data, "<u4", offset=blocks.nbytes))

    def to_bytes(self) -> bytes:
        """Serialize the blocks followed by their 32-bit counts, all little-endian."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    def unpack(self, length: int | None = None) -> np.ndarray:
        """Return the first `length` bits as booleans. Defaults to all, including zero padding."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        byte_values = self.blocks.view(np.uint8).ravel()[positions >> 3]
        return (byte_values >> (positions & 7) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        rank_in_block = np.bitwise_count(self.blocks[block_idx] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block_idx] + rank_in_block

    def select(self, ranks: np.ndarray, bit: bool = True) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        word_idx, rank_in_word = _locate(
            np.bitwise_count(words), ranks - block_ranks[block_idx]
        )
        word_bytes = np.take_along_axis(words, word_idx[:, None], axis=1).view(np.uint8)
        bit_offset, _ = _locate(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), rank_in_word
        )
        return _BLOCK_BITS * block_idx + 64 * word_idx + bit_offset


def _locate(counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, return the column containing the given rank and the rank within it."""
    is_before = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )

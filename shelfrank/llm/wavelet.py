"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), over the token ids of one shard."""

from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np

from shelfrank.llm.bits import BitVector

_POSITIONS_PER_BATCH = 65_536


class WaveletMatrix:
    """A sequence of token ids stored as bit planes that can be queried without unpacking.

    Each id is encoded as its index in `alphabet`, most frequent first, so the high planes are
    sparse and compress well. The first plane holds the most significant bit of every code. Each
    subsequent plane holds the next bit, after stably sorting the codes by the previous bit.
    """

    def __init__(self, length: int, alphabet: np.ndarray, planes: Sequence[BitVector]):
        self.length = length
        self.alphabet = alphabet
        self.planes = planes
        self._zeros = [
            length - int(plane.rank(np.array([length]))[0]) for plane in planes
        ]

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), dtype=np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitVector.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), alphabet.astype(ids.dtype), planes)

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.length, dtype=np.min_scalar_type(len(self.alphabet)))
        for shift, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bits = plane.unpack(self.length)
            prev_codes = np.empty_like(codes)
            prev_codes[np.flatnonzero(~bits)] = codes[:n_zeros]
            prev_codes[np.flatnonzero(bits)] = codes[n_zeros:] | (1 << shift)
            codes = prev_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), dtype=np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = self._follow(level, positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of `token` in the position range `[start, stop)`."""
        run_start, run_stop = self._run_of(self._bits_of(token), start, stop)
        return run_stop - run_start

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield the positions of `token` in ascending order, in batches of bounded size."""
        bits = self._bits_of(token)
        run_start, run_stop = self._run_of(bits, 0, self.length)
        for start in range(run_start, run_stop, _POSITIONS_PER_BATCH):
            positions = np.arange(start, min(run_stop, start + _POSITIONS_PER_BATCH))
            for plane, n_zeros, bit in zip(
                self.planes[::-1], self._zeros[::-1], bits[::-1]
            ):
                positions = plane.select(positions - n_zeros * bit, bit)
            yield positions

    def _bits_of(self, token: int) -> list[bool] | None:
        """Return the token's bit in each plane, or None if it does not occur."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return None
        return [
            bool(codes[0] >> shift & 1) for shift in reversed(range(len(self.planes)))
        ]

    def _run_of(self, bits: list[bool] | None, start: int, stop: int) -> list[int]:
        """Map the codes in `[start, stop)` that match `bits` to their range after the final sort."""
        if bits is None or stop <= start:
            return [0, 0]
        bounds = np.clip([start, stop], 0, self.length)
        for level, bit in enumerate(bits):
            bounds = self._follow(level, bounds, bit)
        return bounds.tolist()

    def _follow(
        self, level: int, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        n_ones = self.planes[level].rank(positions)
        return np.where(bits, self._zeros[level] + n_ones, positions - n_ones)

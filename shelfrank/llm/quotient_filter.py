"""The counting quotient filter of Pandey, Bender, Johnson and Patro (2017)."""

import struct
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_MAX_LOAD = 0.9
_MIN_REMAINDER_BITS = 2
_HEADER_FORMAT = "<BBQ"


class QuotientFilter(NamedTuple):
    """A multiset of 2- to 32-bit fingerprints whose slots store only the low bits (the remainder).

    The high bits (the quotient) select a fingerprint's home slot. Remainders with the same quotient
    form a sorted run that starts at the home slot, or is shifted right by earlier runs. A count
    above one is stored after its remainder, using one counter slot per digit. Fingerprints are
    therefore stored in order, and filters of any size merge losslessly like sorted lists.
    """

    fingerprint_bits: int
    remainder_bits: int
    slots: np.ndarray
    is_home: np.ndarray
    is_run_end: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        """Build a filter from one or more fingerprints and their `counts`."""
        order = np.argsort(fingerprints, kind="stable")
        group_starts = run_offsets(fingerprints[order])[:-1]
        distinct = fingerprints[order[group_starts]]
        extra_counts = np.add.reduceat(counts[order], group_starts) - 1

        quotient_bits = int(len(distinct) / _MAX_LOAD).bit_length()
        remainder_bits = max(_MIN_REMAINDER_BITS, fingerprint_bits - quotient_bits)
        quotients = distinct >> remainder_bits
        mask = (1 << remainder_bits) - 1
        n_digits = -(-np.frexp(extra_counts)[1] // remainder_bits)
        packed_starts = lengths_to_offsets(1 + n_digits)[:-1]
        starts = packed_starts + np.maximum.accumulate(quotients - packed_starts)

        slots = np.zeros(starts[-1] + 1 + n_digits[-1], dtype="<u4")
        is_home, is_run_end, is_counter = np.zeros((3, len(slots)), dtype=bool)
        counter_slots = concat_ranges(starts + 1, n_digits)
        slots[starts] = distinct & mask
        slots[counter_slots] = (
            np.repeat(extra_counts, n_digits)
            >> (remainder_bits * concat_ranges(0, n_digits))
            & mask
        )
        is_home[quotients] = is_counter[counter_slots] = True
        is_run_end[(starts + n_digits)[run_offsets(quotients)[1:] - 1]] = True
        return cls(
            fingerprint_bits, remainder_bits, slots, is_home, is_run_end, is_counter
        )

    @classmethod
    def merge(cls, filters: Sequence[Self]) -> Self:
        """Merge filters and sum their counts, using a stable sort to combine their sorted runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        return cls.of(fingerprints, counts, filters[0].fingerprint_bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.is_home)
        stops = np.flatnonzero(self.is_run_end) + 1
        starts = np.maximum(quotients, np.concatenate([[0], stops[:-1]]))
        used_slots = concat_ranges(starts, stops - starts)
        values = self.slots[used_slots].astype(np.int64)
        is_digit = self.is_counter[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        fingerprints = (
            np.repeat(quotients, stops - starts)[entry_starts] << self.remainder_bits
        )
        powers = np.maximum(
            concat_ranges(-1, np.diff(entry_starts, append=len(used_slots))), 0
        )
        extra_counts = np.add.reduceat(
            values * is_digit << self.remainder_bits * powers, entry_starts
        )
        return fingerprints | values[entry_starts], 1 + extra_counts

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by each slot's three flags and remainder bits."""
        slot_bytes = self.slots.view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(
            slot_bytes, axis=1, count=self.remainder_bits, bitorder="little"
        )
        table = np.column_stack([self.is_home, self.is_run_end, self.is_counter, bits])
        header = struct.pack(
            _HEADER_FORMAT, self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        return header + np.packbits(table).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        fingerprint_bits, remainder_bits, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        table = np.unpackbits(body, count=n_slots * (3 + remainder_bits)).reshape(
            n_slots, -1
        )
        slots = (table[:, 3:] @ (1 << np.arange(remainder_bits, dtype="<u4"))).astype(
            "<u4"
        )
        return cls(
            fingerprint_bits, remainder_bits, slots, *table[:, :3].T.astype(bool)
        )

"""NumPy helpers for variable-length data within a task, such as texts, buckets and sequences."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class TimeMajorLayout:
    """A packed, time-major layout for vectorizing a recurrence across many sequences.

    `steps[t]` is the slice holding item `t` of every sequence that has one. Sequences are sorted
    by descending length, so the active sequences are always a prefix of the previous step's.
    `places` maps each item to its index in the layout.
    """

    def __init__(self, lengths: np.ndarray):
        ranks = np.empty(len(lengths), dtype=np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.steps = [slice(start, stop) for start, stop in pairwise(offsets.tolist())]
        self.places = offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)

    def arrange(self, items: np.ndarray) -> np.ndarray:
        """Reorder the last axis from sequence order to time-major order."""
        source_indices = np.empty_like(self.places)
        source_indices[self.places] = np.arange(len(source_indices))
        return items.take(source_indices, axis=-1)

    def restore(self, items: np.ndarray) -> np.ndarray:
        """Reorder the last axis from time-major order back to sequence order."""
        return items.take(self.places, axis=-1)

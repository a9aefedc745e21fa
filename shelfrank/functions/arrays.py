"""Conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_ragged(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column to values and offsets: list `i` is `values[offsets[i]:offsets[i + 1]]`.

    Null lists are treated as empty.
    """
    lists = column.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])


def from_ragged(lists: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(lists))


def take_lists(values: pa.Array, indices: pa.ListArray) -> pa.ListArray:
    """Gather `values` at the given indices, preserving the list structure."""
    return pa.ListArray.from_arrays(indices.offsets, values.take(indices.values))


def group_by_turn(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches sorted by `turn` into `(turn, batch slices)` pairs."""
    slices = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(
            np.flatnonzero(np.diff(batch["turn"], prepend=-1, append=-1))
        )
    )
    return groupby(slices, key=lambda batch_slice: batch_slice["turn"][0].as_py())


def collect_vectors(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Collect the 64-bit `id` and `features` of non-empty input into buffers that grow in place."""
    ids, values = bytearray(), bytearray()
    for batch in batches:
        ids += batch["id"].to_numpy().data
        values += batch["features"].flatten().to_numpy().data
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(values).reshape(len(ids), -1)

"""Pack numeric arrays or narrow rows into binary values that are cheap to shuffle and store.

Each payload (`parcel`) is byte-transposed: the first byte of every row, then the second, and so on.
The high bytes of ids and counts rarely vary, so they compress very well in this layout.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKED_BLOCK_SCHEMA = "block int, parcel binary"

_HEADER_BYTES = 4
_ROWS_PER_BATCH = 1 << 19


def compress_array(values: np.ndarray) -> bytes:
    raw_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return raw_bytes.size.to_bytes(_HEADER_BYTES, "big") + pa.compress(
        raw_bytes.T.tobytes(), "zstd", True
    )


def decompress_array(payload: pa.BinaryScalar, dtype: np.dtype | type) -> np.ndarray:
    buffer = payload.as_buffer()
    size = int.from_bytes(buffer[:_HEADER_BYTES].to_pybytes(), "big")
    raw_bytes = np.frombuffer(
        pa.decompress(buffer[_HEADER_BYTES:], size, "zstd"), np.uint8
    )
    return (
        np.column_stack(raw_bytes.reshape(np.dtype(dtype).itemsize, -1))
        .ravel()
        .view(dtype)
    )


def pack_by_block(
    batches: Iterator[pa.RecordBatch], fields: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Compress the columns in `fields` into payloads per `block`. Nulls are not supported."""
    for table in _coalesce_batches(batches):
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        blocks, records = table["block"].to_numpy()[order], np.empty(len(order), fields)
        for name in fields.names:
            records[name] = table[name].to_numpy()[order]
        offsets = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        payloads = [
            compress_array(records[start:end]) for start, end in pairwise(offsets)
        ]
        yield pa.record_batch({"block": blocks[offsets[:-1]], "parcel": payloads})


def unpack_block(packed: pa.Table, fields: np.dtype) -> pa.Table:
    """Decompress the payloads of a single `block` into rows."""
    records = np.concatenate(
        [decompress_array(payload, fields) for payload in packed["parcel"]]
    )
    columns = {name: records[name].copy() for name in fields.names}
    return pa.table({"block": pa.repeat(packed["block"][0], len(records))} | columns)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= _ROWS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)

"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces are hash-partitioned into large groups, each of which follows the length distribution of the
whole corpus and is packed by one task. Packing only needs the lengths; token ids stay on disk.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets
from shelfrank.llm.batches import Columns, map_batches, broadcast_with_class
from shelfrank.llm.columns import text_or_empty, unique_column_name
from shelfrank.llm.tokenizer import Encoder
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 200_000
_PIECES_PER_BATCH = 512


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each `text` and split it into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (0-based), `start` within the document, `length` and binary `ids`.
    Null or empty text produces one piece containing only the end token. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    broadcast_encoder = broadcast_with_class(docs.sparkSession, encoder)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(),
                broadcast_encoder.value.encode(batch["text"]),
            ):
                for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
                    piece = token_ids[start : start + capacity]
                    yield doc_id, piece_idx, start, len(piece), piece.tobytes()

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pieces in batched(iter_pieces(batches), _PIECES_PER_BATCH):
            yield list(zip(*pieces))

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, split_documents, schema)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing `sequence_id` and `offset`.

    Every row must have a `length` between 1 and `capacity`. Duplicate rows are packed separately,
    rows of equal length are placed in input order, and empty input produces no sequences.
    """
    key = unique_column_name(pieces, "piece_key")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key, F.monotonically_increasing_id()
        )
    )
    has_valid_length = F.col("length").between(1, capacity)
    n_pieces, n_valid = keyed_pieces.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(1, math.ceil(n_pieces / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), (key, "ascending")])
        sequence_idx, offsets = _assign_positions(group["length"].to_numpy(), capacity)
        sequence_ids = sequence_idx * n_groups + group["group"][0].as_py()
        return pa.table(
            {key: group[key], "sequence_id": sequence_ids, "offset": offsets}
        )

    piece_lengths = keyed_pieces.select(
        key, "length", F.pmod(F.xxhash64(key), F.lit(n_groups)).alias("group")
    )
    schema = f"{key} bigint, sequence_id bigint, offset bigint"
    assignments = piece_lengths.groupBy("group").applyInArrow(pack_group, schema)
    return keyed_pieces.join(broadcast_if_small(assignments, n_pieces), key).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with binary `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern (piece lengths) and the number of consecutive sequences using it.

    Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then
    swapped for the best-fitting pair of unpacked pieces, if that leaves less unused space. A
    sequence's only piece is never swapped: nothing fits beside it, so it would need its own
    sequence anyway.
    """
    remaining = _RemainingPieces(lengths, capacity)
    while remaining.longest(capacity):
        pattern, free_space = [], capacity
        while length := remaining.longest(free_space):
            remaining.change(length, -1)
            pattern.append(length)
            free_space -= length
        if len(pattern) > 1 and (
            pair := remaining.best_pair(pattern[-1] + 1, pattern[-1] + free_space)
        ):
            remaining.change(pattern.pop(), 1)
            for length in pair:
                remaining.change(length, -1)
            pattern.extend(pair)
        length_counts = Counter(pattern)
        repeats = min(
            remaining.counts[length] // n for length, n in length_counts.items()
        )
        for length, n in length_counts.items():
            remaining.change(length, -n * repeats)
        yield pattern, 1 + repeats


class _RemainingPieces:
    """Unpacked pieces, tracked as a count per length and bitsets of the available lengths."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.counts = [0] * (capacity + 1)
        self._capacity = capacity
        self._present = self._mirrored = 0
        for length, count in Counter(lengths).items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        if (self.counts[length] > 0) != (self.counts[length] + delta > 0):
            self._present ^= 1 << length
            self._mirrored ^= 1 << (self._capacity - length)
        self.counts[length] += delta

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return _highest_bit(self._present, limit)

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Find the two lengths with the largest sum in range, preferring the closest on ties."""
        for total in range(max_total, min_total - 1, -1):
            has_complement = self._present & (
                self._mirrored >> (self._capacity - total)
            )
            limit = total // 2 if self.counts[total // 2] > 1 else (total - 1) // 2
            if shorter := _highest_bit(has_complement, limit):
                return total - shorter, shorter
        return None


def _highest_bit(bits: int, limit: int) -> int:
    return max(0, (bits & ((2 << limit) - 1)).bit_length() - 1)


def _assign_positions(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. `lengths` must be in ascending order."""
    patterns, repeats = zip(*best_two_fit(lengths.tolist(), capacity))
    slot_lengths = np.concatenate(
        [np.tile(*pattern_run) for pattern_run in zip(patterns, repeats)]
    )
    slots_per_sequence = np.repeat([*map(len, patterns)], repeats)
    sequence_idx = np.repeat(np.arange(len(slots_per_sequence)), slots_per_sequence)
    starts = lengths_to_offsets(slot_lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(slots_per_sequence)[sequence_idx]]
    length_order = np.argsort(slot_lengths, kind="stable")
    return sequence_idx[length_order], offsets[length_order]

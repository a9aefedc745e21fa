"""Searchable storage for a tokenized corpus, backed by wavelet matrices.

A store is a folder with two tables. `shards.parquet` has one Zstandard-compressed file per shard,
whose single row holds the shard's alphabet, its bit planes with their rank counts, and its
document boundaries. `parts.parquet` is written last and holds each partition's start position.
Spark writes and reads both, so task retries leave no orphaned files on any storage backend.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.arrays import bounded_slices, lengths_to_offsets
from shelfrank.llm.batches import Columns, map_batches, broadcast_with_class
from shelfrank.llm.bits import BitVector
from shelfrank.llm.columns import text_or_empty
from shelfrank.llm.tokenizer import ID_TYPE, Encoder
from shelfrank.llm.wavelet import WaveletMatrix
from shelfrank.session import MAX_TASKS, shuffle_partitions
from shelfrank.sources.storage import write_table
from shelfrank.sources.tables import read_table, create_literal_table, table_path

SHARD_TOKENS = 1 << 22
_DOCUMENTS_PER_PART = 50_000
_TOKENS_PER_BATCH = 1 << 20

_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, alphabet binary, planes array<binary>"
)
_PART_SCHEMA = "part int, part_start bigint"
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


class TokenStore:
    """A token store in `folder`. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._parts = read_table(spark, folder, "parts", _PART_SCHEMA)
        self._shards = read_table(spark, folder, "shards", _SHARD_SCHEMA)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: Encoder,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize the `text` column and write the token ids in ascending `doc_id` order.

        A shard holds whole documents totalling at most `shard_tokens` ids, or one longer document.
        Null or empty text encodes to just the end id. Every row is stored: null `doc_id`s sort
        first, and ties are ordered by text. Other columns are ignored, and empty input produces an
        empty store. Fails if the store already exists.
        """
        spark = docs.sparkSession
        broadcast_encoder = broadcast_with_class(spark, encoder)
        n_partitions = max(
            shuffle_partitions(spark), math.ceil(docs.count() / _DOCUMENTS_PER_PART)
        )
        sorted_docs = (
            docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
            .repartitionByRange(
                min(n_partitions, MAX_TASKS), "doc_id", F.substring("text", 1, 32)
            )
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", F.spark_partition_id())
        )
        shards = map_batches(
            sorted_docs,
            lambda batches: _build_shards(
                batches, broadcast_encoder.value, shard_tokens
            ),
            _SHARD_SCHEMA,
        )
        written_shards = write_table(
            shards, table_path(folder, "shards"), options=_SHARD_WRITE_OPTIONS
        )
        sizes = sorted(written_shards.groupBy("part").sum("n_tokens").collect())
        starts = lengths_to_offsets([size for _, size in sizes]).tolist()
        parts = [(part, start) for (part, _), start in zip(sizes, starts)]
        write_table(
            create_literal_table(spark, parts, _PART_SCHEMA).coalesce(1),
            table_path(folder, "parts"),
        )
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and binary `ids`."""

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            ids = shard.matrix.decode()
            lengths = np.diff(shard.doc_offsets)
            for chunk in bounded_slices(lengths, _TOKENS_PER_BATCH):
                offsets = shard.doc_offsets[chunk.start : chunk.stop + 1]
                packed_ids = [
                    ids[start:stop].tobytes() for start, stop in pairwise(offsets)
                ]
                yield shard.doc_ids[chunk], shard.start + offsets[:-1], lengths[
                    chunk
                ], packed_ids

        return self._ask(
            read_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token_id` at each distinct in-range `position`, pruning other partitions."""
        unique_positions = np.unique(np.asarray(positions, dtype=np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[Columns]:
            shard_positions = unique_positions[
                slice(
                    *unique_positions.searchsorted(
                        shard.start + shard.doc_offsets[[0, -1]]
                    )
                )
            ]
            yield shard_positions, shard.matrix.access(shard_positions - shard.start)

        parts = self._parts.toArrow().sort_by("part")
        part_indices = (
            np.unique(
                parts["part_start"].to_numpy().searchsorted(unique_positions, "right")
            )
            - 1
        )
        part_filter = F.col("part").isin(
            parts["part"].take(part_indices[part_indices >= 0]).to_pylist()
        )
        return self._ask(lookup_tokens, "position bigint, token_id bigint", part_filter)

    def counts(
        self, token_ids: Sequence[int], start: int = 0, stop: int = 2**62
    ) -> DataFrame:
        """Return `n_occurrences` for each `token_id` in the position range `[start, stop)`."""
        tokens = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[Columns]:
            bounds = start - shard.start, stop - shard.start
            yield tokens, [shard.matrix.count(token, *bounds) for token in tokens]

        shard_counts = self._ask(count_tokens, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: _Shard) -> Iterator[Columns]:
            for positions in shard.matrix.occurrences(token_id):
                doc_indices = shard.doc_offsets.searchsorted(positions, "right") - 1
                yield shard.start + positions, shard.doc_ids.take(
                    doc_indices
                ), positions - shard.doc_offsets[doc_indices]

        return self._ask(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterable[Columns]],
        schema: str,
        condition: Column | str = "true",
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from query_fn(_open_shard(row))

        # The parts table is safe to broadcast: it has at most MAX_TASKS rows.
        shards_with_offsets = self._shards.where(condition).join(
            F.broadcast(self._parts), "part"
        )
        return map_batches(shards_with_offsets, query_shards, schema)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Columns]:
    start, size, buffered_docs = 0, 0, []
    for batch in batches:
        part = batch["part"][0].as_py()
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            if buffered_docs and size + len(ids) > shard_tokens:
                yield _shard_row(part, start, buffered_docs)
                start, size, buffered_docs = start + size, 0, []
            buffered_docs.append((doc_id, ids))
            size += len(ids)
    if buffered_docs:
        yield _shard_row(part, start, buffered_docs)


def _shard_row(
    part: int, start: int, documents: Sequence[tuple[int, np.ndarray]]
) -> Columns:
    doc_ids, ids = zip(*documents)
    matrix = WaveletMatrix.of(np.concatenate(ids))
    planes = [plane.to_bytes() for plane in matrix.planes]
    row = (
        part,
        start,
        matrix.length,
        doc_ids,
        [*map(len, ids)],
        matrix.alphabet.tobytes(),
        planes,
    )
    return [[value] for value in row]


def _open_shard(row: pa.StructScalar) -> _Shard:
    alphabet = np.frombuffer(row["alphabet"].as_py(), ID_TYPE)
    planes = [BitVector.from_bytes(plane) for plane in row["planes"].as_py()]
    return _Shard(
        row["part_start"].as_py() + row["start_in_part"].as_py(),
        row["doc_ids"].values,
        lengths_to_offsets(row["doc_lengths"].values.to_numpy()),
        WaveletMatrix(row["n_tokens"].as_py(), alphabet, planes),
    )

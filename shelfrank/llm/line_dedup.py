"""Line-level deduplication of boilerplate such as menus, notices and footers.

Distinct line hashes are counted and partitioned into shards. Each shard uses a minimal perfect hash
to index three flat arrays: fingerprints, document counts, and the id of the document that retains
the line. Documents probe these arrays, so lines are never joined or shuffled as text. Lines unique
to one document are not indexed: the fingerprint check rejects whichever slot they hash to.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfrank.llm.arrays import run_offsets
from shelfrank.llm.batches import (
    Columns,
    annotate,
    as_bytes,
    map_batches,
    broadcast_with_class,
    text_chunks,
)
from shelfrank.llm.bits import BitVector
from shelfrank.llm.columns import document_key, text_or_empty, unwrap_row, wrap_row
from shelfrank.llm.perfect_hash import PerfectHash
from shelfrank.llm.skew import JoinSide, tiled_join
from shelfrank.sources.scratch import materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

# Each indexed line takes about 20.5 bytes: 5 MB per shard, and 41 MB at the broadcast limit.
LINES_PER_SHARD = 250_000
MAX_BROADCAST_LINES = 2_000_000

_PROBES_PER_TASK = 1_000_000
_SHARD_SCHEMA = (
    "shard bigint, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, "
    "keepers binary"
)
_RESULT_SCHEMA = "kept_text string, n_lines bigint, n_dropped bigint"
_DOCUMENT_FIELD = "document struct<id: bigint, hash: bigint>"


class _Lines(NamedTuple):
    """Positions and 128-bit hashes of the lines that are long enough to deduplicate."""

    rows: np.ndarray
    numbers: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], min_length: int) -> Self:
        positions, hashes = [], []
        for row, text in enumerate(texts):
            for line_no, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                # A UTF-8 code point is at most four bytes, so long lines can skip decoding.
                if (
                    len(key) >= 4 * min_length
                    or len(key.decode(errors="replace")) >= min_length
                ):
                    positions.append((row, line_no))
                    hashes.append(xxh3_128_digest(key))
        hash_halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        return cls(
            *np.array(positions, dtype=np.int64).reshape(-1, 2).T, *hash_halves.T
        )


class _Shard(NamedTuple):
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping) -> Self:
        return cls(
            PerfectHash(row["level_sizes"], BitVector.from_bytes(row["bits"])),
            np.frombuffer(row["fingerprints"], "<i8"),
            np.frombuffer(row["counts"], "<u4"),
            np.frombuffer(row["keepers"], "<i8"),
        )

    def drops(
        self, high: np.ndarray, low: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop: frequent lines that another document retains."""
        slots = self.function.numbers(high.view(np.uint64), low.view(np.uint64))
        is_frequent = (self.fingerprints[slots] == low) & (
            self.counts[slots] >= min_documents
        )
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return is_frequent & ~(
            has_id & (self.keepers[slots] == doc_ids.fill_null(0).to_numpy())
        )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    lines_per_shard: int = LINES_PER_SHARD,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Deduplicate lines, adding or replacing the `kept_text`, `n_lines` and `n_dropped` columns.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A normalized
    line of at least `min_length` code points that occurs under at least `min_documents` distinct
    ids is retained only under the largest id. Null counts as a single id and sorts first; duplicate
    rows count once and get the same result. Null or empty text is treated as one empty line, and
    empty input produces empty output.

    The index is broadcast if it has at most `max_broadcast_lines` entries. Otherwise, line hashes
    are shuffled to the index shards and the line numbers to drop are joined back to the documents.
    """
    if min_documents < 2:
        raise ValueError("a line is repeated only if at least 2 documents hold it")
    wrapped_docs = wrap_row(docs, document=document_key())
    hashes = _line_hashes(wrapped_docs, min_length)
    shared_lines = materialize(_count_documents(hashes).where("n_documents > 1"))
    n_lines = shared_lines.count()
    n_shards = max(1, math.ceil(n_lines / lines_per_shard))
    shard_id = F.pmod("high", F.lit(n_shards))
    shards = (
        shared_lines.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_index, _SHARD_SCHEMA)
    )
    if n_lines <= max_broadcast_lines:
        deduped = _dedup_with_broadcast(
            wrapped_docs, shards, n_shards, min_length, min_documents
        )
    else:
        deduped = _dedup_with_shuffle(
            wrapped_docs, shards, hashes.withColumn("shard", shard_id), min_documents
        )
    return unwrap_row(
        deduped, **{name: F.col(name) for name in ("kept_text", "n_lines", "n_dropped")}
    )


def _line_hashes(wrapped_docs: DataFrame, min_length: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                lines = _Lines.of(as_bytes(batch["text"][chunk]), min_length)
                yield batch["document"][chunk].take(lines.rows), *lines[1:]

    texts = wrapped_docs.select("document", text_or_empty("row.text").alias("text"))
    return map_batches(
        texts, hash_lines, f"{_DOCUMENT_FIELD}, number bigint, high bigint, low bigint"
    )


def _count_documents(hashes: DataFrame) -> DataFrame:
    line_doc_pairs = hashes.select("high", "low", "document.id").distinct()
    return line_doc_pairs.groupBy("high", "low").agg(
        F.count("*").alias("n_documents"), F.max("id").alias("keeper")
    )


def _index(lines: pa.Table) -> pa.Table:
    """Build one shard's index row: its perfect hash and the lookup arrays in slot order."""
    high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = PerfectHash.of(high, low)
    sorted_lines = lines.take(np.argsort(perfect_hash.numbers(high, low)))
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits.to_bytes(),
        "fingerprints": sorted_lines["low"].to_numpy().astype("<i8").tobytes(),
        "counts": np.minimum(sorted_lines["n_documents"].to_numpy(), 2**32 - 1)
        .astype("<u4")
        .tobytes(),
        "keepers": sorted_lines["keeper"].to_numpy().astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])


def _dedup_with_broadcast(
    wrapped_docs: DataFrame,
    shards: DataFrame,
    n_shards: int,
    min_length: int,
    min_documents: int,
) -> DataFrame:
    shards_by_id = {
        row["shard"]: _Shard.from_row(row) for row in shards.toArrow().to_pylist()
    }
    broadcast_index = broadcast_with_class(wrapped_docs.sparkSession, shards_by_id)

    def dedup_batch(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        text_bytes = as_bytes(texts)
        lines = _Lines.of(text_bytes, min_length)
        shard_ids = lines.high % n_shards
        shard_order = np.argsort(shard_ids)
        lines_to_drop = [[] for _ in text_bytes]
        for start, stop in pairwise(run_offsets(shard_ids[shard_order])):
            line_idx = shard_order[start:stop]
            if shard := broadcast_index.value.get(shard_ids[line_idx[0]]):
                line_doc_ids = doc_ids.take(lines.rows[line_idx])
                drop_idx = line_idx[
                    shard.drops(
                        lines.high[line_idx],
                        lines.low[line_idx],
                        line_doc_ids,
                        min_documents,
                    )
                ]
                for row, line_no in zip(
                    lines.rows[drop_idx].tolist(), lines.numbers[drop_idx].tolist()
                ):
                    lines_to_drop[row].append(line_no)
        return list(zip(*map(_remove_lines, text_bytes, lines_to_drop)))

    return annotate(
        wrapped_docs,
        [text_or_empty("row.text"), F.col("document.id")],
        dedup_batch,
        _RESULT_SCHEMA,
    )


def _dedup_with_shuffle(
    wrapped_docs: DataFrame, shards: DataFrame, probes: DataFrame, min_documents: int
) -> DataFrame:
    def probe_shard(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        doc_ids = shard_probes["document"].combine_chunks().field("id")
        high = shard_probes["high"].to_numpy()
        low = shard_probes["low"].to_numpy()
        drop_mask = _Shard.from_row(shard.to_pylist()[0]).drops(
            high, low, doc_ids, min_documents
        )
        return shard_probes.filter(drop_mask).select(["document", "number"])

    def dedup_batch(texts: pa.Array, line_numbers: pa.Array) -> Columns:
        return list(zip(*map(_remove_lines, as_bytes(texts), line_numbers.to_pylist())))

    keyed_probes = materialize(
        probes.withColumn("probe", F.monotonically_increasing_id())
    )
    join_sides = JoinSide(materialize(shards), "shard", 1), JoinSide(
        keyed_probes, "probe", _PROBES_PER_TASK
    )
    duplicates = tiled_join(
        *join_sides, "shard", probe_shard, f"{_DOCUMENT_FIELD}, number bigint"
    )
    lines_to_drop = duplicates.groupBy("document").agg(
        F.collect_set("number").alias("dropped")
    )
    joined = wrapped_docs.join(lines_to_drop, "document", "left")
    return annotate(
        joined,
        [text_or_empty("row.text"), F.col("dropped")],
        dedup_batch,
        _RESULT_SCHEMA,
    )


def _remove_lines(text: bytes, numbers: Sequence[int] | None) -> tuple[str, int, int]:
    n_lines = text.count(b"\n") + 1
    lines_to_drop = set(numbers or ())
    if lines_to_drop:
        lines = enumerate(text.split(b"\n"))
        text = b"\n".join(
            line for line_no, line in lines if line_no not in lines_to_drop
        )
    return text.decode(errors="replace"), n_lines, len(lines_to_drop)

"""Exact deduplication using fingerprint counts, verified by byte comparison.

Each partition counts its text fingerprints in quotient filters, one per shard of the fingerprint
space, and the filters are merged by shard. A text whose fingerprint occurs once is unique and needs
no further processing. Only the remaining candidates are fetched, grouped by content and compared.
"""

import math
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import run_offsets
from shelfrank.llm.batches import Columns, map_batches
from shelfrank.llm.columns import (
    document_key,
    first_row,
    text_or_empty,
    unwrap_row,
    wrap_row,
)
from shelfrank.llm.quotient_filter import QuotientFilter
from shelfrank.llm.skew import skew_lookup_join
from shelfrank.sources.scratch import materialize, scratch_scope

# These defaults give a false positive rate of about 1 in 65,000 unique texts.
FINGERPRINT_BITS = 32
DOCUMENTS_PER_SHARD = 65_536

# Rows per salt value when joining a group to its first text, to spread large groups across tasks.
_DUPLICATES_PER_CHUNK = 64
_BATCHES_PER_FILTER = 100


def drop_exact_duplicates(docs: DataFrame, **sizes: int) -> DataFrame:
    """Return the rows that `mark_copies` flags as `kept`, with only their original columns."""
    return unwrap_row(_flag_duplicates(docs, **sizes).where("kept"))


def mark_copies(docs: DataFrame, **sizes: int) -> DataFrame:
    """Flag duplicates by adding or replacing `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Exactly one row per group is kept: the one with the smallest `doc_id` (nulls last),
    with ties broken arbitrarily. Empty input produces empty output. `fingerprint_bits` and
    `documents_per_shard` affect how many texts are compared, but never the result.
    """
    flagged = _flag_duplicates(docs, **sizes)
    dedup_cols = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    return unwrap_row(
        flagged,
        **dedup_cols,
        text_sha256=F.sha2(_normalize_whitespace("row.text"), 256),
    )


def repeated_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its count as `n_rows`.

    The low `bits` of a fingerprint are stored in a filter, and the high bits identify its shard.
    """

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in batched(batches, _BATCHES_PER_FILTER):
            values = np.sort(
                np.concatenate(
                    [batch["fingerprint"].to_numpy() for batch in batch_group]
                )
            )
            shards, low_bits = np.divmod(values, 1 << bits)
            offsets = run_offsets(shards)
            parts = [low_bits[start:stop] for start, stop in pairwise(offsets)]
            filters = [
                QuotientFilter.of(part, np.ones_like(part), bits) for part in parts
            ]
            yield shards[offsets[:-1]], [
                shard_filter.to_bytes() for shard_filter in filters
            ]

    def merge_filters(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            batch_filters = map(QuotientFilter.from_bytes, batch["filter"].to_pylist())
            merged = [QuotientFilter.merge([*merged, *batch_filters])]
        low_bits, counts = merged[0].entries()
        entries = pa.record_batch(
            {"fingerprint": shard_key[0].as_py() << bits | low_bits, "n_rows": counts}
        )
        yield entries.filter(counts > 1)

    filters = map_batches(
        fingerprints.select("fingerprint"), build_filters, "shard bigint, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint bigint, n_rows bigint"
    )


def _normalize_whitespace(text_col: str) -> Column:
    # Literal replacements plus a regex with a literal prefix are faster than a character class.
    normalized = text_or_empty(text_col)
    for char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.regexp_replace(normalized, "  [ ]*", " ")


def _flag_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = FINGERPRINT_BITS,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    n_shards = max(1, math.ceil(docs.count() / documents_per_shard))
    modulus = F.lit(n_shards << fingerprint_bits)
    keyed_docs = wrap_row(docs, document=document_key())
    fingerprint = F.pmod(F.xxhash64(_normalize_whitespace("row.text")), modulus).alias(
        "fingerprint"
    )
    with scratch_scope() as retain:
        fingerprints = materialize(keyed_docs.select("document", fingerprint))
        repeated = materialize(repeated_fingerprints(fingerprints, fingerprint_bits))
        matches = skew_lookup_join(
            fingerprints, repeated, "fingerprint", uses="n_rows", salt="document"
        )
        candidate_keys = retain(materialize(matches.groupBy(*matches.columns).count()))

    def join_candidate_keys(how: str) -> DataFrame:
        return skew_lookup_join(
            keyed_docs,
            candidate_keys,
            "document",
            uses="count",
            salt=F.spark_partition_id(),
            how=how,
        )

    unique_docs = join_candidate_keys("left_anti").selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    candidates = materialize(
        join_candidate_keys("inner").withColumn(
            "row_key", F.monotonically_increasing_id()
        )
    )
    return unique_docs.unionByName(_verify_candidates(candidates))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping on normalized text. Partial aggregation avoids hot keys."""
    normalized = candidates.withColumn("text", _normalize_whitespace("row.text"))
    n_salts = F.ceil(F.col("n_rows") / _DUPLICATES_PER_CHUNK)
    groups = (
        normalized.groupBy("fingerprint", "n_rows", "text")
        .agg(
            first_row("row.doc_id", "row_key").alias("first"),
            F.count("*").alias("group_size"),
        )
        .withColumn("portion", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    return (
        normalized.withColumn("portion", F.pmod(F.xxhash64("row_key"), n_salts))
        .join(groups, ["fingerprint", "portion", "text"])
        .withColumn("kept", F.col("row_key") == F.col("first.row_key"))
        .selectExpr("row", "first.doc_id AS keep_id", "group_size", "kept")
    )

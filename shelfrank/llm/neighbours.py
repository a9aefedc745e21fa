"""Maximum inner product search using multiprobe LSH and exact reranking.

Each vector is hashed to one bucket per table, and buckets are partitioned into shards that fit in
a task. A query is sent once to each shard containing a bucket it probes. The candidates there are
scored exactly, and only each query's top k are shuffled for the final merge. Shards skewed by a
large bucket or many queries are split into tiles, so buckets are never truncated.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_matrix, to_ragged
from shelfrank.llm.arrays import concat_ranges, run_offsets
from shelfrank.llm.batches import Columns, map_batches, broadcast_with_class
from shelfrank.llm.multiprobe import HashTables
from shelfrank.llm.skew import JoinSide, tiled_join
from shelfrank.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of vector components on each side of a tile: 32 MB in double precision.
VALUES_PER_TILE = 1 << 22

_VALUES_PER_BATCH = 1 << 20
_VECTORS_PER_BATCH = 1024
_MAX_PROBES_PER_TILE = 1 << 21


class SearchConfig(NamedTuple):
    """Hash table sizes and the target recall (at most 1) for calibration.

    Calibration measures recall against exact results for up to `calibration_queries` queries. It
    sets the cell width and selects up to `n_hashes` hashes and `n_probes` probes per table.
    """

    n_tables: int = 6
    n_hashes: int = 32
    n_probes: int = 64
    recall: float = 0.97
    calibration_queries: int = 256
    numbers_per_tile: int = VALUES_PER_TILE
    seed: int = 0


class _ScoredPairs(NamedTuple):
    """Query-vector pairs and their scores."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best_of(cls, partial_results: Iterable[Self], k: int) -> Self:
        """Merge and deduplicate partial results, returning each query's top `k` in rank order."""
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        pairs = cls(*map(np.concatenate, zip(empty, *partial_results)))
        pairs = pairs.take(np.lexsort([pairs.vec_ids, -pairs.scores, pairs.query_ids]))
        pairs = pairs.take(run_offsets(pairs.query_ids, pairs.vec_ids)[:-1])
        return pairs.take(pairs.ranks() <= k)

    def take(self, indexer: np.ndarray) -> Self:
        return type(self)(*(column[indexer] for column in self))

    def ranks(self) -> np.ndarray:
        return concat_ranges(1, np.diff(run_offsets(self.query_ids)))


class VectorIndex:
    """An inner product search index over a DataFrame's `vec_id` and `embedding` columns.

    Indexed rows and queries are filtered out if the id or vector is null, or if the vector is all
    zeros, has a null or non-finite component, or does not have the most common dimension. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, config: SearchConfig = SearchConfig()):
        self._search = config
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
        self._dimension = most_common["length"] if most_common else 1
        self._rows = self._stored(vectors)
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        self._n_rows, self._radius = self._rows.agg(
            F.count("*"), F.sqrt(F.max(squared_norm))
        ).first()

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        Queries use the same schema as the indexed vectors, and self-matches are excluded by id.
        Scores are exact inner products in double precision, with ties broken by the smaller id.
        Queries with fewer than `k` candidates fall back to brute-force search. The result is empty
        if there are no queries or no vectors.
        """
        valid_queries = self._stored(queries)
        tables = self._calibrated_tables(valid_queries, k)
        if tables is None:
            return self._compare_with_all(valid_queries, k)
        n_entries = self._n_rows * self._search.n_tables
        # Target half-full shards to leave headroom for skewed bucket sizes.
        n_shards = math.ceil(2 * n_entries / self._rows_per_tile)
        entries = _build_index_entries(self._rows, tables, n_shards)
        query_probes = materialize(_build_query_probes(valid_queries, tables, n_shards))
        results = materialize(self._search_shards(entries, query_probes, k))

        complete_ids = results.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id"
        )
        fallback_queries = materialize(
            valid_queries.join(complete_ids, "vec_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return results
        complete_results = results.join(
            fallback_queries.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
        )
        return complete_results.unionByName(self._compare_with_all(fallback_queries, k))

    def exact_nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact results that `nearest` approximates, using blockwise brute force."""
        return self._compare_with_all(self._stored(queries), k)

    @property
    def _rows_per_tile(self) -> int:
        return max(1, self._search.numbers_per_tile // self._dimension)

    def _stored(self, vectors: DataFrame) -> DataFrame:
        valid_vectors = _filter_valid_vectors(vectors).where(
            F.size("vector") == self._dimension
        )
        return materialize(
            valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )

    def _calibrated_tables(self, queries: DataFrame, k: int) -> HashTables | None:
        """Tune tables to the target recall on a sample, or return None if it has no neighbours."""
        config = self._search
        sort_key = F.xxhash64(F.lit(config.seed), "vec_id")
        sample = materialize(
            queries.orderBy(sort_key).limit(config.calibration_queries)
        )
        # Safe to broadcast: there are at most k rows per sampled query.
        exact_results = F.broadcast(materialize(self._compare_with_all(sample, k)))
        ground_truth = (
            self._rows.join(exact_results, "vec_id")
            .select("query_id", "vector")
            .toArrow()
        )
        if not ground_truth.num_rows:
            return None
        sorted_sample = sample.toArrow().sort_by("vec_id")
        query_idx = (
            sorted_sample["vec_id"]
            .to_numpy()
            .searchsorted(ground_truth["query_id"].to_numpy())
        )
        lsh_params = config.n_tables, config.n_hashes, config.n_probes
        tables = HashTables.draw(
            self._dimension, self._radius, *lsh_params, config.seed
        )
        tables = tables.calibrated(
            _to_vector_matrix(sorted_sample),
            query_idx,
            _to_vector_matrix(ground_truth),
            config.recall,
        )
        logger.info(
            "each table takes %d hashes and %d probes", tables.n_hashes, tables.n_probes
        )
        return tables

    def _compare_with_all(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search over a single bucket, tiled like any other large bucket."""
        # Always 0. A literal would turn the shard's tiling lookup into a nested loop join.
        shard_expr = "pmod(vec_id, 1) AS shard"
        entries = self._rows.selectExpr(shard_expr, "0L AS bucket", "*")
        query_probes = queries.selectExpr(shard_expr, "array(0L) AS buckets", "*")
        return self._search_shards(entries, query_probes, k)

    def _search_shards(
        self, entries: DataFrame, query_probes: DataFrame, k: int
    ) -> DataFrame:
        max_items_per_query = max(k, self._search.n_tables * self._search.n_probes)
        queries_per_tile = min(
            self._rows_per_tile, 1 + _MAX_PROBES_PER_TILE // max_items_per_query
        )
        tile_results = tiled_join(
            JoinSide(entries, "vec_id", self._rows_per_tile),
            JoinSide(query_probes, "vec_id", queries_per_tile),
            "shard",
            lambda tile_entries, tile_probes: _search_tile(
                tile_entries, tile_probes, k
            ),
            "query_id bigint, vec_ids array<bigint>, scores array<double>",
        )
        return map_batches(
            tile_results.repartition("query_id").sortWithinPartitions("query_id"),
            lambda batches: _merge_lists(batches, k),
            "query_id bigint, rank int, vec_id bigint, score double",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    # NaN sorts above infinity, and a null component makes the whole condition null.
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["vector"]).astype(np.float64)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
            yield pa.table(batch.slice(start, _VECTORS_PER_BATCH))


def _build_index_entries(
    vectors: DataFrame, tables: HashTables, n_shards: int
) -> DataFrame:
    """Return one row per vector and hash table, with its bucket key and shard."""
    broadcast_tables = broadcast_with_class(vectors.sparkSession, tables)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _split_batches(batches):
            yield list(
                broadcast_tables.value.buckets(_to_vector_matrix(block))
            ), *block.to_batches()[0].columns

    hashed = map_batches(
        vectors, assign_buckets, f"buckets array<bigint>, {_to_nullable_ddl(vectors)}"
    )
    entries = materialize(hashed).selectExpr(
        "explode(buckets) AS bucket", *vectors.columns
    )
    return entries.withColumn("shard", F.pmod("bucket", F.lit(n_shards)))


def _build_query_probes(
    queries: DataFrame, tables: HashTables, n_shards: int
) -> DataFrame:
    """Return one row per query and shard, listing the buckets to probe in that shard."""
    broadcast_tables = broadcast_with_class(queries.sparkSession, tables)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _split_batches(batches):
            probes = broadcast_tables.value.probes(_to_vector_matrix(block)).reshape(
                block.num_rows, -1
            )
            shard_order = np.argsort(probes % n_shards, axis=1, kind="stable")
            buckets = np.take_along_axis(probes, shard_order, axis=1).ravel()
            query_idx = np.arange(len(buckets)) // probes.shape[1]
            shard_ids = buckets % n_shards
            offsets = run_offsets(query_idx, shard_ids)
            replicated_queries = block.take(query_idx[offsets[:-1]]).to_batches()[0]
            bucket_lists = pa.ListArray.from_arrays(offsets, buckets)
            yield shard_ids[offsets[:-1]], bucket_lists, *replicated_queries.columns

    schema = f"shard bigint, buckets array<bigint>, {_to_nullable_ddl(queries)}"
    return map_batches(queries, route_to_shards, schema)


def _to_nullable_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _search_tile(entries: pa.Table, query_probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` from its probed buckets in this tile, as id and score lists."""
    entries = entries.sort_by("bucket")
    vectors = _to_vector_matrix(entries)
    queries = _to_vector_matrix(query_probes)
    vec_ids = entries["vec_id"].to_numpy()
    query_ids = query_probes["vec_id"].to_numpy()
    batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    partial_results, n_buffered = [], 0
    for query_idx, vec_idx in _iter_top_k_candidates(
        vectors, queries, _probed_blocks(entries, query_probes), k
    ):
        for start in range(0, len(vec_idx), batch_size):
            left = query_idx[start : start + batch_size]
            right = vec_idx[start : start + batch_size]
            # Unlike a matrix product, this gives a pair identical rounding in every tile and batch.
            scores = (queries[left] * vectors[right]).sum(axis=1)
            pairs = _ScoredPairs(query_ids[left], vec_ids[right], scores)
            partial_results.append(pairs.take(pairs.query_ids != pairs.vec_ids))
        if (n_buffered := n_buffered + len(vec_idx)) > _VALUES_PER_BATCH:
            partial_results = [_ScoredPairs.best_of(partial_results, k)]
            n_buffered = 0
    top_k = _ScoredPairs.best_of(partial_results, k)
    offsets = run_offsets(top_k.query_ids)
    list_columns = [pa.ListArray.from_arrays(offsets, column) for column in top_k[1:]]
    return pa.table(
        [top_k.query_ids[offsets[:-1]], *list_columns],
        ["query_id", "vec_ids", "scores"],
    )


def _probed_blocks(
    entries: pa.Table, query_probes: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield batches of query indices per probed bucket, with its slice of the sorted entries."""
    entry_buckets = entries["bucket"].to_numpy()
    probes, offsets = to_ragged(query_probes["buckets"])
    order = np.argsort(probes)
    order = order[np.isin(probes[order], entry_buckets)]
    probes = probes[order]
    query_idx = np.repeat(np.arange(query_probes.num_rows), np.diff(offsets))[order]
    for run_start, run_stop in pairwise(run_offsets(probes).tolist()):
        bucket_rows = slice(
            entry_buckets.searchsorted(probes[run_start]),
            entry_buckets.searchsorted(probes[run_start], "right"),
        )
        batch_size = max(1, _VALUES_PER_BATCH // (bucket_rows.stop - bucket_rows.start))
        for start in range(run_start, run_stop, batch_size):
            yield query_idx[start : min(run_stop, start + batch_size)], bucket_rows


def _iter_top_k_candidates(
    vectors: np.ndarray,
    queries: np.ndarray,
    blocks: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's pairs that could still rank in the top `k`, allowing for rounding."""
    tolerance = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    lower_bounds = np.full(len(queries), -np.inf)
    for query_idx, bucket_rows in blocks:
        scores = queries[query_idx] @ vectors[bucket_rows].T
        if scores.shape[1] > k:
            # Keep the top k + 1, since the query itself may be among the vectors.
            cutoffs = (
                np.partition(scores, -k - 1, axis=1)[:, -k - 1] - tolerance[query_idx]
            )
            lower_bounds[query_idx] = np.maximum(lower_bounds[query_idx], cutoffs)
        left, right = np.nonzero(scores >= lower_bounds[query_idx, None])
        yield query_idx[left], bucket_rows.start + right


def _merge_lists(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Merge each query's partial top-`k` lists, which must be contiguous but may span batches."""

    def to_ranked_columns(pairs: _ScoredPairs) -> Columns:
        return pairs.query_ids, pairs.ranks(), pairs.vec_ids, pairs.scores

    pending = _ScoredPairs.best_of([], k)
    for batch in batches:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["vec_ids"].value_lengths()
        )
        flat_columns = (
            batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
        )
        top_k = _ScoredPairs.best_of(
            [pending, _ScoredPairs(query_ids, *flat_columns)], k
        )
        pending = top_k.take(top_k.query_ids == query_ids[-1])
        yield to_ranked_columns(top_k.take(top_k.query_ids != query_ids[-1]))
    yield to_ranked_columns(pending)

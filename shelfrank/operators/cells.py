"""Approximate nearest neighbor search over unit vectors, using a two-level centroid index.

Books are assigned to clusters using centroids shared by all tasks. The task that holds a cluster
partitions it into cells of a few dozen books. A query probes its nearest clusters and the nearest
cells within each, probing fewer cells in more distant clusters. The number of probes needed depends
on the data distribution but barely on data size, and is calibrated on a sample of the queries.

See `retrieval` for the DataFrame schemas.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_matrix
from shelfrank.functions.clusters import (
    BOOKS_PER_CELL,
    add_cluster,
    add_visits,
    best_in_cells,
)
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.retrieval import merge_shards, top_k
from shelfrank.operators.shortlists import sample_centroids
from shelfrank.operators.tiles import map_tiles, shard_loads, shard_clusters
from shelfrank.session import task_size
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import create_literal_table

CALIBRATION_QUERIES = 400

_CELLS_PER_EFFORT = 2
_QUERY_SCHEMA = "id bigint, vector array<double>, offset double, effort bigint"
_RESULT_SCHEMA = "id bigint, offset double, book_ids array<bigint>, scores array<double>, n_scored bigint"

# The last effort level probes every cell, so its results are exact.
_EFFORT_LEVELS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32, 64, 256, 2**40)


def nearest_directions(
    queries: DataFrame, books: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Return `k` approximate neighbors per query, with exact scores, at about `target_recall`."""
    # Among books with identical vectors, only the k lowest ids can appear in the top k.
    candidates = materialize(
        top_k_per_group(books, ["vector"], "book_id", k).drop("list_position")
    )
    sample = queries.orderBy(F.expr("xxhash64('probes', id)")).limit(
        CALIBRATION_QUERIES
    )
    vectors = [row.vector for row in sample.collect()]
    if not vectors or candidates.isEmpty():
        return top_k(queries, candidates, k)
    index = CellIndex(candidates)
    effort = index.effort_for(vectors, k, target_recall)
    return index.search(queries.withColumn("effort", F.lit(effort).cast("bigint")), k)


class CellIndex:
    """Two-level index with about as many clusters as cells per cluster. Needs at least one book."""

    def __init__(self, books: DataFrame):
        n_books = books.count()
        books_per_shard = task_size(books.sparkSession, "booksPerShard")
        n_clusters = max(
            math.isqrt(n_books // BOOKS_PER_CELL), 2 * n_books // books_per_shard
        )
        self._centroids = sample_centroids(books, "book_id", n_books, n_clusters)
        assign_clusters = partial(add_cluster, centroids=self._centroids)
        clustered = materialize(
            books.mapInArrow(assign_clusters, f"{books.schema.toDDL()}, cluster int")
        )
        sizes = dict(clustered.groupBy("cluster").count().collect())
        self._sizes = np.array(
            [sizes.get(cluster, 0) for cluster in range(len(self._centroids))]
        )
        self._shards = shard_clusters(sizes, books_per_shard)
        self._books = self._shards.deal(clustered, "cluster", "shard", ["book_id"])

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top-k list. The `effort` column sets how many clusters to probe."""
        return merge_shards(self.visit(queries, k).drop("n_scored"), k)

    def visit(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one top-k list per query and probed shard, with the number of vectors scored."""
        select_clusters = partial(
            add_visits, centroids=self._centroids, sizes=self._sizes, k=k
        )
        query_clusters = materialize(
            queries.mapInArrow(select_clusters, f"{_QUERY_SCHEMA}, clusters array<int>")
        )
        probes = query_clusters.selectExpr(
            "*", "posexplode(clusters) AS (place, cluster)"
        ).selectExpr(
            "* EXCEPT (clusters, effort, place)",
            f"ceil({_CELLS_PER_EFFORT} * effort / (place + 1)) AS n_cells",
        )
        routed = self._shards.copy(probes, "cluster", "shard")
        search_tile = partial(best_in_cells, k=k)
        return map_tiles(
            routed, self._books, shard_loads(routed), search_tile, _RESULT_SCHEMA
        )

    def effort_for(
        self, vectors: list[list[float]], k: int, target_recall: float
    ) -> int:
        """Return the lowest effort reaching `target_recall`, testing all levels in one search."""
        trials = [
            (vector, 0.0, effort) for effort in _EFFORT_LEVELS for vector in vectors
        ]
        rows = [(trial_id, *trial) for trial_id, trial in enumerate(trials)]
        results = self.search(
            create_literal_table(self._books.sparkSession, rows, _QUERY_SCHEMA), k
        )
        scores = to_matrix(
            results.select("id", "scores").toArrow().sort_by("id")["scores"]
        )
        scores_by_effort = scores.reshape(len(_EFFORT_LEVELS), len(vectors), -1)
        in_exact_top_k = scores_by_effort >= scores_by_effort[-1, :, -1:] - 1e-12
        return _EFFORT_LEVELS[
            np.argmax(in_exact_top_k.mean(axis=(1, 2)) >= target_recall)
        ]

"""Approximate top-k search by dot product, calibrated on the input data.

Queries with similar directions have similar top books. They are clustered, and each cluster
searches only a shortlist: the books that score above a threshold for its centroid. A few probe
queries per cluster are searched exactly first, and the threshold is set so that the shortlist
covers nearly all of their results. Recall therefore holds for any data distribution; only the
speedup depends on it.

See `retrieval` for the input and output schemas.
"""

import logging
import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_matrix
from shelfrank.functions.clusters import add_cluster, add_shortlists, fit_centroids
from shelfrank.functions.vectors import dot
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.retrieval import (
    NO_FLOOR,
    explode_lists,
    merge_shards,
    search_shards,
    top_k,
)
from shelfrank.operators.tiles import shard_clusters
from shelfrank.session import map_concurrently, task_size
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

_SAMPLE_PER_CLUSTER = 24
_PROBES_PER_CLUSTER = 32
_THRESHOLD_SLACK = 1e-9


def approximate_top_k(
    queries: DataFrame, books: DataFrame, k: int, target_recall: float = 0.98
) -> DataFrame:
    """Return `k` books per query with exact scores and a recall of about `target_recall`."""
    spark = queries.sparkSession
    n_queries = queries.count()
    if not n_queries:
        return top_k(queries, books, k)
    centroids = sample_centroids(queries, "id", n_queries, math.isqrt(n_queries) // 2)
    clustered_queries = queries.mapInArrow(
        partial(add_cluster, centroids=centroids),
        f"{queries.schema.toDDL()}, cluster int",
    )
    # Among books with identical vectors, only the k lowest ids can appear in a top-k list.
    candidates = top_k_per_group(books, ["vector"], "book_id", k).select(
        "book_id", "vector"
    )
    clustered_queries, candidates = map_concurrently(
        spark, materialize, (clustered_queries, candidates)
    )

    thresholds = _calibrate_thresholds(
        clustered_queries, candidates, centroids, k, target_recall
    )
    shortlisted_books = materialize(
        candidates.mapInArrow(
            partial(add_shortlists, centroids=centroids, thresholds=thresholds),
            "book_id bigint, vector array<double>, clusters array<int>",
        )
    )
    shortlists = shortlisted_books.selectExpr(
        "book_id", "vector", "explode(clusters) AS cluster"
    )
    return _search_shortlists(clustered_queries, shortlists, k)


def sample_centroids(
    df: DataFrame, key: str, n_rows: int, n_requested: int
) -> np.ndarray:
    """Fit at least one centroid to the directions of `vector`, sampling rows by a hash of `key`.

    Centroids are sent to every task, so `centroidsPerTask` caps their number and the sample size.
    Using fewer than requested slows the search but does not reduce recall.
    """
    n_clusters = max(
        1, min(n_requested, task_size(df.sparkSession, "centroidsPerTask"))
    )
    if n_clusters < n_requested:
        logger.warning(
            "%d clusters would be faster; see spark.shelfrank.centroidsPerTask",
            n_requested,
        )
    key_hash = F.xxhash64(F.lit("centroids"), key)
    sample_size = _SAMPLE_PER_CLUSTER * n_clusters
    downsampled = df.where(
        F.pmod(key_hash, F.lit(max(1, n_rows // (2 * sample_size)))) == 0
    )
    sample = downsampled.orderBy(key_hash).limit(sample_size).toArrow()
    return fit_centroids(to_matrix(sample["vector"]), n_clusters)


def _calibrate_thresholds(
    clustered_queries: DataFrame,
    books: DataFrame,
    centroids: np.ndarray,
    k: int,
    target_recall: float,
) -> np.ndarray:
    """Compute each cluster's score threshold from exact results for its probe queries.

    A threshold admits at least one complete exact list: `k` books, or all if there are fewer.
    """
    probes = materialize(
        top_k_per_group(
            clustered_queries,
            ["cluster"],
            "xxhash64('probes', id)",
            _PROBES_PER_CLUSTER,
        )
    )
    centroids_df = create_literal_table(
        books.sparkSession,
        enumerate(centroids.tolist()),
        "cluster int, centroid array<double>",
    )
    centroid_scores = (
        explode_lists(top_k(probes.select("id", "vector", "offset"), books, k))
        .join(probes.select("id", "cluster"), "id")
        .join(books, "book_id")
        .join(F.broadcast(centroids_df), "cluster")
        .groupBy("cluster", "id")
        .agg(
            F.collect_list(dot("centroid", "vector", range(centroids.shape[1]))).alias(
                "values"
            )
        )
    )
    pooled_scores = centroid_scores.groupBy("cluster").agg(
        F.expr("sort_array(flatten(collect_list(values))) AS pooled"),
        F.expr("max(array_min(values)) AS one_whole_list"),
    )
    threshold_sql = (
        f"least(pooled[int(size(pooled) * {1 - target_recall}D)], one_whole_list)"
    )
    thresholds = np.full(len(centroids), np.inf)
    for cluster, value in pooled_scores.selectExpr("cluster", threshold_sql).collect():
        thresholds[cluster] = value - _THRESHOLD_SLACK * max(1.0, abs(value))
    return thresholds


def _search_shortlists(
    clustered_queries: DataFrame, shortlists: DataFrame, k: int
) -> DataFrame:
    """Search each cluster's shortlist, splitting long shortlists into multiple shards."""
    spark = clustered_queries.sparkSession
    query_counts, book_counts = map_concurrently(
        spark,
        lambda df: dict(df.groupBy("cluster").count().collect()),
        (clustered_queries, shortlists),
    )
    shards = shard_clusters(book_counts, task_size(spark, "booksPerShard"))
    loads = {
        shard: query_counts[cluster]
        for cluster in book_counts
        for shard in shards.parts_of(cluster)
    }
    routed = shards.copy(
        clustered_queries.selectExpr("*", f"{NO_FLOOR} AS floor"), "cluster", "shard"
    )
    books = shards.deal(shortlists, "cluster", "shard", ["book_id"])
    lists = search_shards(routed, books, loads, k)
    return (
        merge_shards(lists, k)
        if shards.n_parts > len(book_counts)
        else lists.drop("vector")
    )

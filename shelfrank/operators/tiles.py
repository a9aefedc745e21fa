"""Cogroup queries and books into tasks of bounded size.

Books are sharded, and each query is routed to the shards it needs. Each shard's queries are
hash-partitioned into tiles in proportion to their count, so popular shards do not cause skew.
Neither side is broadcast or collected, and the query-book cross join is never materialized as rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.vectors import literal
from shelfrank.session import MAX_TASKS, task_size

# Capped because per-shard metadata is collected to the driver and sent to every task.
MAX_SHARDS = 100_000
_MIN_TILE_SIZE = 256
_ROWS_PER_COPY_TASK = 2_000_000


class GroupPartitioner:
    """Split each group, numbered from 0, into a given number of partitions with consecutive ids.

    Salting one side of a join (`deal`) and replicating the other (`copy`) spreads a skewed group
    across many tasks.
    """

    def __init__(self, partition_counts: Mapping[int, int]):
        sizes = (
            partition_counts.get(group_id, 0)
            for group_id in range(max(partition_counts, default=0) + 1)
        )
        self._starts = list(accumulate(sizes, initial=0))
        self.n_parts = self._starts[-1]
        if self.n_parts >= 2**31:
            raise ValueError(
                "too many tiles; use larger task sizes or an approximate job"
            )

    def parts_of(self, group_id: int) -> range:
        return range(self._starts[group_id], self._starts[group_id + 1])

    def deal(
        self,
        df: DataFrame,
        group_col: str,
        partition_col: str,
        hash_cols: Sequence[str],
    ) -> DataFrame:
        """Replace `group_col` with one of its partition ids, chosen by hashing `hash_cols`."""
        partition_expr = (
            f"_start + int(pmod(xxhash64({', '.join(hash_cols)}), _end - _start))"
        )
        return self._replace(df, group_col, f"{partition_expr} AS {partition_col}")

    def copy(self, df: DataFrame, group_col: str, partition_col: str) -> DataFrame:
        """Replicate each row to every partition of its group, replacing `group_col`."""
        return self._replace(
            df, group_col, f"explode(sequence(_start, _end - 1)) AS {partition_col}"
        )

    def _replace(self, df: DataFrame, group_col: str, partition_expr: str) -> DataFrame:
        starts = literal(self._starts, "array<int>")
        bounds = {
            "_start": F.get(starts, group_col),
            "_end": F.get(starts, F.col(group_col) + 1),
        }
        with_bounds = df.withColumns(bounds).where("_end > _start")
        return with_bounds.selectExpr(
            f"* EXCEPT ({group_col}, _start, _end)", partition_expr
        )


def shard_count(n_books: int, books_per_shard: int) -> int:
    n_shards = max(1, math.ceil(n_books / books_per_shard))
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{n_books} books make more than {MAX_SHARDS} shards of {books_per_shard}; "
            "raise spark.shelfrank.booksPerShard, or the sample size of an estimated AUC"
        )
    return n_shards


def shard_clusters(
    cluster_sizes: Mapping[int, int], books_per_shard: int
) -> GroupPartitioner:
    """Split each cluster into shards based on its book count."""
    shard_count(sum(cluster_sizes.values()), books_per_shard)
    return GroupPartitioner(
        {
            cluster: shard_count(n, books_per_shard)
            for cluster, n in cluster_sizes.items()
        }
    )


def shard_loads(queries: DataFrame) -> dict[int, int]:
    """Count the queries routed to each shard."""
    return dict(queries.groupBy("shard").count().collect())


def repartition_for_replication(df: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition `df` based on its expected row count after replication."""
    n_tasks = min(expected_rows // _ROWS_PER_COPY_TASK, MAX_TASKS)
    return df.repartition(n_tasks) if n_tasks > 1 else df


def with_hidden_books(
    queries: DataFrame, books: DataFrame, excluded_pairs: DataFrame | None
) -> DataFrame:
    """Add `hidden`, the array of books to exclude, to each routed query.

    `excluded_pairs` has the columns `id` and `book_id`. Each array holds only distinct books from
    one shard, so its size is bounded regardless of user activity.
    """
    if excluded_pairs is None:
        return queries.withColumn("hidden", F.expr("cast(NULL AS array<bigint>)"))
    exclusion_lists = (
        excluded_pairs.join(books.select("book_id", "shard"), "book_id")
        .groupBy("id", "shard")
        .agg(F.collect_set("book_id").alias("hidden"))
    )
    return queries.join(exclusion_lists, ["id", "shard"], "left")


def map_tiles(
    queries: DataFrame,
    books: DataFrame,
    query_counts: Mapping[int, int],
    reduce_tile: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    query_key: Sequence[str] = ("id",),
    list_length: int = 1,
) -> DataFrame:
    """Apply `reduce_tile(queries, books)` to each tile. Both inputs need a `shard` column.

    `query_counts` must map every queried shard to its approximate query count. A tile's entire
    result is held in memory, so tiles shrink as `list_length`, the entries per query, grows.
    """
    spark = queries.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_queries = sum(query_counts.values())
    tile_size = min(
        task_size(spark, "queriesPerTile"),
        math.ceil(task_size(spark, "entriesPerTile") / max(list_length, 1)),
        max(_MIN_TILE_SIZE, -(-n_queries // parallelism)),
    )
    partitioner = GroupPartitioner(
        {shard: math.ceil(count / tile_size) for shard, count in query_counts.items()}
    )
    n_tasks = min(
        max(1, math.ceil(n_queries / tile_size), min(partitioner.n_parts, parallelism)),
        MAX_TASKS,
    )

    salted_queries = partitioner.deal(queries, "shard", "tile", query_key)
    extra_rows = (partitioner.n_parts - len(query_counts)) * task_size(
        spark, "booksPerShard"
    )
    label_cols = ["label"] if "label" in books.columns else []
    vectors = books.selectExpr("shard", "book_id", "vector AS book_vector", *label_cols)
    replicated_books = partitioner.copy(
        repartition_for_replication(vectors, extra_rows), "shard", "tile"
    )
    result_schema = StructType.fromDDL(schema)
    empty_result = to_arrow_schema(result_schema).empty_table()

    def process_tile(tile_queries: pa.Table, tile_books: pa.Table) -> pa.Table:
        if tile_queries.num_rows and tile_books.num_rows:
            return reduce_tile(tile_queries, tile_books)
        return empty_result

    left, right = (
        df.repartitionById(n_tasks, "tile").groupBy("tile")
        for df in (salted_queries, replicated_books)
    )
    return left.cogroup(right).applyInArrow(process_tile, result_schema)

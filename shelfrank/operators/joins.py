"""Skew-resistant joins for data where one key holds a large share of the rows.

A side is broadcast only if its row count, or its size as measured by Spark, is known to be small.
Otherwise Spark shuffles both sides and splits the skewed partitions.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import MAX_TASKS, map_concurrently, task_size
from shelfrank.sources.scratch import is_stored, materialize

MAX_BROADCAST_ROWS = 500_000

_OTHER_KEY = {"user_id": "book_id", "book_id": "user_id"}
# Estimated size of a row in a join's hash table, excluding strings and arrays.
_BYTES_PER_HASHED_ROW = 100
_CELLS_PER_CORE = 2
_SAMPLES_PER_CELL = 200
_MAX_SAMPLES = 200_000


class _TableSize(NamedTuple):
    n_rows: int
    n_bytes: int


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `n_rows` is small, where Spark cannot tell from the files."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    n_keys: float = math.inf,
) -> DataFrame:
    """Join `rows` with a DataFrame that has just been aggregated into `n_keys` join keys.

    By default Spark runs the final aggregation in the join stage, which prevents it from splitting
    skewed partitions. Repartitioning the smaller, aggregated side gives the join its own shuffles.
    Partitioning by key is deterministic, so a retried task sends each row to the same partition.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(aggregated), join_keys, how)
    return rows.join(aggregated.repartition(F.xxhash64(*join_keys)), join_keys, how)


def with_external_id(rows: DataFrame, id_map: DataFrame, side: str) -> DataFrame:
    """Add `<side>_external_id` for side `user` or `book`; it is null for ids not in `id_map`."""
    external_ids = id_map.withColumnRenamed("external_id", f"{side}_external_id")
    return rows.join(external_ids, f"{side}_id", "left").select(
        *rows.columns, f"{side}_external_id"
    )


def with_external_ids(
    rows: DataFrame, user_map: DataFrame, book_map: DataFrame
) -> DataFrame:
    """Add user and book external ids to rows read directly from files; see `with_external_id`."""
    users = user_map.selectExpr("user_id", "external_id AS user_external_id")
    books = book_map.selectExpr("book_id", "external_id AS book_external_id")
    joined = join_users_and_books(rows, users, books, keep_unknown=True, is_scan=True)
    return joined.select(*rows.columns, "user_external_id", "book_external_id")


def join_users_and_books(
    rows: DataFrame,
    users: DataFrame,
    books: DataFrame,
    keep_unknown: bool = False,
    is_scan: bool = False,
) -> DataFrame:
    """Join `rows` with `users` on `user_id` and with `books` on `book_id`.

    Two large joins shuffle every row twice, the second time with the columns added by the first.
    Instead, the input is shuffled once into a grid of user partitions by book partitions, and each
    cell hash-joins against replicas of its two partitions, with no sorting. If the replicated rows
    would outnumber the input rows, two regular joins are cheaper and are used instead.

    Unmatched rows are dropped unless `keep_unknown` is set. If either table is large, `rows` is
    read several times, so it is materialized first unless `is_scan` marks it as a direct file scan.
    """
    spark = rows.sparkSession
    tables = {"user_id": users, "book_id": books}
    if (
        max(map_concurrently(spark, lambda df: df.count(), tables.values()))
        > MAX_BROADCAST_ROWS
    ):
        rows = rows if is_scan or is_stored(rows) else materialize(rows)
        n_rows = rows.count()
        sizes = dict(
            zip(
                tables,
                map_concurrently(spark, _estimate_hash_table_size, tables.values()),
                strict=True,
            )
        )
        max_bytes = task_size(spark, "vectorBytesPerTask") / len(tables)
        n_partitions = _plan_grid_partitions(
            sizes, max_bytes, _CELLS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        n_replicated_rows = sum(
            sizes[key].n_rows * n_partitions[other_key]
            for key, other_key in _OTHER_KEY.items()
        )
        if (
            n_replicated_rows <= n_rows
            and math.prod(n_partitions.values()) <= MAX_TASKS
        ):
            return _join_in_grid(rows, n_rows, tables, n_partitions, keep_unknown)
    how = "left" if keep_unknown else "inner"
    return rows.join(users, "user_id", how).join(books, "book_id", how)


def _estimate_hash_table_size(table: DataFrame) -> _TableSize:
    size_exprs = [f"{_BYTES_PER_HASHED_ROW}L"]
    for name, dtype in table.dtypes:
        if dtype == "string":
            size_exprs.append(f"nvl(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * nvl(array_size({name}), 0)")
    return _TableSize(
        *table.selectExpr("count(*)", f"nvl(sum({' + '.join(size_exprs)}), 0)").first()
    )


def _plan_grid_partitions(
    sizes: Mapping[str, _TableSize], max_bytes: float, min_cells: int
) -> dict[str, int]:
    """Choose a partition count for each table so that a partition fits in `max_bytes`."""
    n_partitions = {
        key: max(1, math.ceil(size.n_bytes / max_bytes)) for key, size in sizes.items()
    }
    while math.prod(n_partitions.values()) < min_cells:
        n_partitions[
            max(n_partitions, key=lambda key: sizes[key].n_bytes / n_partitions[key])
        ] += 1
    return n_partitions


def _join_in_grid(
    rows: DataFrame,
    n_rows: int,
    tables: Mapping[str, DataFrame],
    n_partitions: Mapping[str, int],
    keep_unknown: bool,
) -> DataFrame:
    """Run the grid join, replicating hot keys to every partition so their rows spread evenly."""
    n_cells = math.prod(n_partitions.values())
    strides = {"user_id": n_partitions["book_id"], "book_id": 1}
    hot_keys = _find_hot_keys(rows, n_rows, n_cells)
    is_hot = {key: F.col(key).isin(hot_keys[key]) for key in tables}
    hash_partition = {
        key: F.expr(f"int(pmod(xxhash64(bigint({key})), {n_partitions[key]}))")
        for key in tables
    }

    cell_id = F.lit(0)
    for key in tables:
        salt = F.expr(
            f"int(spark_partition_id() DIV {strides[key]} % {n_partitions[key]})"
        )
        partition_id = F.when(F.isnull(key) | is_hot[key], salt).otherwise(
            hash_partition[key]
        )
        cell_id += partition_id * strides[key]
    joined = rows.withColumn("_cell", cell_id).repartitionById(n_cells, "_cell")
    for key, other_key in _OTHER_KEY.items():
        all_partitions = F.expr(f"sequence(0, {n_partitions[key] - 1})")
        target_partitions = F.when(is_hot[key], all_partitions).otherwise(
            F.array(hash_partition[key])
        )
        replicated = (
            tables[key]
            .withColumn("_part", F.explode(target_partitions))
            .selectExpr(
                "*", f"explode(sequence(0, {n_partitions[other_key] - 1})) AS _other"
            )
            .selectExpr(
                "* EXCEPT (_part, _other)",
                f"_part * {strides[key]} + _other * {strides[other_key]} AS _cell",
                f"true AS _has_{key}",
            )
            .repartitionById(n_cells, "_cell")
        )
        joined = joined.join(replicated.hint("shuffle_hash"), ["_cell", key], "left")
    if not keep_unknown:
        # A single predicate on both tables keeps the joins outer; Spark reshuffles after an inner join.
        joined = joined.where("coalesce(_has_user_id AND _has_book_id, false)")
    return joined.drop("_cell", "_has_user_id", "_has_book_id")


def _find_hot_keys(rows: DataFrame, n_rows: int, n_cells: int) -> dict[str, list[int]]:
    """Return, per join key, the ids with at least a quarter of one cell's share of a sample."""
    sample_size = min(_SAMPLES_PER_CELL * n_cells, _MAX_SAMPLES)
    sample = (
        rows.select(*_OTHER_KEY)
        .sample(min(1.0, sample_size / n_rows), seed=0)
        .toArrow()
    )
    min_count = _SAMPLES_PER_CELL // 4
    return {
        key: [
            value
            for value, n in Counter(ids).items()
            if value is not None and n >= min_count
        ]
        for key, ids in sample.to_pydict().items()
    }

"""Intermediate tables, materialized or cached, that tolerate executor loss."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.storage import resolve_hadoop_path, shared_folder

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cached_tables: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and return a scan of the result.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics
    for choosing broadcast joins. It is deleted when the application exits.
    If `session` is given, it is used to read the table instead of the session that wrote it.
    """
    spark = session or rows.sparkSession
    path = f"{shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    if (scope := _scope.get()) is not None:
        scope.append(table)
    return table


def cache_table(rows: DataFrame) -> DataFrame:
    """Eagerly cache `rows`. Intended for tables that only the next step reads.

    The result has the same lifecycle as a materialized table. Partitions that do not fit in memory
    spill to disk and lost ones are recomputed, so the sources must stay available while it is read.
    """
    cached_df = rows.select("*").persist(StorageLevel.MEMORY_AND_DISK)
    _cached_tables[cached_df] = cached_df
    table = transfer_ownership(cached_df, cached_df.select("*"))
    table.selectExpr("1").write.format("noop").mode("overwrite").save()
    return table


def ensure_stored(rows: DataFrame) -> DataFrame:
    """Return `rows` if already materialized or cached; otherwise materialize it."""
    return rows if is_stored(rows) else materialize(rows)


def extend(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append `rows` to a materialized or cached table and return the DataFrame that replaces it."""
    if is_cached(table):
        appended_df = materialize(rows.select(*table.columns))
        return transfer_ownership(
            table, transfer_ownership(appended_df, table.union(appended_df))
        )
    rows.select(*table.columns).write.mode("append").parquet(_materialized_paths[table])
    return transfer_ownership(
        table,
        table.sparkSession.read.schema(table.schema).parquet(
            _materialized_paths[table]
        ),
    )


def transfer_ownership(table: DataFrame, view: DataFrame) -> DataFrame:
    """Transfer ownership of the files or cache backing `table` to `view`, which reads from it."""
    for registry in (_materialized_paths, _cached_tables):
        if table in registry:
            registry[view] = registry.pop(table)
    if (scope := _scope.get()) is not None and view not in scope:
        scope.append(view)
    return view


def is_stored(rows: DataFrame) -> bool:
    """Return whether `rows` is a materialized or cached table, or a view that owns one."""
    return rows in _materialized_paths or rows in _cached_tables


def is_cached(rows: DataFrame) -> bool:
    """Return whether `rows` is a table from `cache_table`, or a view that owns one."""
    return rows in _cached_tables


def discard(table: DataFrame) -> None:
    """Drop a table created by `materialize` or `cache_table`. No-op for other DataFrames."""
    if table in _cached_tables:
        _cached_tables.pop(table).unpersist()
    if path := _materialized_paths.pop(table, None):
        file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop the block's intermediate tables on exit, so long-running jobs do not leak storage.

    Yields a function that excludes a table from this cleanup by moving it to the parent scope.
    """
    tables: list[DataFrame] = []
    parent_scope = _scope.get()

    def keep(table: DataFrame) -> DataFrame:
        if table in tables:
            tables.remove(table)
            if parent_scope is not None:
                parent_scope.append(table)
        return table

    token = _scope.set(tables)
    try:
        yield keep
    finally:
        _scope.reset(token)
        for table in tables:
            discard(table)

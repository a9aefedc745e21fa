"""Spark session defaults, task size limits and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# `with_defaults` applies these to keys that the session has not set. Jobs never apply them.
SQL_DEFAULTS = {
    # A hot key, such as a shared account or a bestseller, can hold a large share of all rows.
    # Have Spark split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A rating compresses to about four bytes, and even less within a hot key. Spark's default
    # size thresholds would produce long-running tasks and leave skew undetected.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Limit each group to its top k rows before the shuffle, even for large k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Delete each step's shuffle files when it finishes. Otherwise they accumulate on executor
    # disks across iterations until garbage collection releases them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Adaptive execution can break the output partitioning of a union that a later step relies on.
    "spark.sql.unionOutputPartitioning": "false",
    # Otherwise a JSON value containing duplicate keys is treated as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Late updates are never dropped, so streaming state is never evicted and must be stored off heap.
# These apply only to the library's own streams, and only to keys that the session has not set.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each can be overridden by the session config `spark.shelfrank.<name>`. They limit per-task
# memory usage and have no effect on exact results.
TASK_SIZES = {
    "rowsPerGroup": 20_000,
    "rowsPerBucket": 250_000,
    "pairsPerBlock": 500_000,
    "bytesPerBlock": 128 << 20,
    "vectorBytesPerTask": 256 << 20,
    "scanBytesPerTask": 4 << 30,
    "pairsPerPiece": 50_000,
    "booksPerShard": 32_768,
    "queriesPerTile": 16_384,
    "entriesPerTile": 2_000_000,
    "linksPerTile": 2_000_000,
    "centroidsPerTask": 4096,
    "wordsPerTask": 200_000,
}

# If there are more blocks or tiles than this, each task processes several of them.
MAX_TASKS = 200_000


def with_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_size(spark: SparkSession, name: str) -> int:
    """Return the configured task size `name`, falling back to its default in `TASK_SIZES`."""
    return int(spark.conf.get(f"spark.shelfrank.{name}", str(TASK_SIZES[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results; see `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, to reduce executor idle time."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]

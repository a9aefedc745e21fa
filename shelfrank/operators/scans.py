"""Helpers for avoiding a shuffle by having each task scan its input from stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.scratch import cache_table, materialize

# Each per-task scan adds a branch to the query plan.
MAX_SCANS = 512
# A cached table keeps its lineage, so all of its branches repeat in every branch that reads it.
_MAX_NESTED_SCANS = 4096


def union_as_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames so that each one becomes a single partition."""
    # Spark may run a union of single partitions as one task. An empty branch prevents that.
    empty_df = (
        dfs[0]
        .sparkSession.range(0, 2, 1, 2)
        .where("id < 0")
        .select(*(F.lit(None).cast(dtype).alias(name) for name, dtype in dfs[0].dtypes))
    )
    return _union([*(df.coalesce(1) for df in dfs), empty_df])


def store_scan_results(df: DataFrame, n_writers: int, n_readers: int) -> DataFrame:
    """Cache scan results for the next step, or materialize them if the plan would be too large."""
    return (
        cache_table(df)
        if n_writers * n_readers <= _MAX_NESTED_SCANS
        else materialize(df)
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced tree, because Spark reanalyzes all branches on every union."""
    mid = len(dfs) // 2
    return _union(dfs[:mid]).union(_union(dfs[mid:])) if mid else dfs[0]

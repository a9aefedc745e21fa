"""Hash bucketing for stored tables, so that selective key lookups scan only a few files."""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.session import task_size

# Each bucket is a partition directory. At this limit, buckets grow in size rather than in number.
MAX_BUCKETS = 16_384


class BucketSpec(NamedTuple):
    """A bucketing scheme that assigns rows to `n_buckets` by hashing the `keys` columns."""

    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def fitting(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Create a spec with about `rowsPerBucket` rows of `df` per bucket."""
        target_buckets = math.ceil(
            df.count() / task_size(df.sparkSession, "rowsPerBucket")
        )
        return cls(keys, min(max(1, target_buckets), MAX_BUCKETS))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add `bucket` and rebalance on it for a partitioned write. Spark splits skewed buckets."""
        return df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")

    def rows_for(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in `keys_df`, scanning only the matching buckets."""
        (bucket_ids,) = keys_df.agg(F.collect_set(self._bucket())).first()
        pruned_df = bucketed_df.where(F.col("bucket").isin(bucket_ids)).drop("bucket")
        return pruned_df.join(keys_df, list(self.keys), "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets)).cast("int")

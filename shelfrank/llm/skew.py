"""Joins for skewed data, where a single hot key may account for a third of the rows."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import arrow_schema
from shelfrank.operators import joins
from shelfrank.session import shuffle_partitions
from shelfrank.sources.scratch import materialize


class JoinSide(NamedTuple):
    """A materialized join input, a salt column that varies within a key, and a per-task row limit."""

    rows: DataFrame
    salt: str
    rows_per_task: int


def tiled_join(
    left: JoinSide,
    right: JoinSide,
    join_key: str,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to tiles that cover each matching pair of left and right rows exactly once.

    For each key, both sides are salted into buckets according to their row counts. A tile pairs
    one bucket from each side. `tile_fn` is never called with an empty table.
    """

    def count_buckets(side: JoinSide, output_col: str) -> DataFrame:
        return side.rows.groupBy(join_key).agg(
            F.ceil(F.count("*") / side.rows_per_task).alias(output_col)
        )

    bucket_counts = materialize(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), join_key)
    )
    bucket_counts = joins.broadcast_if_small(bucket_counts, bucket_counts.count())

    def group_by_tile(side: JoinSide, bucket_col: str, other_bucket_col: str):
        return (
            side.rows.join(bucket_counts, join_key)
            .withColumn(bucket_col, F.pmod(F.xxhash64(side.salt), F.col(bucket_col)))
            .withColumn(
                other_bucket_col,
                F.explode(F.sequence(F.lit(0), F.col(other_bucket_col) - 1)),
            )
            .groupBy(join_key, "_left", "_right")
        )

    empty_table = arrow_schema(schema).empty_table()

    def compute_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            tile_fn(left_rows, right_rows)
            if left_rows.num_rows and right_rows.num_rows
            else empty_table
        )

    cogrouped = group_by_tile(left, "_left", "_right").cogroup(
        group_by_tile(right, "_right", "_left")
    )
    return cogrouped.applyInArrow(compute_tile, schema)


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    uses: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a narrow, materialized lookup table whose `uses` column counts `df` rows per key.

    A small lookup table is broadcast. Otherwise, hot keys (those with more rows than an average
    partition) are spread over all partitions by `salt`. There are fewer hot keys than partitions.
    """
    n_keys, n_uses = lookup_df.agg(F.count("*"), F.sum(uses)).first()
    if n_keys <= joins.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key, how)
    n_partitions = shuffle_partitions(df.sparkSession)
    hot_key_hashes = (
        lookup_df.where(F.col(uses) > n_uses / n_partitions)
        .select(F.xxhash64(join_key))
        .collect()
    )
    n_salts = F.when(
        F.xxhash64(join_key).isin([row[0] for row in hot_key_hashes]), n_partitions
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")

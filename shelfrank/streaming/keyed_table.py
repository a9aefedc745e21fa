"""A Parquet table that supports streaming upserts and deletes with exactly-once batch commits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.sources.buckets import BucketSpec
from shelfrank.sources.storage import VersionedTable, read_table_metadata
from shelfrank.sources.tables import create_literal_table

BATCHES_PER_SNAPSHOT = 16


class KeyedTable:
    """A merge-on-read table with a unique key, stored as a snapshot plus a change log.

    Each batch writes only its own changes, under its batch ID, so write cost is independent of
    table size and replays are detected. Changes are periodically compacted into a new snapshot,
    bucketed by the first key column. Versions older than the last two snapshots are no longer
    read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._batches_per_snapshot = batches_per_snapshot
        self._changes = VersionedTable(
            spark, f"{path}/changes", f"{schema}, is_deleted boolean"
        )
        self._snapshots = VersionedTable(
            spark, f"{path}/snapshots", f"{schema}, bucket int"
        )

    def read(
        self, before_batch_id: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state just before batch `before_batch_id`.

        If `only` is given, return just the rows that match it on the first key column, pruning
        all other snapshot buckets.
        """
        snapshot_version, batch_ids = self._parts(before_batch_id)
        snapshot_df = self._snapshot_rows(snapshot_version, only).select(*self._columns)
        if not batch_ids:
            return snapshot_df
        changes = self._latest_changes(batch_ids, only)
        unchanged_df = snapshot_df.join(changes, self._keys, "left_anti").select(
            *self._columns
        )
        return unchanged_df.unionByName(
            changes.where("NOT is_deleted").select(*self._columns)
        )

    def commit(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's changes (one row per key) and return the committed rows.

        Rows whose optional `is_deleted` column is true are tombstones that delete their key.
        """
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", F.lit(False))
        if batch_id in self._changes.numbers():
            # Spark commits streaming state only if the batch is fully evaluated, even on replay.
            changes.write.format("noop").mode("append").save()
        else:
            self._changes.publish(
                changes.select(*self._columns, "is_deleted"), batch_id
            )
        if len(self._parts(math.inf)[1]) >= self._batches_per_snapshot:
            snapshot_df = self.read()
            bucket_spec = BucketSpec.fitting(snapshot_df, self._keys[:1])
            self._snapshots.publish(
                bucket_spec.arrange(snapshot_df),
                batch_id,
                ["bucket"],
                bucket_spec._asdict(),
            )
        return self._latest_changes([batch_id])

    def _parts(self, before_batch_id: float) -> tuple[int | None, list[int]]:
        snapshot_version = max(
            (n for n in self._snapshots.numbers() if n < before_batch_id), default=None
        )
        after_batch_id = -1 if snapshot_version is None else snapshot_version
        return snapshot_version, [
            n for n in self._changes.numbers() if after_batch_id < n < before_batch_id
        ]

    def _snapshot_rows(self, version: int | None, only: DataFrame | None) -> DataFrame:
        if version is None:
            return create_literal_table(self._spark, [], self._schema)
        snapshot_df = self._snapshots.read(version)
        if only is None:
            return snapshot_df
        bucket_spec = BucketSpec(
            **read_table_metadata(self._spark, self._snapshots.path_of(version))
        )
        return bucket_spec.rows_for(snapshot_df, only)

    def _latest_changes(
        self, batch_ids: Sequence[int], only: DataFrame | None = None
    ) -> DataFrame:
        changes = self._changes.read_all(batch_ids)
        if only is not None:
            changes = changes.join(only, self._keys[:1], "left_semi")
        if len(batch_ids) == 1:
            return changes.drop("version")
        latest = F.max_by(F.struct(*self._columns, "is_deleted"), "version")
        return (
            changes.groupBy(*self._keys).agg(latest.alias("latest")).select("latest.*")
        )

"""Versioned dataset splits, persisted with provenance metadata for reuse across runs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.storage import VersionedTable, exists, read_table_metadata
from shelfrank.sources.tables import SPLITS_SCHEMA, table_path

logger = logging.getLogger(__name__)


class SplitProvenance(NamedTuple):
    """The seed, user sampling fraction, and fingerprints of the ratings and optional feed."""

    seed: int
    fraction: float
    ratings: str
    feed: str | None = None


class Splits(NamedTuple):
    rows: DataFrame
    origin: SplitProvenance


class SplitStore:
    """A folder's `splits` table. Each save creates a new version, partitioned by split."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedTable(
            spark, table_path(folder, "splits"), SPLITS_SCHEMA
        )

    def exist(self) -> bool:
        return exists(self._spark, self._versions.path)

    def add(self, df: DataFrame, provenance: SplitProvenance) -> Splits:
        """Save a new version and return it, read back from storage."""
        saved_df = self._versions.publish(
            df, partition_by=["split"], notes=provenance._asdict()
        )
        return Splits(saved_df, provenance)

    def find(
        self, seed: int, fraction: float, ratings_fingerprint: str | None
    ) -> Splits | None:
        """Return the latest version with this seed and at least this fraction of users, if any.

        If `ratings_fingerprint` is not None, the version's source ratings must also match it.
        """
        for version in reversed(self._versions.numbers()):
            path = self._versions.path_of(version)
            metadata = read_table_metadata(self._spark, path)
            if metadata and ratings_fingerprint in (None, metadata["ratings"]):
                if metadata["seed"] == seed and metadata["fraction"] >= fraction:
                    logger.info("using the splits in %s, made from %s", path, metadata)
                    return Splits(
                        self._versions.read(version), SplitProvenance(**metadata)
                    )
            logger.warning(
                "passing over the splits in %s, made from %s",
                path,
                metadata or "unknown",
            )
        return None

"""Atomic writes that never overwrite data or leave a partial table after an interrupted job.

Paths are resolved through the Hadoop FileSystem API, so any storage the cluster can access works.
"""

import json
import logging
import os
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import table_path

logger = logging.getLogger(__name__)

_METADATA_FILE = "_notes.json"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")


def shared_folder(spark: SparkSession) -> str:
    """This library's folder below `spark.checkpoint.dir`, which every executor can reach.

    A session on one machine may leave that unset. It then works below the folder that the
    environment variable `SHELFRANK_WORK_DIR` names, or else below its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = os.environ.get("SHELFRANK_WORK_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{folder.rstrip('/')}/shelfrank"


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(
    spark: SparkSession,
    output_dir: str | None,
    job_name: str,
    new_tables: Sequence[str] = (),
) -> str:
    """Return `output_dir`, defaulting to a new folder for this job run.

    Fails fast with FileExistsError if the folder already contains any of `new_tables`.
    """
    folder = output_dir or f"{shared_folder(spark)}/runs/{job_name}/{new_run_id()}"
    for name in new_tables:
        _raise_if_exists(spark, table_path(folder, name))
    logger.info("%s writes to %s", job_name, folder)
    return folder


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    notes: Mapping | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a scan of it. Fail if the path already exists.

    Data is written to a hidden staging path and renamed on completion, so a visible table is always
    complete and an interrupted write does not block a retry. `notes` is provenance metadata, stored
    with the table for `read_table_metadata`. `options` are passed to the DataFrameWriter.
    """
    spark = rows.sparkSession
    _raise_if_exists(spark, path)
    file_system, target = resolve_hadoop_path(spark, path)
    staging_path = f"{target.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    rows.write.options(**options or {}).partitionBy(*partition_by).parquet(staging_path)
    if notes:
        _write_line(spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(notes))
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not move the finished table {staging_path} to {path}")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_once(rows: DataFrame, path: str, notes: Mapping | None = None) -> DataFrame:
    """Like `write_table`, but idempotent: reuse the table if an earlier attempt wrote it."""
    if exists(rows.sparkSession, path):
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    return write_table(rows, path, notes=notes)


def read_table_metadata(spark: SparkSession, path: str) -> dict:
    """Return the table's metadata, or an empty dict if the table or its metadata is missing."""
    metadata_path = f"{path}/{_METADATA_FILE}"
    return (
        json.loads(_read_line(spark, metadata_path))
        if exists(spark, metadata_path)
        else {}
    )


def append_report(report: DataFrame, results_dir: str | None, name: str) -> DataFrame:
    """Append a report to the run history as a new `run_id` partition and return it.

    `results_dir` defaults to the `spark.shelfrank.resultsDir` setting, and then to `results` in
    the shared folder.
    """
    spark = report.sparkSession
    folder = results_dir or spark.conf.get("spark.shelfrank.resultsDir", None)
    path = f"{table_path(folder or f'{shared_folder(spark)}/results', name)}/run_id={new_run_id()}"
    logger.info("%s reports to %s", name, path)
    return write_table(report, path)


def fingerprint(rows: DataFrame) -> str:
    """Compute a content hash of a table, independent of row order and file layout."""
    count, digest = rows.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(38, 0)))"
    ).first()
    return f"{count}:{digest}"


def pin_settings(spark: SparkSession, folder: str, **settings) -> None:
    """Record a resumable run's inputs and settings, and fail if they differ on resume."""
    requested_json = json.dumps(settings, sort_keys=True)
    path = f"{folder}/_settings"
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        if file_system.globStatus(
            resolve_hadoop_path(spark, table_path(folder, "*"))[1]
        ):
            raise FileExistsError(
                f"{folder} already holds tables that this job did not write"
            )
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        _write_line(spark, staging_path, requested_json)
        file_system.rename(resolve_hadoop_path(spark, staging_path)[1], target)
    if (stored_json := _read_line(spark, path)) != requested_json:
        raise ValueError(
            f"{folder} holds a run with other inputs or settings: {stored_json}"
        )


def _write_line(spark: SparkSession, path: str, line: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(line.encode())


def _read_line(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readLine()


class VersionedTable:
    """Immutable table versions stored in one folder as partitions `version=1`, `version=2`, ...

    Publishing atomically switches `latest` to the new version without affecting readers that are
    still using an earlier one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._schema = schema

    def numbers(self) -> list[int]:
        file_system, pattern = resolve_hadoop_path(self.spark, f"{self.path}/version=*")
        names = (
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or ()
        )
        return sorted(int(name.removeprefix("version=")) for name in names)

    def path_of(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def read(self, version: int) -> DataFrame:
        return self.spark.read.load(self.path_of(version), "parquet", self._schema)

    def read_all(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), including the `version` partition column."""
        paths = [self.path_of(version) for version in versions or self.numbers()]
        return self.spark.read.load(paths, "parquet", self._schema, basePath=self.path)

    def latest(self) -> DataFrame:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing is published in {self.path}")
        return self.read(versions[-1])

    def publish(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Write the given version (the next one by default) and return a scan of it."""
        if version is None:
            version = max(self.numbers(), default=0) + 1
        return write_table(rows, self.path_of(version), partition_by, notes)

"""Helpers to read tables as streams and run queries to completion or indefinitely."""

from collections.abc import Callable, Iterator
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.session import STREAM_DEFAULTS
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.storage import resolve_hadoop_path
from shelfrank.sources.tables import SCHEMAS, table_path

_query_start_lock = Lock()


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_system, hadoop_path = resolve_hadoop_path(spark, table_path(folder, name))
    # The file source requires a directory or a glob, so match a single file with a glob.
    is_file = file_system.getFileStatus(hadoop_path).isFile()
    return reader.parquet(table_path(folder, f"{{{name}}}" if is_file else name))


def deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on `keys` (all columns by default), however late duplicates arrive.

    Spark shuffles all duplicates of a row to the task that holds its state, so each Arrow batch is
    deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or with `availableNow` if none is given.

    A query copies the session config at startup, so `STREAM_DEFAULTS` are set only while it starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock:
        unset_keys = [
            key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STREAM_DEFAULTS[key])
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> None:
    """Call `process_batch` on each micro-batch's new and updated rows, and await termination.

    After a restart, Spark may replay the last batch with the same batch ID.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    start(
        stream.sparkSession, writer, f"{folder}/checkpoint", interval
    ).awaitTermination()

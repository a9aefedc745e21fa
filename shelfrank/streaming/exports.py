"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.ingest import CSV_LINES_SQL
from shelfrank.sources import csv_exports
from shelfrank.sources.storage import resolve_output_folder
from shelfrank.sources.tables import table_path
from shelfrank.streaming.runner import read_stream, start


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append valid CSV lines to the `interactions` table and invalid ones to `quarantine`.

    Spark's file sink logs the files of each batch, so output is exactly-once across restarts.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_csv")
    lines = read_stream(spark, data_dir, "interaction_csv_lines", files_per_batch)
    parsed_df = csv_exports.parse_lines(lines)
    valid_df = csv_exports.valid_lines(parsed_df)
    queries = [
        start(
            spark,
            df.writeStream.format("parquet").option("path", table_path(folder, name)),
            f"{folder}/checkpoint/{name}",
            interval,
        )
        for name, df in (
            ("interactions", valid_df),
            ("quarantine", csv_exports.invalid_lines(parsed_df)),
        )
    ]
    try:
        # Poll both queries so that a failure in either one is raised.
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    return spark.read.schema(valid_df.schema).parquet(
        table_path(folder, "interactions")
    )


STREAM_INGEST_CSV_SQL = f"""
WITH {CSV_LINES_SQL}
SELECT line_id, file_name, user_id, book_id, is_read, rating, is_reviewed FROM good_csv_lines
"""

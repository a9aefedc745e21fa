"""Readers for raw text, CSV and JSON. The CSV and JSON readers fail fast on malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.storage import resolve_hadoop_path

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Read every `raw_line` of the files under `path`, with its source file and partition value.

    `file` is the file's path relative to `path`. If the file is in a `<partition_col>=<value>`
    directory, `partition` is that value; otherwise it is null.
    """
    full_path = _percent_decode(F.col("_metadata.file_path"))
    relative_path = F.replace(
        full_path, F.lit(f"{resolve_hadoop_path(spark, path)[1].toString()}/")
    )
    source_file = F.when(relative_path != full_path, relative_path).otherwise(
        F.substring_index(full_path, "/", -1)
    )
    escaped_value = F.nullif(
        F.regexp_extract(full_path, f"/{partition_col}=([^/]*)/[^/]*$", 1), F.lit("")
    )
    partition_value = F.when(escaped_value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _percent_decode(escaped_value)
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        source_file.alias("file"),
        partition_value.alias("partition"),
        F.col("value").alias("raw_line"),
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, header: bool = True
) -> DataFrame:
    """Read CSV files with a DDL schema. If omitted, the schema is inferred in an extra pass."""
    return spark.read.csv(
        path, schema=schema, header=header, inferSchema=schema is None, mode="FAILFAST"
    )


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON lines with a DDL schema. If omitted, the schema is inferred in an extra pass."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

"""Strict parsing and validation of CSV exports of interactions.

An export starts with a header and has five integer fields per line. Every comma is a delimiter, a
field may be empty or wrapped in one pair of double quotes, and whitespace is not trimmed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.files import read_lines
from shelfrank.sources.tables import SCHEMAS

COLUMNS = ("user_id", "book_id", "is_read", "rating", "is_reviewed")
HEADER = ",".join(COLUMNS)
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = "[+-]?[0-9]+"
_FIELD_PATTERN = f'(?:{_INTEGER_PATTERN}|"(?:{_INTEGER_PATTERN})?")?'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(COLUMNS))}\z"
_FIELD_COUNT_PATTERN = rf"\A{','.join(['[^,]*+'] * len(COLUMNS))}\z"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under `path` with the interactions schema; see `parse_lines`.

    Lines are validated against a regex before CSV parsing. Spark's file reader would fail the
    whole job on a single concatenated line with too many fields, and it would drop a file's first
    line even if it is not a header.
    """
    return parse_lines(read_export_lines(spark, path))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `raw_line` of the exports under `path`, with the export's `file_name`.

    `file_name` is the file's path relative to `path`. A multi-part export takes its name from its
    `file_name=<name>` partition directory.
    """
    lines = read_lines(spark, path, "file_name")
    return lines.selectExpr("coalesce(partition, file) AS file_name", "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into five typed columns and add its validation status as `verdict`.

    The status is `skipped` for blank lines and headers anywhere in the file, `wrong_width` for an
    incorrect field count, `bad_value` for a non-integer or overflowing field, or `good`.
    """
    line = F.col("raw_line")
    record = F.from_csv(
        F.when(line.rlike(_RECORD_PATTERN), line),
        f"{SCHEMAS['interactions']}, overflow string",
        {"columnNameOfCorruptRecord": "overflow"},
    )
    status = (
        F.when(F.expr("record IS NOT NULL AND record.overflow IS NULL"), "good")
        .when((F.trim(line) == "") | (line == HEADER), "skipped")
        .when(line.rlike(_FIELD_COUNT_PATTERN), "bad_value")
        .otherwise("wrong_width")
    )
    # The generator blocks predicate pushdown, which would repeat the parse for later filters.
    parsed = lines.select("*", F.explode(F.array(record)).alias("record"))
    return parsed.select(
        *lines.columns, *[f"record.{name}" for name in COLUMNS], status.alias("verdict")
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("verdict = 'good'").drop("raw_line", "verdict")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source, raw text and rejection `reason`."""
    rejected = parsed.where("verdict IN ('wrong_width', 'bad_value')")
    return rejected.drop(*COLUMNS).withColumnRenamed("verdict", "reason")


def count_line_errors(lines: DataFrame) -> DataFrame:
    """Count each file's lines, categorized by the first validation check they fail."""
    category = F.expr("""CASE WHEN verdict != 'good' THEN verdict
                WHEN user_id IS NULL OR book_id IS NULL THEN 'missing_id'
                WHEN rating NOT BETWEEN 0 AND 5 OR is_read NOT IN (0, 1)
                     OR is_reviewed NOT IN (0, 1) THEN 'out_of_range'
                ELSE 'clean' END""")
    categories = (
        "skipped",
        "wrong_width",
        "bad_value",
        "missing_id",
        "out_of_range",
        "clean",
    )
    return (
        parse_lines(lines)
        .select("file_name", category.alias("fault"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[F.expr(f"count_if(fault = '{name}') AS n_{name}") for name in categories],
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all values, per file and column."""
    line = F.col("raw_line")
    fields = (
        lines.where(line.rlike(_FIELD_COUNT_PATTERN) & (line != HEADER))
        .select(
            "file_name", F.posexplode(F.split(line, ",")).alias("position", "field")
        )
        .withColumn("field", F.regexp_replace("field", r'(?s)\A"(.*)"\z', "$1"))
    )
    column_stats = fields.groupBy("file_name", "position").agg(
        F.max(_type_width(F.col("field"))).alias("width"),
        F.expr("count_if(field != '') AS n_values"),
        F.expr("count_if(field = '') AS n_nulls"),
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(TYPES_BY_WIDTH)), "width"), F.lit("string")
    )
    return column_stats.select(
        "file_name",
        F.get(F.lit(list(COLUMNS)), "position").alias("column_name"),
        inferred_type.alias("inferred_type"),
        "n_values",
        "n_nulls",
    )


def validate_files(error_counts: DataFrame, column_types: DataFrame) -> DataFrame:
    """Summarize `count_line_errors` and `infer_types` per file.

    `is_accepted` is true for files with no `wrong_width` or `bad_value` lines.
    """
    column_position = F.array_position(F.lit(list(COLUMNS)), F.col("column_name"))
    ordered_types = F.sort_array(
        F.collect_list(F.struct(column_position, "inferred_type"))
    )["inferred_type"]
    types_by_file = column_types.groupBy("file_name").agg(ordered_types.alias("types"))
    return error_counts.join(types_by_file, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        "n_skipped",
        "n_missing_id + n_out_of_range + n_clean AS n_good",
        "n_wrong_width + n_bad_value AS n_bad",
        "coalesce(types, array()) AS inferred_types",
        "n_wrong_width + n_bad_value = 0 AS is_accepted",
    )


def _type_width(field: Column) -> Column:
    """Return the index of the field's type in `TYPES_BY_WIDTH`, or null for an empty field."""
    type_index = TYPES_BY_WIDTH.index
    return (
        F.when(field == "", None)
        .when(~field.rlike(rf"\A{_INTEGER_PATTERN}(\.[0-9]+)?\z"), type_index("string"))
        .when(field.contains("."), type_index("double"))
        .when(field.try_cast("int").isNotNull(), type_index("int"))
        .when(field.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )

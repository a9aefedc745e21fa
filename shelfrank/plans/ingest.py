"""Ingest raw CSV and JSON files, and validate exports before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.plans.inputs import load_id_maps
from shelfrank.session import run_steps_concurrently
from shelfrank.sources import csv_exports, files, genre_json
from shelfrank.sources.scratch import discard, materialize
from shelfrank.sources.storage import resolve_output_folder, write_table
from shelfrank.sources.tables import read_table, table_path


def ingest_interactions_csv(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports under `input_path` into the typed `interactions` table.

    Invalid lines are written to the `quarantine` table with their file name, raw text and rejection
    reason. Fails fast if the output already exists.
    """
    table_names = ("interactions", "quarantine")
    output_root = resolve_output_folder(
        spark, output_dir, "ingest_interactions_csv", table_names
    )
    interactions_path, quarantine_path = (
        table_path(output_root, name) for name in table_names
    )
    parsed = materialize(
        csv_exports.read_exports(spark, input_path).withColumn(
            "raw_line", F.expr("if(verdict != 'good', raw_line, NULL)")
        )
    )
    write_table(csv_exports.invalid_lines(parsed), quarantine_path)
    interactions = write_table(
        csv_exports.valid_lines(parsed).select(*csv_exports.COLUMNS), interactions_path
    )
    discard(parsed)
    return interactions


def check_and_load_csv_files(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the CSV exports under `input_path`, and load only files with no invalid lines.

    Writes the `validate_csv_exports` report to `validation`, the `infer_csv_schema` report to
    `inferred_schema`, and the accepted files' rows, with their `file_name`, to `interactions`.
    Returns one summary row per non-empty file. Fails if the output already exists.
    """
    table_names = ("validation", "inferred_schema", "interactions")
    output_root = resolve_output_folder(
        spark, output_dir, "check_and_load_csv_files", table_names
    )
    validation_path, schema_path, interactions_path = (
        table_path(output_root, name) for name in table_names
    )
    lines = csv_exports.read_export_lines(spark, input_path)
    error_counts, inferred_types = run_steps_concurrently(
        spark,
        lambda: write_table(csv_exports.count_line_errors(lines), validation_path),
        lambda: write_table(csv_exports.infer_types(lines), schema_path),
    )
    validation_results = csv_exports.validate_files(error_counts, inferred_types)
    accepted_lines = lines.join(
        validation_results.where("is_accepted"), "file_name", "left_semi"
    )
    interactions = write_table(
        csv_exports.valid_lines(csv_exports.parse_lines(accepted_lines)),
        interactions_path,
    )
    counts = interactions.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct("user_id").alias("loaded_users"),
    )
    return validation_results.join(counts, "file_name", "left").fillna(
        0, ["loaded_rows", "loaded_users"]
    )


def ingest_genre_json(
    spark: SparkSession, input_path: str, maps_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the genre files under `input_path` into `genre_interactions`, partitioned by genre.

    Alphanumeric ids are converted to numeric ids using the maps in `maps_dir`. Malformed lines and
    lines with unknown ids are written to the `quarantine` table with a rejection reason.
    """
    table_names = ("genre_interactions", "quarantine")
    output_root = resolve_output_folder(
        spark, output_dir, "ingest_genre_json", table_names
    )
    interactions_path, quarantine_path = (
        table_path(output_root, name) for name in table_names
    )
    lines = genre_json.read_genre_files(spark, input_path)
    parsed = materialize(
        genre_json.parse_lines(lines, *load_id_maps(spark, maps_dir))
        .withColumn("raw_line", F.expr("if(reason IS NOT NULL, raw_line, NULL)"))
        .drop("review_text")
    )
    write_table(genre_json.bad_lines(parsed), quarantine_path)
    interactions = write_table(
        genre_json.good_lines(parsed), interactions_path, partition_by=["genre"]
    )
    discard(parsed)
    # Spark reads an empty-string partition value back as null.
    return interactions.fillna({"genre": ""})


def convert_to_parquet(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    file_format: str = "csv",
    schema: str | None = None,
) -> DataFrame:
    """Convert well-formed `csv` or `json` files, such as an id map, into a new Parquet table.

    Column types are inferred unless a DDL `schema` is provided.
    """
    reader = {"csv": files.read_csv, "json": files.read_json}[file_format]
    return write_table(reader(spark, input_path, schema), output_path)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift."""
    return csv_exports.infer_types(read_table(spark, data_dir, "interaction_csv_lines"))


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's valid lines, skipped lines and errors by type."""
    return csv_exports.count_line_errors(
        read_table(spark, data_dir, "interaction_csv_lines")
    )


CSV_LINES_SQL = f"""fields AS (
    SELECT *, [regexp_replace(x, '^"(.*)"$', '\\1') FOR x IN string_split(raw_line, ',')] AS f
    FROM interaction_csv_lines),
typed AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS book_id,
           try_cast(f[3] AS INT) AS is_read, try_cast(f[4] AS INT) AS rating,
           try_cast(f[5] AS INT) AS is_reviewed
    FROM fields),
csv_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(raw_line, ' *') OR raw_line = '{csv_exports.HEADER}' THEN 'skipped'
        WHEN len(f) <> 5 THEN 'wrong_width'
        WHEN NOT list_bool_and([regexp_full_match(x, '([+-]?[0-9]+)?') FOR x IN f])
          OR list_count([user_id, book_id, is_read, rating, is_reviewed])
             < len([x FOR x IN f IF x <> '']) THEN 'bad_value'
        WHEN user_id IS NULL OR book_id IS NULL THEN 'missing_id'
        WHEN rating < 0 OR rating > 5 OR is_read NOT IN (0, 1) OR is_reviewed NOT IN (0, 1)
            THEN 'out_of_range'
        ELSE 'clean' END AS class
    FROM typed),
good_csv_lines AS (
    SELECT * FROM csv_lines WHERE class IN ('missing_id', 'out_of_range', 'clean'))"""

INFER_CSV_SCHEMA_SQL = f"""
WITH {CSV_LINES_SQL},
cells AS (
    SELECT file_name, unnest(string_split('{csv_exports.HEADER}', ',')) AS column_name,
           unnest(f) AS x
    FROM csv_lines WHERE class NOT IN ('skipped', 'wrong_width'))
SELECT file_name, column_name,
       ['int', 'bigint', 'double', 'string'][coalesce(max(CASE
           WHEN x = '' THEN NULL
           WHEN regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INT) IS NOT NULL THEN 1
           WHEN regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL THEN 2
           WHEN regexp_full_match(x, '[+-]?[0-9]+([.][0-9]+)?') THEN 3
           ELSE 4 END), 4)] AS inferred_type,
       count(*) FILTER (x <> '') AS n_values, count(*) FILTER (x = '') AS n_nulls
FROM cells GROUP BY ALL
"""

VALIDATE_CSV_EXPORTS_SQL = f"""
WITH {CSV_LINES_SQL}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (class = 'skipped') AS n_skipped,
       count(*) FILTER (class = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (class = 'bad_value') AS n_bad_value,
       count(*) FILTER (class = 'missing_id') AS n_missing_id,
       count(*) FILTER (class = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (class = 'clean') AS n_clean
FROM csv_lines GROUP BY ALL
"""

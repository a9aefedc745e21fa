"""Input tables and their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "interactions": "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int",
    "interaction_csv_lines": "line_id bigint, file_name string, raw_line string",
    "genre_json_lines": "line_id bigint, genre string, raw_line string",
    "user_id_map": "user_id bigint, external_id string",
    "book_id_map": "book_id bigint, external_id string",
    "interaction_updates": (
        "update_id bigint, user_id bigint, book_id bigint, change_type string, is_read int, "
        "rating int, is_reviewed int, changed_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "user_factors": "user_id bigint, features array<double>, bias double",
    "book_factors": "book_id bigint, features array<double>, bias double",
    "book_genres": "book_id bigint, genre string",
    "book_reviews": "review_id bigint, book_id bigint, review_text string",
    "ranked_lists": (
        "list_id bigint, recommender string, user_id bigint, recommendations array<bigint>"
    ),
    "tuning_trials": (
        "trial_id bigint, run_id bigint, model_type string, latent_factors int, "
        "reg_param double, learning_rate double, learning_schedule string, score double"
    ),
}
SPLITS_SCHEMA = "user_id bigint, row_no bigint, book_id bigint, rating int, cohort string, split string"


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Reads and writes share this layout, so outputs can serve as inputs."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(folder, name))


def query_tables(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run SQL with `tables` registered as temp views, then restore any views they shadowed."""
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in tables:
            catalog.dropTempView(name)
        for name, view in shadowed_views.items():
            view.createTempView(name)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows, such as a parameter grid."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

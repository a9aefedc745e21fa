"""Shared column expressions and helpers for avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def document_key() -> Column:
    """Build a join key from `doc_id`, which may be null or duplicated, and a hash of the text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("hash")
    )


def first_row(doc_id: str, row_key: str, *extra_cols: str) -> Column:
    """Aggregate to the row with the smallest ID (nulls last), breaking ties by `row_key`."""
    sort_keys = (
        F.col(doc_id).isNull(),
        F.col(doc_id).alias("doc_id"),
        F.col(row_key).alias("row_key"),
    )
    return F.min(F.struct(*sort_keys, *extra_cols))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def wrap_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add the temporary columns alongside it."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and add the result columns, replacing any with the same name."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")

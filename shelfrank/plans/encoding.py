"""Encode ids and ratings as contiguous integers for matrix-based tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.encoding import (
    BY_FREQUENCY,
    ENTRIES_SCHEMA,
    Dictionary,
    assign_codes,
)
from shelfrank.operators.splits import held_out_rows, train_rows
from shelfrank.operators.updates import PAIR_KEYS, upserted_ratings
from shelfrank.plans.inputs import RATED_SQL, SPLITS_SQL, load_ratings, load_splits
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import VersionedTable, resolve_output_folder, write_table
from shelfrank.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

INDEX_COLUMNS = {
    "user_id": "user_index",
    "book_id": "book_index",
    "rating": "rating_index",
}
MATRIX_COLUMNS = {"user_id": "user_idx", "book_id": "book_idx", "rating": "rating_code"}


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index users, books and ratings by training frequency, using one mapping for all splits."""
    splits = load_splits(spark, data_dir).drop("cohort")
    entries = materialize(
        assign_codes(train_rows(splits), [*INDEX_COLUMNS], BY_FREQUENCY)
    )
    return Dictionary(entries).encode(splits, INDEX_COLUMNS)


def interaction_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each split as sparse user-by-book matrix entries, using the training matrix's shape.

    Writes `dictionaries`, partitioned by field, for decoding, and `unknown_ratings`, the held-out
    rows excluded because their rating value does not occur in the train split.
    """
    output_root = resolve_output_folder(spark, output_dir, "interaction_matrix")
    splits = load_splits(spark, data_dir)
    entries = assign_codes(train_rows(splits), [*MATRIX_COLUMNS])
    dictionary = Dictionary(
        write_table(entries, table_path(output_root, "dictionaries"), ["field"])
    )
    unknown_ratings = dictionary.encode(
        held_out_rows(splits), {"rating": "code"}
    ).where("code IS NULL")
    report_path = table_path(output_root, "unknown_ratings")
    if n_unknown := write_table(unknown_ratings.drop("code"), report_path).count():
        logger.warning(
            "%d held-out rows have a rating unknown to train: %s",
            n_unknown,
            report_path,
        )
    return (
        dictionary.encode(splits, MATRIX_COLUMNS)
        .dropna()
        .select(
            "split",
            "user_idx",
            "book_idx",
            F.col("rating_code").cast("int"),
            F.lit(dictionary.sizes.get("user_id", 0)).cast("bigint").alias("n_users"),
            F.lit(dictionary.sizes.get("book_id", 0)).cast("bigint").alias("n_books"),
        )
    )


def extend_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index users and books with ratings, then append new ids from the change feed.

    Existing codes never change. If `output_dir` already contains the `dictionaries` table, only
    the append step runs.
    """
    output_root = resolve_output_folder(spark, output_dir, "extend_id_index")
    index_table = VersionedTable(
        spark, table_path(output_root, "dictionaries"), ENTRIES_SCHEMA
    )
    if not index_table.numbers():
        index_table.publish(assign_codes(load_ratings(spark, data_dir), PAIR_KEYS))
    upserts = upserted_ratings(read_table(spark, data_dir, "interaction_updates"))
    index_table.publish(
        Dictionary(index_table.read_all()).new_entries(upserts, PAIR_KEYS)
    )
    return index_table.read_all().selectExpr(
        "replace(field, '_id') AS side",
        "value AS id",
        "code AS idx",
        "version > 1 AS is_new",
    )


def _dictionaries_sql(order_by: str) -> str:
    return ", ".join(f"""{field}_codes AS (
    SELECT {field}, row_number() OVER (ORDER BY {order_by.format(field)}) - 1 AS code
    FROM train GROUP BY {field})""" for field in INDEX_COLUMNS)


FREQUENCY_INDEX_SQL = f"""
WITH {SPLITS_SQL}, {_dictionaries_sql("count(*) DESC, {}::VARCHAR")}
SELECT user_id, row_no, book_id, rating, split,
       u.code AS user_index, b.code AS book_index, r.code AS rating_index
FROM splits
LEFT JOIN user_id_codes u USING (user_id)
LEFT JOIN book_id_codes b USING (book_id)
LEFT JOIN rating_codes r USING (rating)
"""

INTERACTION_MATRIX_SQL = f"""
WITH {SPLITS_SQL}, {_dictionaries_sql("{}")}
SELECT split, u.code AS user_idx, b.code AS book_idx, r.code::INT AS rating_code,
       (SELECT count(*) FROM user_id_codes) AS n_users,
       (SELECT count(*) FROM book_id_codes) AS n_books
FROM splits
JOIN user_id_codes u USING (user_id)
JOIN book_id_codes b USING (book_id)
JOIN rating_codes r USING (rating)
"""

EXTEND_ID_INDEX_SQL = f"""
WITH {RATED_SQL},
pairs AS (
    SELECT user_id, book_id, false AS is_new FROM rated
    UNION ALL
    SELECT user_id, book_id, true FROM interaction_updates
    WHERE change_type = 'upsert' AND user_id IS NOT NULL AND book_id IS NOT NULL AND rating > 0),
ids AS (
    SELECT 'user' AS side, user_id AS id, bool_and(is_new) AS is_new FROM pairs GROUP BY user_id
    UNION ALL
    SELECT 'book', book_id, bool_and(is_new) FROM pairs GROUP BY book_id)
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1 AS idx, is_new
FROM ids
"""

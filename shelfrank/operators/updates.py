"""Apply the interaction change feed. The filters and `get_latest_changes` also support streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.ratings import HAS_BOTH_IDS

PAIR_KEYS = ("user_id", "book_id")
VALUE_COLUMNS = ("is_read", "rating", "is_reviewed")

_INVALID_REASON_SQL = f"""CASE WHEN NOT ({HAS_BOTH_IDS}) THEN 'missing_id'
                  WHEN changed_at IS NULL THEN 'missing_time'
                  WHEN change_type IN ('upsert', 'delete') THEN NULL
                  ELSE 'unknown_change_type' END"""


def valid_updates(updates: DataFrame) -> DataFrame:
    """Return the upserts and deletes that have both ids and a timestamp."""
    return updates.where(f"{_INVALID_REASON_SQL} IS NULL")


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated invalid updates with their rejection `reason`."""
    return (
        updates.selectExpr("*", f"{_INVALID_REASON_SQL} AS reason")
        .where("reason IS NOT NULL")
        .distinct()
    )


def upserted_ratings(updates: DataFrame) -> DataFrame:
    """Return the upserts with both ids and a positive rating, with or without a timestamp."""
    return updates.where(f"change_type = 'upsert' AND {HAS_BOTH_IDS} AND rating > 0")


def timestamped_ratings(updates: DataFrame) -> DataFrame:
    return upserted_ratings(updates).where("changed_at IS NOT NULL")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each user-book pair by event time.

    Ties go to the highest `update_id`. The result contains the key columns, `update_id`, the new
    values and `is_deleted`.
    """
    change_fields = f"changed_at, update_id, {', '.join(VALUE_COLUMNS)}, change_type = 'delete' AS is_deleted"
    return (
        valid_updates(updates)
        .groupBy(*PAIR_KEYS)
        .agg(F.expr(f"max(struct({change_fields})) AS latest"))
        .select(*PAIR_KEYS, "latest.*")
        .drop("changed_at")
    )


def apply_changes(interactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing all existing rows of each changed user-book pair.

    `update_id` is null for unchanged rows.
    """
    unchanged = join_aggregate(
        interactions, changes.select(*PAIR_KEYS), PAIR_KEYS, "left_anti"
    )
    upserts = changes.where("NOT is_deleted").drop("is_deleted")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def count_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts, `old_rows` and `new_rows`, differ."""
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    return (
        combined.groupBy(*old_df.columns)
        .agg(
            F.expr("count_if(NOT is_new) AS old_rows"),
            F.expr("count_if(is_new) AS new_rows"),
        )
        .where("old_rows != new_rows")
    )

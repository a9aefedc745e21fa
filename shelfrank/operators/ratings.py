"""Prepare ratings for model training from raw interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_aggregate
from shelfrank.session import shuffle_partitions

MIN_RATINGS = 11
HAS_BOTH_IDS = "user_id IS NOT NULL AND book_id IS NOT NULL"
SIDES = ("user", "book")
OTHER_SIDE = {"user": "book", "book": "user"}
_COPIES_PER_CHUNK = 4096


def select_ratings(interactions: DataFrame, min_rating: int = 1) -> DataFrame:
    """Select user, book and rating from rows that have all three. Rating 0 means not rated."""
    return interactions.where(f"{HAS_BOTH_IDS} AND rating >= {min_rating:d}").select(
        "user_id", "book_id", "rating"
    )


def distinct_pairs(df: DataFrame) -> DataFrame:
    return df.select("user_id", "book_id").distinct()


def collapse_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by user, book, rating and `extra_keys`, keeping the row count in `copies`.

    Exact duplicates compress to almost nothing, so Spark does not detect the join skew they cause.
    Collapsing them removes that skew. Safe to apply to rows that are already collapsed.
    """
    return df.groupBy(*extra_keys, "user_id", "book_id", "rating").agg(
        F.expr(f"sum({row_weight_sql(df)}) AS copies")
    )


def row_weight_sql(df: DataFrame) -> str:
    """Return a SQL expression for the number of original rows that each row represents."""
    return "copies" if "copies" in df.columns else "1L"


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times with a 0-based `copy`, spreading large counts across tasks."""
    chunk_end = f"least(_first + {_COPIES_PER_CHUNK}, copies) - 1"
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK})) AS _first"
        )
        .repartition(
            shuffle_partitions(df.sparkSession), "user_id", "book_id", "_first"
        )
        .selectExpr(*df.columns, f"explode(sequence(_first, {chunk_end})) AS copy")
    )


def count_ratings(ratings: DataFrame, side: str) -> DataFrame:
    """Count the rows per user or per book as `n_ratings`."""
    return ratings.groupBy(f"{side}_id").agg(F.count("*").alias("n_ratings"))


def unpivot_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot user and book ids into `side` and `id`, so both can be aggregated in one pass."""
    return df.selectExpr(
        "stack(2, 'user', user_id, 'book', book_id) AS (side, id)", *columns
    )


def active_users(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the users with enough ratings for training and evaluation, with their `n_ratings`."""
    return count_ratings(ratings, "user").where(F.col("n_ratings") >= min_ratings)


def filter_active_users(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    return join_aggregate(
        ratings, active_users(ratings, min_ratings), "user_id", "left_semi"
    )


def filter_known_ids(df: DataFrame, train: DataFrame) -> DataFrame:
    """Drop cold-start rows, whose user or book does not occur in `train`."""
    filtered = df
    for join_key in ("user_id", "book_id"):
        filtered = join_aggregate(
            filtered, train.select(join_key).distinct(), join_key, "left_semi"
        )
    return filtered.select(*df.columns)

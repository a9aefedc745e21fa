"""Split ratings into train, validation and test sets by user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.draws import COHORT_FRACTIONS, SEED, cohort, is_sampled
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.ratings import MIN_RATINGS, count_ratings

HELD_OUT_SPLITS = ("validation", "test")


def split_ratings(
    ratings: DataFrame,
    *,
    fraction: float = 1.0,
    seed: int = SEED,
    cohort_fractions: tuple[float, float, float] = COHORT_FRACTIONS,
    min_ratings: int = MIN_RATINGS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign `row_no`, `cohort` and `split` to the ratings of sampled, active users.

    All rows of train-cohort users go to the train split. A model cannot score unseen users, so
    validation and test users also contribute alternate rows, ordered by book and rating, to the
    train split; their remaining rows are held out. `group_cols` lists extra partition columns,
    such as genre, whose groups are counted and numbered separately.
    """
    sampled = ratings.select(*group_cols, "user_id", "book_id", "rating").where(
        is_sampled(fraction, seed)
    )
    numbered = with_row_number(
        sampled,
        [*group_cols, "user_id"],
        ["book_id", "rating"],
        "row_no",
        group_size="n_ratings",
    )
    return (
        numbered.where(f"n_ratings >= {min_ratings:d}")
        .select(
            *group_cols,
            "user_id",
            "row_no",
            "book_id",
            "rating",
            cohort(seed, cohort_fractions).alias("cohort"),
        )
        .selectExpr("*", "if(row_no % 2 = 0, cohort, 'train') AS split")
    )


def train_rows(splits: DataFrame) -> DataFrame:
    return splits.where("split = 'train'")


def validation_rows(splits: DataFrame) -> DataFrame:
    return splits.where("split = 'validation'")


def held_out_rows(splits: DataFrame) -> DataFrame:
    return splits.where("split != 'train'")


def mark_cold_rows(splits: DataFrame) -> DataFrame:
    """Add `is_cold`, which flags books that have no training rows and so cannot be scored."""
    train_book_counts = count_ratings(train_rows(splits), "book")
    return join_aggregate(splits, train_book_counts, "book_id", "left").selectExpr(
        *splits.columns, "n_ratings IS NULL AS is_cold"
    )

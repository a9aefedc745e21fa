"""Rank each user's existing rows by rating or score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.numbering import with_running_totals
from shelfrank.operators.ratings import row_weight_sql, expand_duplicates
from shelfrank.sources.scratch import materialize

LIST_LENGTH = 500


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int,
    output_col: str = "list_position",
) -> DataFrame:
    """Return the first `k` rows of each group under a SQL ordering, numbered from 1.

    Spark limits each group to `k` rows before the shuffle, so large groups do not cause skew.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number_sql} AS {output_col}").where(
        f"{output_col} <= {k:d}"
    )


def top_k_with_ties(df: DataFrame, order_col: str, k: int = LIST_LENGTH) -> DataFrame:
    """Return the rows whose per-user `rank`, by `order_col` descending, is at most `k`.

    Tied rows share a rank and are all kept, so the result size is unbounded. Ranks are therefore
    computed from the counts of each user's top `k` distinct values and joined back. The input may
    contain collapsed duplicates with a `copies` count.
    """
    value_counts = df.groupBy("user_id", order_col).agg(
        F.expr(f"sum({row_weight_sql(df)}) AS _tied")
    )
    rank_sql = (
        f"sum(_tied) OVER (PARTITION BY user_id ORDER BY {order_col} DESC) - _tied + 1"
    )
    ranks = (
        top_k_per_group(value_counts, ["user_id"], f"{order_col} DESC", k)
        .selectExpr("user_id", order_col, f"{rank_sql} AS rank")
        .where(f"rank <= {k:d}")
    )
    return join_aggregate(df, ranks, ["user_id", order_col]).select(*df.columns, "rank")


def top_k_with_positions(
    df: DataFrame, order_col: str, k: int = LIST_LENGTH, keep_ties: bool = True
) -> DataFrame:
    """Return the `top_k_with_ties` rows with a `list_position`, ordering ties by `book_id`."""
    ranked = materialize(
        top_k_with_ties(collapse_duplicate_entries(df, order_col), order_col, k)
    )
    with_last_position = with_running_totals(
        ranked, ["user_id"], ["rank", "book_id"], {"last_position": "copies"}
    )
    entries = expand_duplicates(with_last_position).selectExpr(
        "user_id", "book_id", order_col, "rank", "last_position - copy AS list_position"
    )
    return entries if keep_ties else entries.where(f"list_position <= {k:d}")


def collect_top_k_lists(
    df: DataFrame, order_col: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Collect `top_k_with_ties` per user into `book_ids`, `n_listed` and the `lowest` value.

    Duplicates are shuffled as counts and expanded last, but the final array must fit in a single
    value regardless of how many rows tie. `top_k_with_positions` returns the same lists without
    that limit.
    """
    ranked = top_k_with_ties(collapse_duplicate_entries(df, order_col), order_col, k)
    sorted_entries_sql = "sort_array(collect_list(struct(rank, book_id, copies)))"
    book_ids_sql = f"flatten(transform({sorted_entries_sql}, run -> array_repeat(run.book_id, int(run.copies))))"
    return ranked.groupBy("user_id").agg(
        F.expr(book_ids_sql).alias("book_ids"),
        F.sum("copies").alias("n_listed"),
        F.min(order_col).alias("lowest"),
    )


def collapse_duplicate_entries(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate by user, book and `order_col`. `copies` is the entry's run length in a list."""
    return df.groupBy("user_id", "book_id", order_col).agg(
        F.expr(f"sum({row_weight_sql(df)}) AS copies")
    )

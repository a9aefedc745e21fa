"""Evaluate recommendation lists produced by external recommenders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.metrics import average_precision, ndcg_at, precision_at
from shelfrank.operators.evaluation import compute_list_metrics, number_hits
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.ratings import count_ratings, distinct_pairs
from shelfrank.sources.scratch import materialize


def score_lists(
    lists: DataFrame,
    ratings: DataFrame,
    cutoffs: Sequence[int] = (10, 100, 500),
    k: int = 100,
) -> DataFrame:
    """Compute average precision, precision at each cutoff and NDCG at `k` for every list.

    A book is relevant if the list's user has rated it. Each occurrence of a duplicate relevant book
    counts as a hit, and null entries keep their position.
    """
    users = lists.select("user_id").distinct()
    relevant_pairs = materialize(
        distinct_pairs(join_aggregate(ratings, users, "user_id", "left_semi"))
    )
    relevant_counts = relevant_pairs.groupBy("user_id").agg(
        F.count("*").alias("n_relevant")
    )
    list_metadata = join_aggregate(
        lists.drop("recommendations"), relevant_counts, "user_id", "left"
    )
    hits = (
        lists.selectExpr(
            "list_id", "user_id", "posexplode(recommendations) AS (position, book_id)"
        )
        .join(relevant_pairs, ["user_id", "book_id"], "left_semi")
        .selectExpr("list_id", "position + 1 AS list_position")
    )
    metrics = {
        "n_hits": F.count("list_position"),
        "average_precision": average_precision(),
        **{f"precision_at_{cutoff}": precision_at(cutoff) for cutoff in cutoffs},
        f"ndcg_at_{k}": ndcg_at(k),
    }
    return compute_list_metrics(
        list_metadata.fillna({"n_relevant": 0}),
        number_hits(hits, "list_id"),
        ["list_id"],
        metrics,
    )


def build_leaderboard(lists: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """Compute each recommender's metrics, averaging per user first to weight all users equally."""
    scored = score_lists(lists.where("user_id IS NOT NULL"), ratings, [k], k)
    metric_cols = ("mean_ap", f"precision_at_{k}", f"ndcg_at_{k}")
    mean_exprs = [F.avg(name).alias(name) for name in metric_cols]
    return (
        scored.withColumnRenamed("average_precision", "mean_ap")
        .groupBy("recommender", "user_id")
        .agg(F.count("*").alias("n_lists"), *mean_exprs)
        .groupBy("recommender")
        .agg(
            F.sum("n_lists").alias("n_lists"),
            F.count("*").alias("n_users"),
            *mean_exprs,
        )
    )


def compute_exposure(lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each recommender's coverage, mean popularity and Gini coefficient over rated books.

    The Gini coefficient requires books sorted by slot count. Books with equal counts are
    interchangeable, so only the distinct counts are sorted (fewer than sqrt(2 * slots) values).
    """
    popularity = materialize(count_ratings(ratings, "book"))
    catalog_size = popularity.count()
    slot_histogram = (
        lists.selectExpr("recommender", "explode(recommendations) AS book_id")
        .groupBy("recommender", "book_id")
        .agg(F.count("*").alias("slots"))
        .join(popularity, "book_id")
        .groupBy("recommender", "slots")
        .agg(F.count("*").alias("books"), F.sum("n_ratings").alias("n_ratings"))
        .selectExpr(
            "*",
            "sum(books) OVER (PARTITION BY recommender ORDER BY slots DESC) - books AS above",
        )
    )
    totals = slot_histogram.groupBy("recommender").agg(
        F.expr("sum(slots * books) AS n_slots"),
        F.expr("sum(books) AS n_books"),
        F.expr("sum(double(slots) * n_ratings) AS popularity"),
        F.expr(
            f"sum(double(slots) * books * ({catalog_size} - 2 * above - books)) AS imbalance"
        ),
    )
    return (
        lists.select("recommender")
        .distinct()
        .join(totals, "recommender", "left")
        .fillna({"n_slots": 0, "n_books": 0})
        .selectExpr(
            "recommender",
            "n_slots",
            "n_books",
            f"try_divide(n_books, {catalog_size}) AS coverage",
            "try_divide(popularity, n_slots) AS mean_popularity",
            f"try_divide(imbalance, {catalog_size}D * n_slots) AS gini",
        )
    )

"""Evaluate cold-start recommendations against the readers of books held out from training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED, md5_hash32
from shelfrank.functions.metrics import average_precision, ndcg_at, precision_at
from shelfrank.operators.catalog import recommend_as_lists
from shelfrank.operators.evaluation import compute_list_metrics, number_hits
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.model import FactorModel
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources.scratch import materialize

CUTOFF = 100
RANKING_METRICS = ("average_precision", f"precision_at_{CUTOFF}", f"ndcg_at_{CUTOFF}")


def sample_hidden_books(
    genres: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample about `fraction` of the `book_id, genre` rows, numbered in random order as `place`."""
    hashed = genres.withColumn("draw", md5_hash32(f"concat('cold:{seed:d}:', book_id)"))
    sampled = materialize(hashed.where(F.col("draw") / float(2**32) < fraction))
    return materialize(
        with_row_number(sampled, [], ["draw", "book_id"], "place").drop("draw")
    )


def recommend_by_model(
    model: FactorModel, hidden_books: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` hidden books per model user as `book_ids`, breaking ties by `place`."""
    reindexed_books = model.books.join(hidden_books, "book_id").withColumn(
        "book_id", F.col("place")
    )
    reindexed_model = FactorModel(model.users, reindexed_books, model.rank)
    recommendations = recommend_as_lists(
        reindexed_model,
        k,
        labels=hidden_books.selectExpr("place AS book_id", "book_id AS label"),
    )
    return recommendations.selectExpr("user_id", "labels AS book_ids")


def recommend_by_genre(
    ratings: DataFrame, genres: DataFrame, hidden_books: DataFrame, k: int
) -> DataFrame:
    """Return `k` hidden books per user as `book_ids`, ranked by genre preference, then `place`.

    Preference is the user's rating count in the genre. Only the first `k` books of a genre can be
    recommended, and only enough of a user's top genres to fill the list are needed. Lists are
    therefore assembled from a few precomputed arrays, without scoring any user-book pairs. Users
    with the same top genres in the same order share a `taste` key, whose list is built once.
    """
    top_books = materialize(
        top_k_per_group(hidden_books, ["genre"], "place", k)
        .groupBy("genre")
        .agg(
            F.expr("collect_list(struct(place, book_id)) AS books"),
            F.count("*").alias("n_books"),
        )
    )
    genre_counts = ratings.join(genres, "book_id").groupBy("user_id", "genre").count()
    preceding_window = "PARTITION BY user_id ORDER BY count DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    user_profiles = materialize(
        genre_counts.join(top_books.drop("books"), "genre")
        .selectExpr("*", f"nvl(sum(n_books) OVER ({preceding_window}), 0) AS n_before")
        .where(f"n_before < {k:d}")
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(n_before, genre))) AS taste"))
    )
    profile_genres = (
        user_profiles.select("taste").distinct().selectExpr("taste", "inline(taste)")
    )
    profile_lists = (
        join_aggregate(profile_genres, top_books.drop("n_books"), "genre")
        .groupBy("taste", "n_before")
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(books))), 1, {k:d}).book_id AS ids"
            )
        )
        .groupBy("taste")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(n_before, ids))).ids) AS ids"
            )
        )
    )
    fallback_ids = [
        row.book_id for row in hidden_books.orderBy("place").limit(k).collect()
    ]
    fallback = F.lit(fallback_ids).cast("array<bigint>")
    padded_lists = profile_lists.select(
        "taste", F.slice(F.array_union("ids", fallback), 1, k).alias("ids")
    )
    users = ratings.select("user_id").distinct().join(user_profiles, "user_id", "left")
    recommendations = join_aggregate(users, padded_lists, "taste", "left")
    return recommendations.select(
        "user_id", F.coalesce("ids", fallback).alias("book_ids")
    )


def evaluate_recommendations(
    recommendations: DataFrame, relevant_pairs: DataFrame
) -> DataFrame:
    """Add `n_relevant` and `RANKING_METRICS` to each user's `book_ids`, given distinct relevant pairs."""
    # Force a sort-merge join: similar lists compress so well that they look small enough to broadcast.
    recommendations = materialize(recommendations).hint("merge")
    hits = (
        relevant_pairs.join(recommendations, "user_id")
        .selectExpr("user_id", "array_position(book_ids, book_id) AS list_position")
        .where("list_position > 0")
    )
    relevant_counts = relevant_pairs.groupBy("user_id").agg(
        F.count("*").alias("n_relevant")
    )
    metrics = dict(
        zip(
            RANKING_METRICS,
            (average_precision(), precision_at(CUTOFF), ndcg_at(CUTOFF)),
        )
    )
    user_metrics = compute_list_metrics(
        relevant_counts, number_hits(hits, "user_id"), ["user_id"], metrics
    )
    return user_metrics.join(recommendations, "user_id").select(
        "user_id", "n_relevant", "book_ids", *RANKING_METRICS
    )

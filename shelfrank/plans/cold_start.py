"""Recommend cold-start books (no training ratings) based on their genre and reviews."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import hidden_books
from shelfrank.operators.catalog import recommend
from shelfrank.operators.content import estimate_book_factors, fit_tastes
from shelfrank.operators.evaluation import mean_over_users
from shelfrank.operators.model import FactorModel
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.ratings import distinct_pairs
from shelfrank.operators.splits import train_rows
from shelfrank.plans.inputs import load_genre_rows, load_splits
from shelfrank.session import run_steps_concurrently
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import append_report
from shelfrank.sources.tables import read_table


def cold_start_recommend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend the top `k` unshelved cold-start books to each user in the train split.

    The shelf model is fitted on the train split, and factors for cold-start books in the genre
    files are estimated from genre and review text. The result is empty if there are no such books.
    """
    return _recommend_from_content(spark, data_dir, load_genre_rows, k)


def recommend_new_releases(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Like `cold_start_recommend`, but read candidates from `book_genres` and `book_reviews`."""
    return _recommend_from_content(spark, data_dir, _load_candidate_books, k)


def cold_start_evaluation(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    hidden_share: float = 0.2,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Evaluate the cold-start model against a genre baseline on books held out from training.

    Each user with training rows and a rating for a held-out book gets two top-`k` lists of held-out
    books: `book_ids` from the cold-start model, and `genre_book_ids` ranked by how many books the
    user has rated in each genre. Both are evaluated against the held-out books the user rated.
    Metrics are averaged over users and appended to the reports in `results_dir`.
    """
    genres = read_table(spark, data_dir, "book_genres")
    splits, held_out_books = run_steps_concurrently(
        spark,
        lambda: load_splits(spark, data_dir),
        lambda: hidden_books.sample_hidden_books(genres, hidden_share),
    )
    train = train_rows(splits).join(held_out_books, "book_id", "left_anti")
    base_model = fit_tastes(train)
    held_out_pairs = distinct_pairs(splits.join(held_out_books, "book_id", "left_semi"))
    relevant = materialize(
        held_out_pairs.join(base_model.users, "user_id", "left_semi")
    )

    def evaluate_model() -> DataFrame:
        book_factors = estimate_book_factors(
            base_model, _load_candidate_books(spark, data_dir)
        )
        model = FactorModel(
            base_model.only("user", relevant).users, book_factors, base_model.rank
        )
        return hidden_books.evaluate_recommendations(
            hidden_books.recommend_by_model(model, held_out_books, k), relevant
        )

    def evaluate_baseline() -> DataFrame:
        recommendations = hidden_books.recommend_by_genre(
            train, genres, held_out_books, k
        )
        column_mapping = {
            name: f"genre_{name}"
            for name in ("book_ids", *hidden_books.RANKING_METRICS)
        }
        return hidden_books.evaluate_recommendations(
            recommendations, relevant
        ).withColumnsRenamed(column_mapping)

    model_metrics, baseline_metrics = run_steps_concurrently(
        spark, evaluate_model, evaluate_baseline
    )
    user_metrics = materialize(
        model_metrics.join(baseline_metrics.drop("n_relevant"), "user_id")
    )
    metric_cols = [
        prefix + name
        for prefix in ("", "genre_")
        for name in hidden_books.RANKING_METRICS
    ]
    append_report(
        mean_over_users(user_metrics, [], metric_cols),
        results_dir,
        "cold_start_evaluation",
    )
    return user_metrics


def _load_candidate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "book_reviews").drop("review_id")
    return read_table(spark, data_dir, "book_genres").join(reviews, "book_id", "left")


def _recommend_from_content(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[SparkSession, str], DataFrame],
    k: int,
) -> DataFrame:
    base_model, book_content = run_steps_concurrently(
        spark,
        lambda: fit_tastes(train_rows(load_splits(spark, data_dir, read_once=True))),
        lambda: materialize(describe(spark, data_dir)),
    )
    cold_book_factors = materialize(estimate_book_factors(base_model, book_content))
    interactions = read_table(spark, data_dir, "interactions")
    shelved_pairs = distinct_pairs(
        interactions.unionByName(book_content, allowMissingColumns=True)
    )
    return recommend(
        FactorModel(base_model.users, cold_book_factors, base_model.rank),
        k,
        exclude=shelved_pairs,
    )

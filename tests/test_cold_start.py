import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from shelfrank.operators.content import estimate_book_factors
from shelfrank.operators.model import FactorModel
from shelfrank.plans import cold_start
from shelfrank.plans.cold_start import cold_start_evaluation, cold_start_recommend
from shelfrank.plans.inputs import load_genre_rows
from shelfrank.sources.tables import read_table, create_literal_table, table_path
from tests import brute_force as plain
from tests.support import data_folder, collect_sorted_rows, write_model, write_rows

DESCRIPTIONS_SCHEMA = "book_id bigint, genre string, review_text string"


def test_estimates_held_out_factors_from_genre_and_review_text(spark, tmp_path):
    # Synthetic reviews: the genre determines the first feature, the review's last word the second.
    books = np.array(
        [[(-1) ** book, (-1) ** (book // 2)] for book in range(240)], dtype=float
    )
    rows = [
        (
            book,
            "verse" if first > 0 else "crime",
            "so " * 300 + ("Warm!" if second > 0 else "grîm"),
        )
        for book, (first, second) in enumerate(books)
    ]
    write_model(tmp_path, np.ones((1, 2)), books[:200])
    model = FactorModel.load(spark, str(tmp_path))

    actual = collect_sorted_rows(
        estimate_book_factors(
            model, create_literal_table(spark, rows * 3, DESCRIPTIONS_SCHEMA)
        )
    )

    assert [book for book, *_ in actual] == list(range(200, 240))
    estimates = np.array([features for _, features, _ in actual])
    np.testing.assert_allclose(estimates[:, 0], books[200:, 0], atol=1e-9)
    assert (estimates[:, 1] * books[200:, 1] > 0.1).all()


def test_unseen_genre_and_words_fall_back_to_mean_factors(spark, tmp_path):
    write_model(tmp_path, np.ones((1, 2)), np.array([[1.0, 0.0], [3.0, 2.0]]))
    rows = [(0, "verse", None), (7, "new genre", "unheard of"), (7, "new genre", None)]
    model = FactorModel.load(spark, str(tmp_path))
    actual = estimate_book_factors(
        model, create_literal_table(spark, rows, DESCRIPTIONS_SCHEMA)
    )
    assert collect_sorted_rows(actual) == [(7, [2.0, 1.0], 0.0)]


def test_estimates_beat_mean_baseline_on_held_out_sample_books(spark):
    data_dir = data_folder("sf0.01")
    full_model = FactorModel.load(spark, data_dir)
    partial_model = FactorModel(
        full_model.users, full_model.books.where("book_id % 5 != 0")
    )

    descriptions = load_genre_rows(spark, data_dir)
    estimated_rows = collect_sorted_rows(
        estimate_book_factors(partial_model, descriptions)
    )

    true_factors, _ = plain.load_factors(data_dir, "book")
    estimates = {
        book: features for book, features, _ in estimated_rows if book in true_factors
    }
    targets = np.array([true_factors[book] for book in estimates])
    mse = np.square(targets - list(estimates.values())).mean()
    genre_by_book = dict(descriptions.select("book_id", "genre").distinct().collect())
    genres = np.array([genre_by_book[book] for book in estimates])
    # The MSE of the held-out books' own genre means is a lower bound for any genre-only estimate.
    genre_mse = np.mean(
        [targets[genres == genre].var(axis=0).mean() for genre in genres]
    )
    assert len(targets) > 100
    assert mse < 1.05 * genre_mse < targets.var(axis=0).mean()


def test_recommends_unshelved_cold_books_to_every_train_user(spark):
    data_dir = data_folder("sf0.01")
    actual = collect_sorted_rows(cold_start_recommend(spark, data_dir, k=5))

    train = plain.group_books_by_user(plain.split(data_dir, "train"))
    genre_pairs = collect_sorted_rows(
        load_genre_rows(spark, data_dir).select("user_id", "book_id")
    )
    cold_books = {book for _, book in genre_pairs} - set().union(*train.values())
    assert [row[:2] for row in actual] == [
        (user, n) for user in sorted(train) for n in range(1, 6)
    ]
    assert {book for _, _, book, _ in actual} <= cold_books
    shelved_pairs = {*genre_pairs, *(row[:2] for row in plain.rated(data_dir))}
    assert not shelved_pairs & {(user, book) for user, _, book, _ in actual}


def test_review_text_improves_estimates_on_sample_data(spark):
    data_dir = data_folder("sf0.01")
    full_model, (targets, _) = FactorModel.load(spark, data_dir), plain.load_factors(
        data_dir, "book"
    )
    partial_model = FactorModel(
        full_model.users, full_model.books.where("book_id % 5 != 0")
    )
    reviews = read_table(spark, data_dir, "book_reviews")
    descriptions = read_table(spark, data_dir, "book_genres").join(reviews, "book_id")

    def compute_mse(text_expr: str) -> float:
        df = descriptions.selectExpr("book_id", "genre", f"{text_expr} AS review_text")
        estimates = estimate_book_factors(partial_model, df).collect()
        return np.mean(
            [
                np.square(targets[book] - x)
                for book, x, _ in estimates
                if book in targets
            ]
        )

    assert compute_mse("review_text") < 0.95 * compute_mse("''")


def test_new_release_recommendations_match_user_preferences(spark, tmp_path):
    # Synthetic reviews: even users read the "warm" books (even ids), odd users the "grim" ones.
    ratings = [
        (u, b, 1, 4, 0) for u in range(40) for b in range(u % 2, 60, 2) if (u + b) % 7
    ]
    write_rows(tmp_path, "interactions", [*ratings, (0, 62, 0, 0, 0)])
    write_rows(tmp_path, "book_genres", [(book, "verse") for book in range(64)])
    write_rows(
        tmp_path, "book_reviews", [(b, b, ("warm", "grim")[b % 2]) for b in range(64)]
    )

    actual = collect_sorted_rows(
        cold_start.recommend_new_releases(spark, str(tmp_path), k=2)
    )

    expected = [
        (user, n + 1, 60 + user % 2 + 2 * n) for user in range(1, 40) for n in (0, 1)
    ]
    assert [row[:3] for row in actual] == [(0, 1, 60), (0, 2, 61), *expected]
    assert all(
        (score > 0.05) == (user % 2 == book % 2) for user, _, book, score in actual
    )


def reference_metrics(
    books: list[int], relevant: set[int]
) -> tuple[float, float, float]:
    hits = [
        position for position, book in enumerate(books, start=1) if book in relevant
    ]
    dcg = sum(1 / math.log2(position + 1) for position in hits if position <= 100)
    ideal_dcg = sum(
        1 / math.log2(position + 2) for position in range(min(100, len(relevant)))
    )
    precisions = [n_hits / position for n_hits, position in enumerate(hits, start=1)]
    return (
        sum(precisions) / len(relevant),
        sum(x <= 100 for x in hits) / 100,
        dcg / ideal_dcg,
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_ranks_and_evaluates_held_out_books(
    spark, odd_dir, tmp_path, monkeypatch, data
):
    data_dir, k = (data_folder("sf0.01"), 500) if data == "sample" else (odd_dir, 60)
    fit_inputs = []
    original_fit = cold_start.fit_tastes
    monkeypatch.setattr(
        cold_start, "fit_tastes", lambda df: fit_inputs.append(df) or original_fit(df)
    )

    actual = sorted(
        cold_start_evaluation(spark, data_dir, str(tmp_path), k=k).collect()
    )

    genres = dict(collect_sorted_rows(read_table(spark, data_dir, "book_genres")))
    hashes = {
        b: int(hashlib.md5(f"cold:2:{b}".encode()).hexdigest()[:8], 16) for b in genres
    }
    held_out = {book for book in genres if hashes[book] < 0.2 * 2**32}
    ratings = [
        row
        for name in ("train", "validation", "test")
        for row in plain.split(data_dir, name)
    ]
    train = [row for row in plain.split(data_dir, "train") if row[1] not in held_out]
    assert collect_sorted_rows(
        fit_inputs[0].select("user_id", "book_id", "rating")
    ) == sorted(train)
    affinity = Counter(
        (user, genres[b]) for user, b, _ in train if genres.get(b) is not None
    )
    relevant = plain.group_books_by_user([row for row in ratings if row[1] in held_out])
    assert [row.user_id for row in actual] == sorted(
        relevant.keys() & plain.group_books_by_user(train).keys()
    )
    for row in actual:
        user_relevant = relevant[row.user_id]
        genre_baseline = sorted(
            held_out, key=lambda b: (-affinity[row.user_id, genres[b]], hashes[b], b)
        )[:k]
        assert (
            row.n_relevant == len(user_relevant)
            and row.genre_book_ids == genre_baseline
        )
        assert (
            len(row.book_ids)
            == len(held_out.intersection(row.book_ids))
            == min(k, len(held_out))
        )
        assert row[3:6] == pytest.approx(reference_metrics(row.book_ids, user_relevant))
        assert row[7:] == pytest.approx(
            reference_metrics(genre_baseline, user_relevant)
        )
    mean_metrics = spark.read.parquet(
        table_path(str(tmp_path), "cold_start_evaluation")
    ).first()
    assert mean_metrics.genre_ndcg_at_100 == pytest.approx(
        np.mean([row[-1] for row in actual])
    )

    n_readers = Counter(book for row in actual for book in relevant[row.user_id])
    model_score, genre_baseline = (
        sum(
            1 / n_readers[b]
            for row in actual
            for b in relevant[row.user_id] & {*row[name][:100]}
        )
        for name in ("book_ids", "genre_book_ids")
    )
    assert data == "odd" or model_score > 1.1 * genre_baseline

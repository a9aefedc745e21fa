"""Single-machine reference implementations of the models and metrics, to verify the Spark jobs."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from shelfrank.plans.inputs import RATED_SQL, SPLITS_SQL
from shelfrank.sources.tables import table_path
from tests.support import run_sql

Vectors = dict[int, np.ndarray]
Ratings = list[tuple[int, int, float]]


def rated(folder: str) -> Ratings:
    return _query_tuples(f"WITH {RATED_SQL} FROM rated", folder)


def split(folder: str, name: str, condition: str = "true") -> Ratings:
    query = f"SELECT user_id, book_id, rating FROM splits WHERE split = '{name}' AND {condition}"
    return _query_tuples(f"WITH {SPLITS_SQL} {query}", folder)


def load_factors(folder, side: str) -> tuple[Vectors, dict[int, float]]:
    """Load the user or book factors and biases from a saved model."""
    rows = pq.read_table(table_path(str(folder), f"{side}_factors")).to_pylist()
    features = {row[f"{side}_id"]: np.array(row["features"]) for row in rows}
    assert len(features) == len(rows)
    return features, {row[f"{side}_id"]: row["bias"] for row in rows}


def score_all_pairs(folder) -> dict[int, dict[int, float]]:
    (user_factors, user_bias), (book_factors, book_bias) = load_factors(
        folder, "user"
    ), load_factors(folder, "book")
    return {
        user: {
            book: p @ q + book_bias[book] + user_bias[user]
            for book, q in book_factors.items()
        }
        for user, p in user_factors.items()
    }


def rank_by_score(scores: dict[int, float]) -> list[int]:
    return sorted(scores, key=lambda book: (-scores[book], book))


def transposed(ratings: Ratings) -> Ratings:
    return [(book, user, rating) for user, book, rating in ratings]


def als_half_step(
    ratings: Ratings, fixed_factors: Vectors, reg: float = 0.1
) -> Vectors:
    grouped = defaultdict(list)
    for key, fixed_id, rating in ratings:
        grouped[key].append((fixed_factors[fixed_id], rating))
    solved_factors = {}
    for key, entries in grouped.items():
        x, y = map(np.array, zip(*entries, strict=True))
        solved_factors[key] = np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return solved_factors


def run_als(
    ratings: Ratings, book_factors: Vectors, iterations: int
) -> tuple[Vectors, Vectors]:
    for _ in range(iterations):
        user_factors = als_half_step(ratings, book_factors)
        book_factors = als_half_step(transposed(ratings), user_factors)
    return user_factors, book_factors


def errors(
    ratings: Ratings, user_factors: Vectors, book_factors: Vectors
) -> np.ndarray:
    return np.array(
        [
            r - user_factors[u] @ book_factors[b]
            for u, b, r in ratings
            if u in user_factors and b in book_factors
        ]
    )


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def evaluate_mean_baseline(
    train: Ratings, held_out: Ratings
) -> tuple[int, float | None]:
    """Return the row count and global-mean RMSE for held-out ratings of books seen in training."""
    train_books = {book for _, book, _ in train}
    labels = np.array([rating for _, book, rating in held_out if book in train_books])
    if not len(labels):
        return 0, None
    return len(labels), root_mean_square(
        labels - np.mean([rating for *_, rating in train])
    )


def auc(scores: dict[int, float], positives: set[int]) -> float | None:
    pos_scores = np.array([scores[book] for book in positives])[:, None]
    neg_scores = np.array(
        [score for book, score in scores.items() if book not in positives]
    )
    return (
        ((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean()
        if neg_scores.size
        else None
    )


def group_books_by_user(ratings: Ratings) -> dict[int, set[int]]:
    books_by_user = defaultdict(set)
    for user, book, _ in ratings:
        books_by_user[user].add(book)
    return books_by_user


def compute_catalog_metrics(
    scores: dict[int, dict[int, float]], ratings: Ratings
) -> dict[str, float]:
    metrics = defaultdict(list)
    for user, books in group_books_by_user(ratings).items():
        if positives := books & scores[user].keys():
            ranking = rank_by_score(scores[user])
            for k in (5, 10, 100, 500):
                metrics[f"precision_at_{k}"].append(
                    len(positives & set(ranking[:k])) / k
                )
            metrics["auc"].append(auc(scores[user], positives))
    return {"n_users": len(metrics["auc"])} | {
        name: np.mean(v) for name, v in metrics.items()
    }


def popularity_scores(train: Ratings) -> dict[int, dict[int, float]]:
    return dict.fromkeys(
        group_books_by_user(train), Counter(book for _, book, _ in train)
    )


def run_pairwise_epochs(
    folder: str, schedule: str, epochs: int
) -> dict[tuple[str, int], np.ndarray]:
    """Continue pairwise training of a saved model and return each ID's factors, bias appended."""
    weights = {}
    for side in ("user", "book"):
        features, biases = load_factors(folder, side)
        weights |= {
            (side, key): np.append(features[key], biases[key]) for key in features
        }
    catalog = sorted(key for side, key in weights if side == "book")
    positives = {
        (u, b)
        for u, b, _ in rated(folder)
        if ("user", u) in weights and ("book", b) in weights
    }
    squared_grads = dict.fromkeys(weights, 1.0 if schedule == "adagrad" else 0.0)
    squared_steps = dict.fromkeys(weights, 0.0)
    for epoch in range(1, epochs + 1):
        gradients = {key: np.zeros_like(value) for key, value in weights.items()}
        for user, book in positives:
            digest = hashlib.md5(f"{epoch}:{user}:{book}".encode()).hexdigest()
            negative_book = catalog[int(digest[:8], 16) % len(catalog)]
            if (user, negative_book) not in positives:
                p = np.append(weights["user", user][:-1], 1)
                difference = weights["book", book] - weights["book", negative_book]
                w = 1 / (1 + math.exp(p @ difference))
                gradients["user", user][:-1] += w * difference[:-1]
                gradients["book", book] += w * p
                gradients["book", negative_book] -= w * p
        for key, g in gradients.items():
            if schedule == "adagrad":
                squared_grads[key] = squared_grads[key] + g**2
                weights[key] += 0.1 * g / np.sqrt(squared_grads[key])
            else:
                squared_grads[key] = 0.95 * squared_grads[key] + 0.05 * g**2
                step = (
                    g
                    * np.sqrt(squared_steps[key] + 1e-6)
                    / np.sqrt(squared_grads[key] + 1e-6)
                )
                squared_steps[key] = 0.95 * squared_steps[key] + 0.05 * step**2
                weights[key] += step
    return weights


def _query_tuples(statement: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, folder).to_pylist()]

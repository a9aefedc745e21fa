import numpy as np
import pytest

from shelfrank.operators import als, implicit
from shelfrank.sources.tables import SCHEMAS, read_table, create_literal_table
from tests.support import collect_sorted_rows


def test_each_feedback_signal_adds_to_weight_once(spark):
    rows = [(1, 1, 1, 0, 0), (1, 1, 1, 4, None), (1, 2, None, -1, 2), (2, 1, 1, 5, 1)]
    rows += [(None, 1, 1, 5, 1)]
    pairs = implicit.build_weighted_pairs(
        create_literal_table(spark, rows, SCHEMAS["interactions"])
    )
    assert collect_sorted_rows(pairs) == [(1, 1, 4), (1, 2, 2), (2, 1, 5)]


def test_fit_matches_dense_weighted_least_squares(spark, at_both_sizes, odd_dir):
    pairs = implicit.build_weighted_pairs(read_table(spark, odd_dir, "interactions"))
    pivoted = pairs.toPandas().pivot(index="user_id", columns="book_id")
    weights = pivoted.fillna(1).sort_index(axis=1)
    initial_factors = als.initialize_features(
        pairs.select("book_id").distinct(), "book_id", 3
    )

    def solve_factors(confidence: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
        regularization = 0.1 * (confidence > 1).sum(axis=1)[:, None, None] * np.eye(3)
        gram = np.einsum("ij,jk,jl->ikl", confidence, fixed_factors, fixed_factors)
        rhs = confidence * (confidence > 1) @ fixed_factors
        return np.linalg.solve(gram + regularization, rhs[..., None])[..., 0]

    book_factors = np.array(
        [features for _, features in collect_sorted_rows(initial_factors)]
    )
    for _ in range(2):
        user_factors = solve_factors(weights.values, book_factors)
        book_factors = solve_factors(weights.values.T, user_factors)

    model = implicit.fit(pairs, rank=3, iterations=2)

    for actual, expected in ((model.users, user_factors), (model.books, book_factors)):
        np.testing.assert_allclose(
            [row[1] for row in collect_sorted_rows(actual)], expected, atol=1e-6
        )

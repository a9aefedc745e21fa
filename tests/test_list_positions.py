"""Tests for computing the ranks of target books without materializing recommendation lists."""

import numpy as np
import pytest

from shelfrank.operators.catalog import list_positions
from shelfrank.operators.model import FactorModel
from shelfrank.sources.tables import create_literal_table
from tests.support import collect_sorted_rows, write_model


@pytest.mark.parametrize("k", [3, 150])
def test_positions_match_full_ranking(spark, at_both_sizes, tmp_path, k):
    rng = np.random.default_rng(0)
    # Use few distinct factor values to produce many tied scores.
    users, books = (rng.integers(-2, 3, (n, 3)) / 4 for n in (60, 400))
    write_model(tmp_path, users, books, user_bias=1e17)
    labels = rng.choice(["wanted", "hidden", "other"], (60, 400), p=[0.05, 0.1, 0.85])
    labels[0], labels[1, 1:] = "wanted", "hidden"
    targets, excluded = (
        create_literal_table(
            spark,
            np.argwhere(labels == label).tolist(),
            "user_id bigint, book_id bigint",
        )
        for label in ("wanted", "hidden")
    )
    expected = []
    for user, ranking in enumerate(
        np.argsort(-users @ books.T, kind="stable").tolist()
    ):
        top_k = enumerate(
            [book for book in ranking if labels[user, book] != "hidden"][:k], start=1
        )
        expected += [
            (user, book, position)
            for position, book in top_k
            if labels[user, book] == "wanted"
        ]

    model = FactorModel.load(spark, str(tmp_path))

    assert collect_sorted_rows(
        list_positions(model, targets.union(targets), k, excluded)
    ) == sorted(expected)

"""The approximate jobs stay within their error bounds."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import from_matrix, to_matrix
from shelfrank.functions.clusters import best_in_cells
from shelfrank.operators import profiling
from shelfrank.operators.cells import CellIndex
from shelfrank.plans import audits
from shelfrank.sources.tables import read_table, create_literal_table
from tests import brute_force as plain
from tests.support import (
    data_folder,
    collect_sorted_rows,
    run_sql,
    write_model,
    write_rows,
)


@pytest.fixture(params=["sample", "clumped", "tiny"])
def model_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return data_folder("sf0.01")
    rng = np.random.default_rng(2)
    size = 1500 if request.param == "clumped" else 7
    centers = rng.normal(size=(9, 10)) * 4
    users, books = (
        centers[rng.integers(9, size=size)] + rng.standard_t(2, size=(size, 10))
        for _ in range(2)
    )
    for vectors in (users, books):
        vectors[::3], vectors[1] = vectors[0], 0
    write_model(tmp_path, users, books)
    request.getfixturevalue("configure")({"spark.shelfrank.booksPerShard": 300})
    return str(tmp_path)


def load_factor_matrices(
    data_dir: str, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, biases = plain.load_factors(data_dir, side)
    ids = sorted(features)
    return (
        np.array(ids),
        np.array([features[i] for i in ids]),
        np.array([biases[i] for i in ids]),
    )


def check_top_k_entries(
    top_k_df, query_ids, book_ids, scores: np.ndarray, k: int
) -> np.ndarray:
    """Validate list structure and scores, and return a mask of entries in the exact top k."""
    columns = [
        np.reshape(column, (-1, k))
        for column in zip(*collect_sorted_rows(top_k_df), strict=True)
    ]
    queries, positions, books, actual_scores = columns
    assert (queries == query_ids[:, None]).all() and (
        positions == np.arange(1, k + 1)
    ).all()
    assert (np.diff(np.sort(books)) != 0).all() and (np.diff(actual_scores) <= 0).all()
    expected_scores = np.take_along_axis(
        scores, np.searchsorted(book_ids, books), axis=1
    )
    np.testing.assert_allclose(actual_scores, expected_scores, atol=1e-9)
    return expected_scores >= np.sort(scores)[:, [-k]] - 1e-9


def test_comparisons_grow_less_than_20x_for_10x_books(spark):
    def estimate_comparisons(n_books: int) -> float:
        vectors = np.random.default_rng(0).normal(size=(n_books, 10))
        vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()
        books = create_literal_table(
            spark, enumerate(vectors), "book_id bigint, vector array<double>"
        )
        index = CellIndex(books)
        effort_expr = f"{index.effort_for(vectors[:400], 11, 0.96)}L AS effort"
        queries = books.limit(2000).selectExpr(
            "book_id AS id", "vector", "0D AS offset", effort_expr
        )
        return (
            index.visit(queries, 11).selectExpr("sum(n_scored)").first()[0]
            * n_books
            / 2000
        )

    assert estimate_comparisons(100_000) < 20 * estimate_comparisons(10_000)


def test_query_does_not_sort_unprobed_cells(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(8000, 10))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    vector_column = from_matrix(vectors)
    n_cells = np.where(ids < 20, 2**40, 2)
    queries = pa.table(
        {"id": ids, "vector": vector_column, "offset": 0.0 * ids, "n_cells": n_cells}
    )
    argsort, sort_sizes = np.argsort, []

    def argsort_spy(values, **kwargs):
        sort_sizes.append(values.size)
        return argsort(values, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    result = best_in_cells(
        queries, pa.table({"book_id": ids, "book_vector": vector_column}), 11
    )

    neighbor_ids = to_matrix(result["book_ids"])
    assert sum(sort_sizes) < 20 * len(ids)
    assert (neighbor_ids[:, 0] == ids).all()
    assert (neighbor_ids[:20] == argsort(-vectors[:20] @ vectors.T)[:, :11]).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, scale):
    data_dir = data_folder(scale)
    actual = collect_sorted_rows(audits.approx_distinct_counts(spark, data_dir))

    assert len(actual) == 4
    for stage, n_rows, *estimates in actual:
        query = f"""
            SELECT count(*), count(DISTINCT user_id), count(DISTINCT book_id),
                   count(DISTINCT (user_id, book_id))
            FROM interactions WHERE user_id + book_id IS NOT NULL AND {profiling.STAGES[stage]}"""
        expected_n_rows, *exact_counts = (
            run_sql(query, data_dir).to_pylist()[0].values()
        )
        assert n_rows == expected_n_rows
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    df = read_table(spark, data_dir, "interactions")
    with_duplicates = profiling.estimate_distinct(
        df.union(df.where("rating = 5")).repartition(3)
    )
    assert [row[2:] for row in collect_sorted_rows(with_duplicates)] == [
        row[2:] for row in actual
    ]


def test_empty_stage_has_zero_counts(spark, tmp_path):
    write_rows(tmp_path, "interactions", [(1, 2, None, 0, 0), (None, 2, 1, 5, 1)])
    assert collect_sorted_rows(audits.approx_distinct_counts(spark, str(tmp_path))) == [
        *[(stage, 0, 0, 0, 0) for stage in ("rated", "read", "reviewed")],
        ("shelved", 1, 1, 1, 1),
    ]
    assert (
        collect_sorted_rows(audits.approx_activity_quantiles(spark, str(tmp_path)))
        == []
    )


def test_activity_quantiles_are_within_rank_error_bound(spark):
    data_dir = data_folder("sf0.1")
    users, books, _ = zip(*plain.rated(data_dir), strict=True)
    counts = {"user": [*Counter(users).values()], "book": [*Counter(books).values()]}

    actual = collect_sorted_rows(audits.approx_activity_quantiles(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(product(counts, audits.PERCENTILES))
    for side, percentile, n_ids, max_count, value in actual:
        side_counts = np.array(counts[side])
        assert (n_ids, max_count) == (
            len(side_counts),
            side_counts.max(),
        ) and value in side_counts
        assert (side_counts < value).sum() <= (percentile / 100 + 0.002) * n_ids + 1
        assert (side_counts <= value).sum() >= (percentile / 100 - 0.002) * n_ids - 1

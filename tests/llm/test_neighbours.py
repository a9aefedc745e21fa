import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.multiprobe import HashTables
from shelfrank.llm.neighbours import SearchConfig, VectorIndex
from shelfrank.sources.tables import create_literal_table
from tests.llm.support import read_rows
from tests.support import data_folder, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(results, vectors: dict[int, list[float]], k: int) -> float:
    """Validate the structure and scores of the neighbour lists and return recall@k."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    rows = collect_sorted_rows(results)
    assert [row[:2] for row in rows] == list(
        product(ids[ids % 20 == 0], range(1, k + 1))
    )
    n_hits = 0
    for start in range(0, len(rows), k):
        (query_id, *_), _, neighbour_ids, scores = zip(*rows[start : start + k])
        exact_scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        del exact_scores[query_id]
        assert scores == pytest.approx(
            [exact_scores[vec_id] for vec_id in neighbour_ids], rel=1e-12
        )
        assert list(neighbour_ids) == sorted(
            set(neighbour_ids), key=lambda n: (-exact_scores[n], n)
        )
        n_hits += len(
            {*neighbour_ids}
            & {*sorted(exact_scores, key=lambda n: (-exact_scores[n], n))[:k]}
        )
    return n_hits / len(rows)


def test_probes_are_ordered_by_neighbour_probability():
    tables = HashTables.draw(5, 1.0, n_tables=1, n_hashes=4, n_probes=20, seed=1)
    tables, query = tables._replace(cosine=0.96), np.array([[0.6, 0, 0, 0.8, 0]])
    means = 0.96 * tables.directions[0, :, :5] @ query[0] / tables.width
    distributions = [NormalDist(mean, 0.28 / tables.width) for mean in means]

    def cell_probability(cell: np.ndarray) -> float:
        return math.prod(
            dist.cdf(lower + 1) - dist.cdf(lower)
            for dist, lower in zip(distributions, cell)
        )

    cells = np.floor(means).astype(int) + list(product((-1, 0, 1), repeat=4))
    top_cells = np.array(
        [[*cell, 1] for cell in sorted(cells, key=cell_probability, reverse=True)[:20]]
    )
    assert (
        tables.probes(query)[0, 0].tolist()
        == (top_cells @ tables.key_factors[0]).tolist()
    )


def test_recall_on_sample_data(spark):
    folder = data_folder("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(folder, "embeddings")
    }
    assert 0.9 <= recall(queries.nearest_neighbours(spark, folder), vectors, 20) < 1


def test_tiled_search_handles_skew_and_varying_norms(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    matrix = rng.normal(rng.normal(size=(12, 8))[rng.integers(12, size=2400)], 0.3)
    matrix *= rng.lognormal(0, 0.3, (2400, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_literal_table(spark, vectors.items(), VECTORS_SCHEMA)
    config = SearchConfig(
        n_tables=3, n_probes=16, calibration_queries=60, numbers_per_tile=6400
    )

    index = VectorIndex(vectors_df, config)
    queries_df = vectors_df.where("vec_id % 20 = 0")

    assert recall(index.nearest(queries_df, 10), vectors, 10) >= 0.9
    assert recall(index.exact_nearest(queries_df, 10), vectors, 10) == 1


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 32)), 30, axis=0) + rng.normal(
        0, 0.2, (6000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[::60]
    top_k_indices = np.argsort(-query_vectors @ vectors.T)[:, 1:11]

    tables = HashTables.draw(32, 1.0, 6, 16, 64, seed=0)
    tables = tables.calibrated(
        query_vectors, np.arange(100).repeat(10), vectors[top_k_indices.ravel()], 0.97
    )

    buckets = tables.buckets(vectors)
    assert (
        np.mean(
            [
                np.isin(buckets, probes).any(axis=1)
                for probes in tables.probes(query_vectors)
            ]
        )
        < 0.02
    )


def test_unseen_queries_on_unclustered_vectors_reach_high_recall_without_full_scan():
    vectors = np.random.default_rng(2).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k_indices = np.argsort(-vectors[:200] @ vectors.T)[:, 1:11]

    tables = HashTables.draw(64, 1.0, 6, 32, 64, seed=0)
    neighbours = vectors[top_k_indices[:100].ravel()]
    tables = tables.calibrated(
        vectors[:100], np.arange(100).repeat(10), neighbours, 0.97
    )

    buckets = tables.buckets(vectors)
    hit_counts = np.array(
        [
            np.isin(buckets, probes).sum(axis=1)
            for probes in tables.probes(vectors[100:200])
        ]
    )
    assert (
        np.take_along_axis(hit_counts, top_k_indices[100:], axis=1) > 0
    ).mean() > 0.94
    assert hit_counts.mean() < 0.7


def test_falls_back_to_single_bucket_when_every_hash_separates_neighbours():
    query = np.array([[1.0, 0.0]])
    neighbours = np.array([[0.0, 1.0], [0.0, -1.0]])
    tables = HashTables.draw(2, 1.0, n_tables=1, n_hashes=4, n_probes=1, seed=0)
    tables = tables.calibrated(query, np.array([0, 0]), neighbours, 1.0)
    assert tables.n_hashes == 0
    assert (tables.buckets(neighbours) == tables.probes(query).item()).all()


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-9.0, 0.5]),
        (2, [2.0, 7.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    invalid_rows = [
        (20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)
    ]
    vectors_df = create_literal_table(
        spark, [*valid_rows, *invalid_rows, (None, [5.0, 5.0])], VECTORS_SCHEMA
    )

    actual = VectorIndex(vectors_df).nearest(vectors_df.where("vec_id % 20 = 0"), 20)

    assert collect_sorted_rows(actual) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -9.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], "other")]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_literal_table(spark, rows, f"{VECTORS_SCHEMA}, vector string")
    assert collect_sorted_rows(VectorIndex(vectors_df).nearest(vectors_df, 3)) == []

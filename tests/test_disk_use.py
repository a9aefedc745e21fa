"""Check that jobs keep shuffle volume low and clean up intermediate files as they run."""

import time
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.operators import als, implicit, joins
from shelfrank.operators.content import estimate_book_factors
from shelfrank.operators.offsets import fit_offsets
from shelfrank.operators.rating_blocks import RatingBlocks
from shelfrank.sources.scratch import materialize, ensure_stored
from shelfrank.sources.storage import shared_folder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    shuffle_files,
    measure_shuffle_bytes,
)


def scratch_tables(spark) -> set[Path]:
    return set(Path(urlparse(shared_folder(spark)).path).glob("scratch/*"))


def remaining_shuffle_files(spark, files_before) -> set:
    """Return the new shuffle files that remain after waiting up to 5 seconds for cleanup."""
    deadline = time.monotonic() + 5
    while (
        remaining := shuffle_files(spark).keys() - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    return remaining


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = shuffle_files(spark)
    assert materialize(spark.range(1000).repartition("id")).inputFiles()
    assert not remaining_shuffle_files(spark, files_before)


def test_half_step_replaces_previous_scratch_table(spark, configure, monkeypatch):
    configure(
        {"spark.shelfrank.pairsPerPiece": 35, "spark.shelfrank.pairsPerBlock": 200}
    )
    ratings = spark.range(400).selectExpr(
        "id % 7 user_id", "id % 101 book_id", "id % 5 rating"
    )
    blocks = RatingBlocks(ratings, width=4)
    tables_before = scratch_tables(spark)
    original_solve = blocks.solve
    table_counts = []

    def solve_spy(*args):
        table_counts.append(len(scratch_tables(spark) - tables_before))
        return original_solve(*args)

    monkeypatch.setattr(blocks, "solve", solve_spy)
    als.fit_path(blocks, 2, [0.1, 1.0], iterations=3)

    assert table_counts[:5] == [0, 1, 1, 1, 1]
    assert len(scratch_tables(spark) - tables_before) == 2


@pytest.mark.parametrize("unions_keep_partitioning", [False, True])
def test_large_half_step_does_not_shuffle_vectors(
    spark, configure, unions_keep_partitioning
):
    configure(
        {"spark.shelfrank.pairsPerBlock": 1500, "spark.shelfrank.pairsPerPiece": 199}
    )
    ratings = spark.range(6000).selectExpr(
        "id % 199 user_id", "id % 307 book_id", "id % 5 rating"
    )
    blocks = RatingBlocks(ratings, width=4)
    books = als.initialize_features(blocks.ids("book"), "id", 4)
    results = []

    def solve() -> None:
        results.append(ensure_stored(blocks.solve("user", books, 4, [0.1])))

    configure({"spark.sql.unionOutputPartitioning": unions_keep_partitioning})
    assert measure_shuffle_bytes(spark, solve) == 0
    assert len(results[0].inputFiles()) == blocks.n_tasks("user", 4)

    configure({"spark.shelfrank.scanBytesPerTask": 1000})
    assert measure_shuffle_bytes(spark, solve) > 0
    assert_same_rows(*results)


def test_fit_offsets_avoids_per_pair_shuffle_above_broadcast_limit(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": 4096,
            "spark.shelfrank.pairsPerPiece": 500,
        }
    )
    train = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id % 50 = 0, 0, pmod(hash(id), 2000)) AS user_id",
        "pmod(xxhash64(id), 2000) AS book_id",
        "1 + id % 5 AS rating",
    )
    models = []

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: models.append(fit_offsets(train))
    )

    assert shuffle_bytes < 125 * 200_000
    user, book, rating = (column.to_numpy() for column in train.toArrow().columns)
    residual = rating - rating.mean()
    user_offsets = np.zeros(2000)
    for _ in range(10):
        book_offsets = np.bincount(book, residual - user_offsets[user]) / (
            np.bincount(book) + 10
        )
        user_offsets = np.bincount(user, residual - book_offsets[book]) / (
            np.bincount(user) + 10
        )
    for actual, expected in (
        (models[0].users, user_offsets),
        (models[0].books, book_offsets),
    ):
        np.testing.assert_allclose(
            [x for _, x in collect_sorted_rows(actual)], expected, atol=1e-12
        )


def count_cached_tables(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def measure_total_shuffle_bytes(spark, job) -> int:
    """Like `measure_shuffle_bytes`, but record files after each write, before GC removes any."""
    files_before = shuffle_files(spark)
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        file_sizes.update(shuffle_files(spark))

    with patch.object(DataFrameWriter, "parquet", write_spy):
        measure_shuffle_bytes(spark, job)
    return sum(size for file, size in file_sizes.items() if file not in files_before)


@pytest.fixture
def written_vectors(monkeypatch) -> list[int]:
    """Record the number of feature vectors in each Parquet write during the test."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        files_before = set(Path(urlparse(path).path).glob("*.parquet"))
        original_write(writer, path)
        footers = map(
            pq.read_metadata,
            set(Path(urlparse(path).path).glob("*.parquet")) - files_before,
        )
        counts.append(
            sum(
                x.num_rows
                for x in footers
                if "features" in x.schema.to_arrow_schema().names
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return counts


def ratings_of_many_books(spark):
    """Generate ratings for 40 users and 1,001 books, with one book rated by every user."""
    return spark.range(1040, numPartitions=2).selectExpr(
        "id % 40 AS user_id", "least(id, 1000) AS book_id", "1 + id % 7 % 5 AS rating"
    )


@pytest.mark.parametrize("loses_cache", [False, True])
def test_large_fit_writes_only_final_book_factors(
    spark, configure, written_vectors, monkeypatch, loses_cache
):
    ratings = ratings_of_many_books(spark)
    n_cached_before = count_cached_tables(spark)
    expected = als.fit(ratings, rank=2, iterations=3)
    configure(
        {"spark.shelfrank.pairsPerBlock": 600, "spark.shelfrank.pairsPerPiece": 35}
    )
    original_solve = RatingBlocks.solve

    def clear_cache_and_solve(*args):
        spark.catalog.clearCache()
        return original_solve(*args)

    if loses_cache:
        monkeypatch.setattr(RatingBlocks, "solve", clear_cache_and_solve)
    written_vectors.clear()
    model = als.fit(ratings, rank=2, iterations=3)

    assert sum(written_vectors) < 3 * 1001
    assert count_cached_tables(spark) <= n_cached_before
    assert_same_rows(model.weights(), expected.weights())


def scattered_ratings(spark):
    return spark.range(100_000, numPartitions=2).selectExpr(
        "id DIV 50 AS user_id",
        "pmod(xxhash64(id), 5000) AS book_id",
        "1 + id % 5 AS rating",
    )


def test_large_fit_does_not_write_initial_factors(spark, configure, written_vectors):
    configure(
        {"spark.shelfrank.pairsPerBlock": 600, "spark.shelfrank.pairsPerPiece": 199}
    )
    als.fit(ratings_of_many_books(spark), rank=2, iterations=1)
    assert sum(written_vectors) == 40 + 1001


def test_large_implicit_fit_writes_only_initial_and_final_book_factors(
    spark, configure, written_vectors
):
    pairs = ratings_of_many_books(spark).selectExpr(
        "user_id", "book_id", "1 + rating AS weight"
    )
    expected = implicit.fit(pairs, rank=2, iterations=2)
    configure(
        {"spark.shelfrank.pairsPerBlock": 600, "spark.shelfrank.pairsPerPiece": 199}
    )
    written_vectors.clear()

    model = implicit.fit(pairs, rank=2, iterations=2)

    assert sum(written_vectors) == 2 * 40 + 2 * 1001
    assert_same_rows(model.weights(), expected.weights())


def test_warm_start_adds_no_extra_rating_shuffles(spark, configure):
    configure({"spark.shelfrank.pairsPerBlock": 50_000})
    ratings = scattered_ratings(spark)
    books = als.initialize_features(spark.range(5000).toDF("book_id"), "book_id", 2)

    fit_bytes = measure_total_shuffle_bytes(
        spark, lambda: als.fit(ratings, rank=2, iterations=1)
    )
    refit_bytes = measure_total_shuffle_bytes(
        spark, lambda: als.refit(ratings, books, iterations=1)
    )

    assert refit_bytes < 1.2 * fit_bytes


def test_word_effect_lookup_shuffles_only_rare_words(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 4096})
    books = als.initialize_features(spark.range(900), "id", 10)
    model = als.as_model(books, books, 10)
    # Synthetic reviews of 40 numbered words each.
    text_expr = "array_join(transform(sequence(1, 40), i -> 'w' || pmod(hash(id, i), 500)), ' ')"
    descriptions = spark.range(1000, numPartitions=2).selectExpr(
        "id AS book_id", "string(id % 3) AS genre", f"{text_expr} AS review_text"
    )
    # Give each known book a review encoding the sign of one feature, so that words are predictive.
    sign_reviews = books.selectExpr(
        "id", "string(id % 3)", "if(features[1] > 0, 'w0 w1', 'w2 w3')"
    )
    estimates = []

    def estimate() -> None:
        cold_factors = materialize(
            estimate_book_factors(model, descriptions.union(sign_reviews))
        )
        estimates.append(cold_factors.selectExpr("book_id", "posexplode(features)"))

    assert measure_shuffle_bytes(spark, estimate) < 50 * 40 * 1000

    configure(
        {"spark.shelfrank.wordsPerTask": 100, "spark.shelfrank.pairsPerPiece": 35}
    )
    estimate()
    assert_same_rows(*estimates)

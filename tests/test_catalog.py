import numpy as np
import pytest

from shelfrank.operators import catalog, retrieval, tiles
from shelfrank.operators.model import FactorModel
from tests import brute_force as plain
from tests.support import collect_sorted_rows, write_model

PAIRS_SCHEMA = "user_id bigint, book_id bigint"


@pytest.fixture
def six_books(spark, tmp_path) -> FactorModel:
    write_model(
        tmp_path, np.ones((1, 1)), np.array([[0.9], [0.8], [0.7], [0.7], [0.2], [0.1]])
    )
    return FactorModel.load(spark, str(tmp_path))


@pytest.fixture(params=["aligned", "scattered"])
def unrounded_dir(request, tmp_path) -> str:
    """Write a model with inexact floating-point scores and many duplicate and zero vectors."""
    rng = np.random.default_rng(4)
    users = rng.normal(size=(60, 7)) + (3 if request.param == "aligned" else 0)
    books = rng.normal(size=(900, 7)) * rng.lognormal(size=(900, 1))
    books[::3], books[1::50] = books[0], 0
    users[1], users[2], users[3] = 0, -users[0], users[0]
    write_model(tmp_path, users, books, user_bias=0.3)
    return str(tmp_path)


def test_score_bound_prunes_most_shards(spark, as_if_large, tmp_path, monkeypatch):
    rng = np.random.default_rng(1)
    write_model(tmp_path, rng.normal(size=(50, 10)) + 2, rng.normal(size=(2600, 10)))
    loads, original_loads = [], retrieval.shard_loads
    monkeypatch.setattr(
        retrieval,
        "shard_loads",
        lambda routed: loads.append(original_loads(routed)) or loads[0],
    )

    actual = catalog.recommend(FactorModel.load(spark, str(tmp_path)), 3)

    scores = plain.score_all_pairs(tmp_path)
    assert [row[2] for row in collect_sorted_rows(actual)] == [
        book for user in scores for book in plain.rank_by_score(scores[user])[:3]
    ]
    assert sum(loads[0].values()) < 50 * 19 / 4


def test_shard_pruning_is_robust_to_books_of_outlier_account(
    spark, as_if_large, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    users = rng.normal(size=(200, 6)) * [0, 1, 1, 1, 1, 1]
    books = (
        rng.normal(size=(2600, 6)) * np.where(np.arange(2600) < 100, 1, 0.01)[:, None]
    )
    users[0], books[1600:, 0] = [1, 0, 0, 0, 0, 0], 10
    write_model(tmp_path, users, books)
    loads, original_loads = [], retrieval.shard_loads
    monkeypatch.setattr(
        retrieval,
        "shard_loads",
        lambda routed: loads.append(original_loads(routed)) or loads[0],
    )

    actual = catalog.recommend(FactorModel.load(spark, str(tmp_path)), 3)

    expected = np.argsort(-(users @ books.T), kind="stable")[:, :3]
    assert [row[2] for row in collect_sorted_rows(actual)] == expected.ravel().tolist()
    assert sum(loads[0].values()) < 200


def test_shard_count_raises_above_max_shards():
    assert tiles.shard_count(10 * tiles.MAX_SHARDS, 10) == tiles.MAX_SHARDS
    with pytest.raises(ValueError, match="booksPerShard"):
        tiles.shard_count(10 * tiles.MAX_SHARDS + 1, 10)


def test_large_k_reduces_tile_size(spark, configure, tmp_path):
    configure({"spark.shelfrank.entriesPerTile": 2000})
    rng = np.random.default_rng(3)
    write_model(tmp_path, rng.normal(size=(200, 3)), rng.normal(size=(150, 3)))

    actual = catalog.recommend(FactorModel.load(spark, str(tmp_path)), 100)

    partition_counts = (
        actual.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 200 * 100 and max(sizes) <= 2 * 2000

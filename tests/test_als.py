import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from shelfrank.operators import als
from shelfrank.operators.catalog import recommend
from shelfrank.operators.grouped_models import fit_per_group
from shelfrank.operators.model import FactorModel
from shelfrank.operators.rating_blocks import RatingBlocks
from shelfrank.plans.inputs import load_ratings
from shelfrank.sources.tables import create_literal_table
from tests import brute_force as plain
from tests.support import assert_same_rows, collect_sorted_rows


def weight_rows(users: plain.Vectors, books: plain.Vectors) -> list[tuple]:
    return [
        (side, key, index, pytest.approx(weight, abs=1e-9))
        for side, vectors in (("book", books), ("user", users))
        for key in sorted(vectors)
        for index, weight in enumerate(vectors[key])
    ]


def test_half_step_matches_mllib(spark, odd_dir):
    ratings = load_ratings(spark, odd_dir).where(
        "user_id BETWEEN 0 AND 99 AND book_id BETWEEN 0 AND 9999"
    )
    mllib_als = ALS(
        rank=4, regParam=0.1, maxIter=2, userCol="user_id", itemCol="book_id", seed=1
    )
    mllib_model = mllib_als.setNumBlocks(2).fit(ratings)
    books = mllib_model.itemFactors.selectExpr(
        "id AS book_id", "cast(features AS array<double>)"
    )

    actual = als.refit(ratings, books, iterations=1).users

    np.testing.assert_allclose(
        [features for _, features, _ in collect_sorted_rows(actual)],
        [features for _, features in collect_sorted_rows(mllib_model.userFactors)],
        atol=1e-5,
    )


def test_fit_depends_on_seed_but_not_on_block_partitioning(spark, odd_dir, request):
    ratings = load_ratings(spark, odd_dir)
    expected = als.fit(ratings, rank=3, iterations=2).weights().toArrow()
    reseeded = als.fit(ratings, rank=3, iterations=2, seed=3).weights().toArrow()
    assert sorted(reseeded["weight"].to_pylist()) != sorted(
        expected["weight"].to_pylist()
    )

    request.getfixturevalue("as_if_large")
    blocks = RatingBlocks(ratings.repartition(3), width=6)
    assert blocks.n_blocks > 2
    reg_path = als.fit_path(blocks, rank=3, regs=[1.0, als.REG], iterations=2)
    assert_same_rows(reg_path.model(1).weights(), expected)


def test_wide_vectors_increase_block_count(spark, configure, odd_dir):
    configure(
        {
            "spark.shelfrank.bytesPerBlock": 500_000,
            "spark.shelfrank.pairsPerPiece": 1000,
        }
    )
    narrow, wide = (
        RatingBlocks(load_ratings(spark, odd_dir), width) for width in (2, 120)
    )
    assert narrow.n_blocks == 1 and wide.n_blocks >= 4


def test_blocks_share_tasks_within_vector_byte_limit(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    configure(
        {"spark.shelfrank.pairsPerBlock": 500, "spark.shelfrank.pairsPerPiece": 199}
    )
    ratings = spark.range(6000).selectExpr(
        "id % 199 user_id", "id % 307 book_id", "id % 5 rating"
    )
    blocks = RatingBlocks(ratings, width=4, concurrent_fits=cores)
    assert (blocks.n_blocks, blocks.n_tasks("user", 4)) == (12, 1)
    expected = (
        als.fit_path(blocks, 2, [0.1, 1.0], iterations=1).joint.weights().toArrow()
    )

    configure({"spark.shelfrank.vectorBytesPerTask": 1000})
    assert blocks.n_tasks("user", 4) == 12
    assert_same_rows(
        als.fit_path(blocks, 2, [0.1, 1.0], iterations=1).joint.weights(), expected
    )


def test_train_rmse_scores_only_hot_books(spark, configure, monkeypatch):
    configure(
        {"spark.shelfrank.pairsPerBlock": 200, "spark.shelfrank.pairsPerPiece": 35}
    )
    # Book 99 is solved in chunks, book 50 has no factors, and some pairs have conflicting ratings.
    rows = [(n % 31, n % 7, 1 + n % 5) for n in range(400)]
    rows += [(n % 41, 99, 1 + n % 3) for n in range(60)]
    schema = "user_id bigint, book_id bigint, rating int"
    train = create_literal_table(spark, [*rows, (0, 50, 1), (0, 50, 5)], schema)
    known_books = train.select("book_id").where("book_id != 50").distinct()
    initial_factors = als.initialize_features(known_books, "book_id", 3)
    original_score = FactorModel.score
    scored_books = set()

    def score_spy(model, pairs):
        scored_books.update(row.book_id for row in pairs.collect())
        return original_score(model, pairs)

    monkeypatch.setattr(FactorModel, "score", score_spy)
    history, model = als.refit_until_converged(train, train.limit(0), initial_factors)

    users, books = (
        {key: x for key, x, _ in collect_sorted_rows(side)}
        for side in (model.users, model.books)
    )
    errors = np.array(
        [rating - np.dot(users[user], books[book]) for user, book, rating in rows]
    )
    assert history.first().train_rmse == pytest.approx(
        plain.root_mean_square(errors), abs=1e-12
    )
    assert scored_books == {99}


def test_group_model_trains_only_on_its_own_ratings(spark, odd_dir):
    ratings = load_ratings(spark, odd_dir).selectExpr(
        "*", "if(hash(user_id, book_id) % 3 = 0, 'a', 'b') AS genre"
    )
    group_a = ratings.where("genre = 'a'")
    models = fit_per_group(ratings, "genre", rank=4)
    assert_same_rows(
        models.predict(group_a), als.fit(group_a, rank=4).score(group_a, "prediction")
    )


def test_accepts_int32_ids_from_inferred_schema(spark):
    ratings = create_literal_table(
        spark, [(1, 7, 5), (1, 8, 1)], "user_id int, book_id int, rating int"
    )
    recommendations = recommend(als.fit(ratings, rank=2, iterations=1), 2)
    assert [row[:3] for row in collect_sorted_rows(recommendations)] == [
        (1, 1, 7),
        (1, 2, 8),
    ]


def test_extreme_ratings_produce_finite_factors(spark):
    rows = [(user, book, 2**31 - 1) for user in range(6) for book in range(6)]
    ratings = create_literal_table(
        spark, rows, "user_id bigint, book_id bigint, rating int"
    )
    weights = als.fit(ratings, rank=4, iterations=2).weights().toArrow()["weight"]
    assert len(weights) == 48 and np.isfinite(weights).all()


@pytest.mark.parametrize("options", [{"reg": 0.0}, {"iterations": 0}])
def test_rejects_invalid_options(spark, odd_dir, options):
    with pytest.raises(ValueError, match="must be positive"):
        als.fit(load_ratings(spark, odd_dir), **options)

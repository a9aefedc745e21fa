import pytest

from shelfrank.functions.draws import cohort, uniform_per_user
from shelfrank.operators.dense_core import compute_k_core
from shelfrank.operators.ratings import (
    filter_active_users,
    filter_known_ids,
    select_ratings,
)
from shelfrank.operators.splits import split_ratings
from shelfrank.plans import preparation
from shelfrank.plans.inputs import load_ratings
from shelfrank.sources.tables import create_literal_table
from tests.support import collect_sorted_rows

RATINGS_SCHEMA = "user_id bigint, book_id bigint, rating int"
PAIRS_SCHEMA = "user_id bigint, book_id bigint"


def test_uniform_draws_and_cohorts_match_known_values(spark):
    users = create_literal_table(spark, [(1,), (2,), (5,)], "user_id bigint")
    assert collect_sorted_rows(
        users.select("user_id", uniform_per_user("split"), cohort())
    ) == [
        (1, pytest.approx(0.802920, abs=1e-6), "test"),
        (2, pytest.approx(0.782884, abs=1e-6), "validation"),
        (5, pytest.approx(0.598239, abs=1e-6), "train"),
    ]


def test_only_rated_rows_count_towards_activity_threshold(spark):
    rows = [
        (user, book, 3) for user, n in ((1, 10), (2, 11), (3, 10)) for book in range(n)
    ]
    rows += [(3, 20, 0), (3, 21, -1), (3, 22, None), (3, None, 5)] + [(None, 1, 5)] * 11
    active_ratings = filter_active_users(
        select_ratings(create_literal_table(spark, rows, RATINGS_SCHEMA))
    )
    assert collect_sorted_rows(active_ratings) == [(2, book, 3) for book in range(11)]


def test_every_second_book_is_held_out_for_test_users(spark):
    ratings = create_literal_table(
        spark, [(1, book, 4) for book in range(110, 0, -10)], RATINGS_SCHEMA
    )
    held_out = split_ratings(ratings).where("split = 'test'")
    assert collect_sorted_rows(held_out.select("book_id")) == [
        (20,),
        (40,),
        (60,),
        (80,),
        (100,),
    ]


def test_splits_depend_on_seed_but_not_partitioning(spark, odd_dir):
    ratings = load_ratings(spark, odd_dir)
    splits = collect_sorted_rows(split_ratings(ratings))
    assert (
        collect_sorted_rows(split_ratings(ratings.repartition(5, "rating"))) == splits
    )
    assert collect_sorted_rows(split_ratings(ratings, seed=3)) != splits


def test_samples_are_nested_and_preserve_split_assignment(spark, odd_dir):
    ratings = load_ratings(spark, odd_dir)
    empty, small, large, full = (
        set(collect_sorted_rows(split_ratings(ratings, fraction=fraction)))
        for fraction in (0, 0.2, 0.6, 1)
    )
    assert set() == empty < small < large < full


@pytest.mark.parametrize("fraction", [-0.1, 1.5, float("nan")])
def test_invalid_fraction_is_rejected(spark, odd_dir, fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        preparation.downsample_and_split(spark, odd_dir, fraction=fraction)


def test_invalid_cohort_shares_are_rejected(spark):
    with pytest.raises(ValueError, match="add up to 1"):
        cohort(shares=(0.6, 0.3, 0.3))


def test_filter_known_ids_checks_users_and_books_independently(spark):
    train = create_literal_table(spark, [(1, 10), (2, 20), (2, 20)], PAIRS_SCHEMA)
    held_out = create_literal_table(
        spark, [(1, 20), (1, 30), (3, 10), (None, 10)], PAIRS_SCHEMA
    )
    assert collect_sorted_rows(filter_known_ids(held_out, train)) == [(1, 20)]


def test_k_core_iteratively_prunes_long_chain(spark, configure):
    configure({"spark.shelfrank.rowsPerBucket": 4})
    biclique = [(user, book) for user in (0, 1) for book in (0, 1)]
    chain = [(user, book) for user in range(2, 8) for book in (user - 1, user)]
    core = compute_k_core(
        create_literal_table(spark, biclique + chain, PAIRS_SCHEMA), min_partners=2
    )
    assert collect_sorted_rows(core) == biclique
    assert (
        collect_sorted_rows(
            compute_k_core(
                create_literal_table(spark, chain[:4], PAIRS_SCHEMA), min_partners=2
            )
        )
        == []
    )


def test_sql_resolves_caller_tables_without_changing_temp_views(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("ratings")
    result = preparation.sql_over_named_tables(
        spark,
        odd_dir,
        "SELECT user_id, '{x}' FROM active_users JOIN chosen USING (user_id)",
        {"chosen": create_literal_table(spark, [(1,), (999,)], "user_id bigint")},
    )
    assert collect_sorted_rows(result) == [(1, "{x}")]
    assert spark.table("ratings").count() == 3
    assert not spark.catalog.tableExists("chosen")
    spark.catalog.dropTempView("ratings")

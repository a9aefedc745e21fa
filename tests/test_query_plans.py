"""Tests for the physical plan properties needed to scale to large inputs."""

import pytest

from shelfrank.operators import hidden_books, profiling
from shelfrank.operators.model import FactorModel
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.ratings import (
    collapse_duplicates,
    filter_active_users,
    expand_duplicates,
)
from shelfrank.operators.updates import apply_changes, get_latest_changes
from shelfrank.plans import preparation, scoring
from shelfrank.plans.inputs import load_ratings
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table, table_path


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df) -> str:
        df.toArrow()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture(scope="module")
def hot_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write interactions with one hot pair in a third of the rows, and link edge-case lookups."""
    data_dir = tmp_path_factory.mktemp("hot_tables")
    spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 1, id % 1999) AS user_id",
        "if(id % 3 = 0, 4, id % 1277) AS book_id",
        "1 AS is_read",
        "1 + pmod(hash(id), 1000000000) AS rating",
        "0 AS is_reviewed",
    ).write.parquet(table_path(str(data_dir), "interactions"))
    for name in ("user_factors", "book_factors", "user_id_map", "book_id_map"):
        (data_dir / f"{name}.parquet").symlink_to(table_path(odd_dir, name))
    return str(data_dir)


@pytest.fixture
def kilobytes_are_large(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def test_rating_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of
):
    plan = plan_of(preparation.active_user_ratings(spark, odd_dir))
    assert "GreaterThanOrEqual(rating,1)" in plan
    assert "is_reviewed" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(
        top_k_per_group(load_ratings(spark, odd_dir), ["user_id"], "book_id", 500)
    )
    assert "row_number(), 500, Partial" in plan


@pytest.mark.parametrize("job", [scoring.score_pairs, preparation.attach_external_ids])
def test_both_lookups_use_skew_join(spark, hot_dir, kilobytes_are_large, plan_of, job):
    final_plan = plan_of(job(spark, hot_dir)).split("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") == 2


def test_joins_with_aggregates_use_skew_join(
    spark, hot_dir, odd_dir, kilobytes_are_large, plan_of
):
    assert "skew=true" in plan_of(filter_active_users(load_ratings(spark, hot_dir)))
    changes = get_latest_changes(read_table(spark, odd_dir, "interaction_updates"))
    merged = apply_changes(read_table(spark, hot_dir, "interactions"), changes)
    assert "skew=true" in plan_of(merged)


def test_duplicates_collapse_to_one_row_and_expand_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "1L user_id", "id DIV 299999 book_id", "5 rating"
    )
    collapsed = collapse_duplicates(df)
    partition_counts = (
        expand_duplicates(collapsed)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert collapsed.count() == 2 and sum(sizes) == 300_000 and max(sizes) < 100_000


def test_cold_start_lists_are_not_reaggregated_or_broadcast(spark, odd_dir, plan_of):
    held_out_books = hidden_books.sample_hidden_books(
        read_table(spark, odd_dir, "book_genres"), 0.2
    )
    recommendations = hidden_books.recommend_by_model(
        FactorModel.load(spark, odd_dir), held_out_books, 20
    )
    assert "collect_list" not in plan_of(recommendations)

    relevant = load_ratings(spark, odd_dir).select("user_id", "book_id").distinct()
    nodes = plan_of(
        hidden_books.evaluate_recommendations(recommendations, relevant)
    ).split("\n\n")
    assert not any(
        ") BroadcastExchange" in node and "book_ids" in node for node in nodes
    )


def test_evaluated_lists_can_be_joined_with_broadcast_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.unionOutputPartitioning": True,
        }
    )
    recommendations = spark.range(2000).selectExpr(
        "id user_id", "sequence(id % 50, id % 50 + 19) book_ids"
    )
    relevant = materialize(
        spark.range(6000).selectExpr("id DIV 3 user_id", "id % 61 book_id")
    )
    left, right = (
        hidden_books.evaluate_recommendations(recommendations, relevant)
        for _ in range(2)
    )
    right_renamed = right.selectExpr(
        "user_id", "book_ids AS other_ids", "precision_at_100 AS other"
    )

    rows = materialize(left.join(right_renamed, "user_id")).collect()

    hits = sum(0 <= n % 61 - n // 3 % 50 < 20 for n in range(6000))
    assert len(rows) == 2000 and sum(row.other for row in rows) == pytest.approx(
        hits / 100
    )


def test_profile_aggregates_large_split_in_blocks(spark, configure, hot_dir, plan_of):
    interactions = read_table(spark, hot_dir, "interactions")
    expected = profiling.profile_interactions(interactions).collect()
    configure({"spark.shelfrank.pairsPerBlock": 3000})

    actual = profiling.profile_interactions(interactions)

    assert ", 30), REPARTITION_BY_NUM" in plan_of(actual)
    assert actual.collect() == expected

"""Profiling and data quality checks for interactions and their splits.

Each function pre-aggregates by pair, user or book, so hot keys are combined before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED, uniform_per_user
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.ratings import (
    HAS_BOTH_IDS,
    MIN_RATINGS,
    unpivot_by_side,
    count_ratings,
)
from shelfrank.operators.splits import HELD_OUT_SPLITS, held_out_rows, train_rows
from shelfrank.session import MAX_TASKS, task_size
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import create_literal_table

ROW_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_book": "book_id IS NULL",
    "null_rating": "rating IS NULL",
    "rating_out_of_range": "rating NOT BETWEEN 0 AND 5",
    "bad_flag": "(is_read IN (0, 1) AND is_reviewed IN (0, 1)) IS NOT TRUE",
    "rated_not_read": "rating > 0 AND is_read = 0",
}
STAGES = {
    "shelved": "true",
    "read": "is_read = 1",
    "rated": "rating > 0",
    "reviewed": "is_reviewed = 1",
}


def profile_interactions(interactions: DataFrame) -> DataFrame:
    """Return one row with the matrix shape, density, and read, rated and reviewed counts."""
    sum_cols = ("n_rows", "n_pairs", "n_read", "n_reviewed", "n_rated", "stars")
    pair_stats = (
        _partition_into_blocks(interactions)
        .groupBy("user_id", "book_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"int({HAS_BOTH_IDS}) AS n_pairs"),
            F.expr(f"count_if({HAS_BOTH_IDS} AND is_read = 1) AS n_read"),
            F.expr(f"count_if({HAS_BOTH_IDS} AND is_reviewed = 1) AS n_reviewed"),
            F.expr(f"count_if({HAS_BOTH_IDS} AND rating > 0) AS n_rated"),
            F.expr(f"sum(if({HAS_BOTH_IDS} AND rating > 0, rating, 0)) AS stars"),
        )
    )
    id_stats = (
        unpivot_by_side(pair_stats, *sum_cols)
        .groupBy("side", "id")
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
    )
    totals = id_stats.selectExpr(
        *[
            f"coalesce(sum({name}) FILTER (WHERE side = 'user'), 0) AS {name}"
            for name in sum_cols
        ],
        "count_if(side = 'user' AND n_pairs > 0) AS n_users",
        "count_if(side = 'book' AND n_pairs > 0) AS n_books",
        f"count_if(side = 'user' AND n_rated >= {MIN_RATINGS}) AS n_active_users",
    )
    return totals.selectExpr(
        "n_rows",
        "n_users",
        "n_books",
        "n_pairs",
        "try_divide(n_pairs, double(n_users) * n_books) AS density",
        "n_read",
        "n_reviewed",
        "n_rated",
        "try_divide(stars, n_rated) AS mean_rating",
        "n_active_users",
    )


def count_quality_issues(interactions: DataFrame) -> DataFrame:
    """Count affected rows and users for `ROW_CHECKS`, `extra_copy` and `conflicting_rating`."""
    rated_filter = "FILTER (WHERE rating > 0)"
    has_conflict = f"{HAS_BOTH_IDS} AND min(rating) {rated_filter} < max(rating)"
    check_aggs = {
        name: f"sum(if({condition}, copies, 0))"
        for name, condition in ROW_CHECKS.items()
    } | {
        "extra_copy": "sum(copies - 1)",
        "conflicting_rating": f"if({has_conflict}, sum(copies) {rated_filter}, 0)",
    }
    issues_per_user = (
        interactions.groupBy(*interactions.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("user_id", "book_id")
        .agg(
            *[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in check_aggs.items()]
        )
        .groupBy("user_id")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in check_aggs])
    )
    return _aggregate_to_rows(
        issues_per_user,
        [
            f"'{name}' AS check_name, coalesce(sum({name}), 0) AS n_rows, "
            f"count_if({name} > 0 AND user_id IS NOT NULL) AS n_users"
            for name in check_aggs
        ],
    )


def find_unmatched_ids(
    interactions: DataFrame, id_map: DataFrame, side: str
) -> DataFrame:
    """Return one side's ids missing from `id_map` (`unmapped`) or `interactions` (`unused`)."""
    join_key = f"{side}_id"
    id_counts = (
        interactions.where(f"{join_key} IS NOT NULL")
        .groupBy(join_key)
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        id_counts.join(id_map, join_key, "full")
        .where("n_rows IS NULL OR external_id IS NULL")
        .selectExpr(
            f"'{side}' AS side",
            f"{join_key} AS id",
            "if(n_rows IS NULL, 'unused', 'unmapped') AS problem",
            "coalesce(n_rows, 0) AS n_rows",
            "external_id",
        )
    )


def describe_splits(splits: DataFrame) -> DataFrame:
    """Summarize each cohort and split, including counts of cold-start and leaked held-out rows."""

    def not_in_train_sql(*keys: str) -> str:
        return f"NOT bool_or(split = 'train') OVER (PARTITION BY {', '.join(keys)})"

    # The windows run over aggregates: at most two rows per pair and five per book.
    pair_stats = (
        splits.groupBy("cohort", "split", "user_id", "book_id")
        .agg(F.count("*").alias("n_rows"), F.sum("rating").alias("stars"))
        .selectExpr(
            "*",
            f"if(split = 'train' OR {not_in_train_sql('user_id', 'book_id')}, 0, n_rows) AS leaked",
        )
    )
    book_stats = (
        pair_stats.groupBy("cohort", "split", "book_id")
        .agg(*[F.sum(column).alias(column) for column in ("n_rows", "stars", "leaked")])
        .selectExpr("*", f"if({not_in_train_sql('book_id')}, n_rows, 0) AS cold")
    )
    totals = book_stats.groupBy("cohort", "split").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_books"),
        F.expr("sum(stars) / sum(n_rows) AS mean_rating"),
        F.expr("sum(cold) AS cold_rows"),
        F.expr("sum(leaked) AS leaked_rows"),
    )
    user_counts = splits.groupBy("cohort", "split").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return totals.join(user_counts, ["cohort", "split"]).select(
        "cohort",
        "split",
        "n_rows",
        "n_users",
        "n_books",
        "mean_rating",
        "cold_rows",
        "leaked_rows",
    )


def sweep_activity_thresholds(
    ratings: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count the users, rows and books retained at each minimum number of ratings per user.

    A book is retained whenever its most active rater is, so one pass covers all thresholds.
    """
    user_activity = count_ratings(ratings, "user")
    max_rater_activity = (
        join_aggregate(ratings, user_activity, "user_id")
        .groupBy("book_id")
        .agg(F.max("n_ratings").alias("n_ratings"))
    )
    activity = user_activity.selectExpr("n_ratings", "true AS is_user").unionByName(
        max_rater_activity.selectExpr("n_ratings", "false AS is_user")
    )

    def retained_rows_sql(threshold: int) -> str:
        return f"coalesce(sum(if(is_user AND n_ratings >= {threshold:d}, n_ratings, 0)), 0)"

    return _aggregate_to_rows(
        activity,
        [
            f"""{threshold} AS min_count,
                count_if(is_user AND n_ratings >= {threshold}) AS n_users,
                {retained_rows_sql(threshold)} AS n_rows,
                count_if(NOT is_user AND n_ratings >= {threshold}) AS n_books,
                try_divide({retained_rows_sql(threshold)}, {retained_rows_sql(0)}) AS row_share"""
            for threshold in thresholds
        ],
    )


def compute_sample_coverage(
    splits: DataFrame, percents: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Compute how much of each held-out split can be evaluated at each user sampling rate.

    Samples are nested, so once a sample contains training data for a book, all larger samples do.
    """
    matching_percents = f"filter(array({', '.join(map(str, percents))}), percent -> draw < percent / 100)"
    with_draws = splits.withColumn("draw", uniform_per_user("sample", seed))
    book_min_draws = materialize(
        train_rows(with_draws).groupBy("book_id").agg(F.min("draw").alias("draw"))
    )
    catalog_sizes = (
        book_min_draws.selectExpr(f"explode({matching_percents}) AS sample_percent")
        .groupBy("sample_percent")
        .agg(F.count("*").alias("n_train_books"))
    )
    held_out_counts = (
        held_out_rows(with_draws)
        .join(book_min_draws.withColumnRenamed("draw", "book_draw"), "book_id", "left")
        .selectExpr("*", f"explode({matching_percents}) AS sample_percent")
        .groupBy("sample_percent", "split", "user_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(book_draw < sample_percent / 100) AS warm"),
        )
        .groupBy("sample_percent", "split")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(*) AS n_users"),
            F.expr("sum(n - warm) AS cold_rows"),
            F.expr("count_if(warm > 0) AS n_evaluable_users"),
        )
    )
    grid = create_literal_table(
        splits.sparkSession,
        [(percent, split) for percent in percents for split in HELD_OUT_SPLITS],
        "sample_percent int, split string",
    )
    return (
        grid.join(catalog_sizes, "sample_percent", "left")
        .join(held_out_counts, ["sample_percent", "split"], "left")
        .fillna(0)
    )


def estimate_distinct(interactions: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Count rows and estimate distinct users, books and pairs for each of `STAGES`.

    Rows are grouped by stage membership, so each is added to the HyperLogLog sketches only once.
    """
    key_exprs = {
        "users": "user_id",
        "books": "book_id",
        "pairs": "xxhash64(user_id, book_id)",
    }
    stages_sql = ", ".join(f"if({stage}, '{stage}', NULL)" for stage in STAGES)
    sketches = (
        interactions.where(HAS_BOTH_IDS)
        .groupBy(
            *[F.expr(condition).alias(stage) for stage, condition in STAGES.items()]
        )
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(F.expr(key_exprs[name]), log2_registers).alias(name)
                for name in key_exprs
            ],
        )
        .withColumn("stage", F.expr(f"explode(array_compact(array({stages_sql})))"))
        .groupBy("stage")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.hll_union_agg(k).alias(k) for k in key_exprs],
        )
    )
    # Union each sketch with itself: only a union's estimate is guaranteed to be order-independent.
    estimates = sketches.selectExpr(
        "stage",
        "n_rows",
        *[
            f"hll_sketch_estimate(hll_union({name}, {name})) AS approx_{name}"
            for name in key_exprs
        ],
    )
    all_stages = create_literal_table(
        interactions.sparkSession, [(stage,) for stage in STAGES], "stage string"
    )
    return all_stages.join(estimates, "stage", "left").fillna(0)


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of user and book rating counts, with rank error up to 1 / `accuracy`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_by_side(ratings)
        .groupBy("side", "id")
        .agg(F.count("*").alias("n"))
        .groupBy("side")
        .agg(
            F.count("*").alias("n_ids"),
            F.max("n").alias("max_ratings"),
            F.percentile_approx("n", quantiles, accuracy).alias("approx_ratings"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr(
            "side", "n_ids", "max_ratings", "inline(arrays_zip(pct, approx_ratings))"
        )
        .select("side", "pct", "n_ids", "max_ratings", "approx_ratings")
    )


def _aggregate_to_rows(df: DataFrame, select_lists: Sequence[str]) -> DataFrame:
    """Return one row per list of SQL aggregates in a single pass, even if `df` is empty."""
    structs = ", ".join(f"struct({columns})" for columns in select_lists)
    return df.selectExpr(f"array({structs}) AS totals").selectExpr("inline(totals)")


def _partition_into_blocks(interactions: DataFrame) -> DataFrame:
    """Repartition so each task aggregates about one block of pairs, regardless of file split size.

    The input partition id salts the key, so a hot pair is still spread across tasks.
    """
    n_blocks = interactions.count() // task_size(
        interactions.sparkSession, "pairsPerBlock"
    )
    if n_blocks <= 1:
        return interactions
    salted = interactions.withColumn("_split", F.spark_partition_id())
    repartitioned = salted.repartition(
        min(n_blocks, MAX_TASKS), "user_id", "book_id", "_split"
    )
    return repartitioned.drop("_split")

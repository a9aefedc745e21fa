"""Profiling and data quality checks to run on the inputs and splits before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.draws import SAMPLE_PERCENTS
from shelfrank.operators import profiling
from shelfrank.plans.inputs import (
    RATED_SQL,
    SPLITS_SQL,
    user_hash_fraction_sql,
    load_id_maps,
    load_ratings,
    load_splits,
)
from shelfrank.sources.tables import read_table

ACTIVITY_THRESHOLDS = (1, 5, 10, 11, 20, 50, 100, 500)
PERCENTILES = (10, 25, 50, 75, 90, 99)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the interaction matrix's shape and density, with read, rating and review counts."""
    return profiling.profile_interactions(read_table(spark, data_dir, "interactions"))


def interaction_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with data quality issues that experiments would silently drop or train on."""
    return profiling.count_quality_issues(read_table(spark, data_dir, "interactions"))


def id_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids missing from the id maps, and map entries that no interaction references."""
    interactions = read_table(spark, data_dir, "interactions")
    user_map, book_map = load_id_maps(spark, data_dir)
    return profiling.find_unmatched_ids(interactions, user_map, "user").unionByName(
        profiling.find_unmatched_ids(interactions, book_map, "book")
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split, including cold-start rows and train pairs leaked into held-out data."""
    return profiling.describe_splits(load_splits(spark, data_dir))


def activity_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = ACTIVITY_THRESHOLDS
) -> DataFrame:
    """Count the users, ratings and books retained at each minimum ratings-per-user threshold."""
    return profiling.sweep_activity_thresholds(
        load_ratings(spark, data_dir), thresholds
    )


def downsample_coverage(
    spark: SparkSession, data_dir: str, sample_percents: Sequence[int] = SAMPLE_PERCENTS
) -> DataFrame:
    """Report how many validation and test users can still be evaluated at each sample size."""
    return profiling.compute_sample_coverage(
        load_splits(spark, data_dir), sample_percents
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, book and pair counts for shelved, read, rated and reviewed rows."""
    return profiling.estimate_distinct(read_table(spark, data_dir, "interactions"))


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of ratings per user and per book, to choose thresholds and detect skew."""
    return profiling.estimate_activity_quantiles(
        load_ratings(spark, data_dir), percentiles
    )


DATASET_PROFILE_SQL = f"""
WITH {RATED_SQL}
SELECT (SELECT count(*) FROM interactions) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
       count(DISTINCT (user_id, book_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_books, 0) AS density,
       count(*) FILTER (is_read = 1) AS n_read, count(*) FILTER (is_reviewed = 1) AS n_reviewed,
       count(*) FILTER (rating > 0) AS n_rated, avg(rating) FILTER (rating > 0) AS mean_rating,
       (SELECT count(*) FROM (SELECT 1 FROM rated GROUP BY user_id HAVING count(*) > 10))
           AS n_active_users
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL
"""

INTERACTION_QUALITY_AUDIT_SQL = """
WITH flagged AS (
    SELECT user_id, user_id IS NULL AS null_user, book_id IS NULL AS null_book,
           rating IS NULL AS null_rating, rating < 0 OR rating > 5 AS rating_out_of_range,
           coalesce(is_read, 2) NOT IN (0, 1) OR coalesce(is_reviewed, 2) NOT IN (0, 1) AS bad_flag,
           rating > 0 AND is_read = 0 AS rated_not_read,
           row_number() OVER (PARTITION BY user_id, book_id, is_read, rating, is_reviewed) > 1
               AS extra_copy,
           rating > 0 AND EXISTS (
               FROM interactions o WHERE o.user_id = i.user_id AND o.book_id = i.book_id
               AND o.rating > 0 AND o.rating <> i.rating) AS conflicting_rating
    FROM interactions i)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
        FROM flagged WHERE {name}"""
    for name in (*profiling.ROW_CHECKS, "extra_copy", "conflicting_rating")
)

ID_MAP_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{side}' AS side, {side}_id AS id, 'unmapped' AS problem, count(*) AS n_rows,
       NULL::VARCHAR AS external_id
FROM interactions ANTI JOIN {side}_id_map USING ({side}_id)
WHERE {side}_id IS NOT NULL GROUP BY {side}_id
UNION ALL
SELECT '{side}', {side}_id, 'unused', 0, external_id
FROM {side}_id_map ANTI JOIN interactions USING ({side}_id)"""
    for side in ("user", "book")
)

SPLIT_AUDIT_SQL = f"""
WITH {SPLITS_SQL}
SELECT cohort, split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books, avg(rating) AS mean_rating,
       count(*) FILTER (book_id NOT IN (SELECT book_id FROM train)) AS cold_rows,
       count(*) FILTER (split <> 'train' AND (user_id, book_id) IN (
           SELECT (user_id, book_id) FROM train)) AS leaked_rows
FROM splits GROUP BY cohort, split
"""

ACTIVITY_THRESHOLD_SWEEP_SQL = f"""
WITH {RATED_SQL}, counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM rated)
SELECT min_count, count(DISTINCT user_id) AS n_users, count(user_id) AS n_rows,
       count(DISTINCT book_id) AS n_books,
       count(user_id) / (SELECT nullif(count(*), 0) FROM rated) AS row_share
FROM unnest({list(ACTIVITY_THRESHOLDS)}) t(min_count) LEFT JOIN counted ON n >= min_count GROUP BY min_count
"""

DOWNSAMPLE_COVERAGE_SQL = f"""
WITH {SPLITS_SQL},
percents AS (SELECT unnest({list(SAMPLE_PERCENTS)}) AS sample_percent),
sampled AS (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY sample_percent, book_id) AS is_warm
    FROM splits JOIN percents ON {user_hash_fraction_sql("sample")} < sample_percent / 100),
grid AS (SELECT sample_percent, unnest(['validation', 'test']) AS split FROM percents)
SELECT sample_percent, split,
       (SELECT count(DISTINCT book_id) FROM sampled s
        WHERE s.sample_percent = grid.sample_percent AND s.split = 'train') AS n_train_books,
       count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (NOT is_warm) AS cold_rows,
       count(DISTINCT user_id) FILTER (is_warm) AS n_evaluable_users
FROM grid LEFT JOIN sampled USING (sample_percent, split) GROUP BY sample_percent, split
"""

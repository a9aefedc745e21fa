"""Jobs that clean, sample and split interactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED, cohort, is_sampled
from shelfrank.operators.dense_core import compute_k_core
from shelfrank.operators.joins import with_external_ids
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.ratings import (
    MIN_RATINGS,
    active_users,
    filter_active_users,
    filter_known_ids,
)
from shelfrank.operators.splits import mark_cold_rows, train_rows
from shelfrank.operators.updates import upserted_ratings
from shelfrank.plans.inputs import (
    RATED_SQL,
    SPLITS_SQL,
    user_hash_fraction_sql,
    find_saved_splits,
    compute_splits,
    load_id_maps,
    load_ratings,
    load_splits,
)
from shelfrank.sources.saved_splits import SplitStore
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.storage import resolve_output_folder, write_table
from shelfrank.sources.tables import query_tables, read_table, table_path

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books, avg(cnt) AS mean_user_cnt
FROM ratings JOIN active_users USING (user_id)
GROUP BY rating
"""


def active_user_ratings(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the ratings of users with enough history for training and evaluation."""
    return filter_active_users(load_ratings(spark, data_dir), min_ratings)


def users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to active users in ascending order of rating count."""
    users = materialize(active_users(load_ratings(spark, data_dir)))
    return with_row_number(users, [], ["n_ratings", "user_id"], "sort_position")


def user_cohorts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each active user's cohort and train/held-out row counts, without computing splits."""
    return (
        active_users(load_ratings(spark, data_dir))
        .withColumn("cohort", cohort(seed))
        .withColumn("held_out_rows", F.expr("if(cohort = 'train', 0, n_ratings DIV 2)"))
        .selectExpr(
            "user_id",
            "cohort",
            "n_ratings - held_out_rows AS train_rows",
            "held_out_rows",
        )
    )


def sample_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Write a downsampled `interactions` table containing all rows for a sample of users.

    `in_one_percent` flags the rows that also belong to the nested 1% user sample.
    """
    sample = (
        read_table(spark, data_dir, "interactions")
        .where(is_sampled(fraction, seed))
        .withColumn("in_one_percent", is_sampled(0.01, seed))
    )
    output_path = resolve_output_folder(spark, output_dir, "sample_users")
    return write_table(sample, table_path(output_path, "interactions"))


def split_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split active users' ratings deterministically and save them as a version of `splits`.

    Splits saved to `data_dir` are reused by later jobs on that directory as long as the ratings
    are unchanged.
    """
    store = SplitStore(
        spark, resolve_output_folder(spark, output_dir, "split_interactions")
    )
    return store.add(*compute_splits(spark, data_dir, 1.0, seed)).rows


def downsample_and_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Save splits of a user sample for prototyping, flagging cold-start (unscorable) rows."""
    split_args = spark, data_dir, fraction, seed
    splits, provenance = find_saved_splits(*split_args) or compute_splits(*split_args)
    store = SplitStore(
        spark, resolve_output_folder(spark, output_dir, "downsample_and_split")
    )
    with scratch_scope():
        return store.add(mark_cold_rows(materialize(splits)), provenance).rows


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's ratings whose user and book both appear in the train split."""
    feed_ratings = (
        upserted_ratings(read_table(spark, data_dir, "interaction_updates"))
        .select("update_id", "user_id", "book_id", "rating")
        .distinct()
    )
    return filter_known_ids(feed_ratings, train_rows(load_splits(spark, data_dir)))


def dense_core_filter(
    spark: SparkSession, data_dir: str, degree_threshold: int = MIN_RATINGS
) -> DataFrame:
    """Return the k-core of rated pairs, where all user and book degrees exceed the threshold."""
    pairs = (
        load_ratings(spark, data_dir)
        .groupBy("user_id", "book_id")
        .agg(F.count("*").alias("n_rows"), F.avg("rating").alias("mean_rating"))
    )
    return compute_k_core(pairs, degree_threshold)


def attach_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add alphanumeric user and book ids to all interactions, for joining with external data."""
    interactions = read_table(spark, data_dir, "interactions")
    return with_external_ids(interactions, *load_id_maps(spark, data_dir))


def sql_over_named_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = RATING_DISTRIBUTION,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ad hoc SQL over intermediate tables. The default query returns the rating distribution.

    `ratings(user_id, book_id, rating)` and `active_users(user_id, cnt)` are always available, and
    `tables` registers additional tables by name.
    """
    ratings = load_ratings(spark, data_dir)
    # Materialize the counts so that Spark's skew join handling can split hot users' partitions.
    users = materialize(active_users(ratings).withColumnRenamed("n_ratings", "cnt"))
    named_tables = {"ratings": ratings, "active_users": users, **(tables or {})}
    return query_tables(spark, statement, named_tables)


_ACTIVE_USERS_SQL = f"""{RATED_SQL},
active_users AS (SELECT user_id, count(*) AS cnt FROM rated GROUP BY ALL HAVING cnt > 10)"""

ACTIVE_USER_RATINGS_SQL = f"""
WITH {_ACTIVE_USERS_SQL} SELECT rated.* FROM rated JOIN active_users USING (user_id)
"""

USERS_BY_ACTIVITY_SQL = f"""
WITH {_ACTIVE_USERS_SQL}
SELECT user_id, cnt AS n_ratings, row_number() OVER (ORDER BY cnt, user_id) AS sort_position
FROM active_users
"""

USER_COHORTS_SQL = f"""
WITH {SPLITS_SQL}
SELECT user_id, cohort, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split <> 'train') AS held_out_rows
FROM splits GROUP BY ALL
"""

SAMPLE_USERS_SQL = f"""
SELECT *, {user_hash_fraction_sql("sample")} < 0.01 AS in_one_percent
FROM interactions WHERE {user_hash_fraction_sql("sample")} < 0.2
"""

SPLIT_INTERACTIONS_SQL = f"WITH {SPLITS_SQL} SELECT * FROM splits"

DOWNSAMPLE_AND_SPLIT_SQL = f"""
WITH {SPLITS_SQL}, sampled AS (SELECT * FROM splits WHERE {user_hash_fraction_sql("sample")} < 0.2)
SELECT *, book_id NOT IN (SELECT book_id FROM sampled WHERE split = 'train') AS is_cold
FROM sampled
"""

DROP_COLD_START_SQL = f"""
WITH {SPLITS_SQL}
SELECT DISTINCT update_id, user_id, book_id, rating FROM interaction_updates
WHERE change_type = 'upsert' AND rating > 0
  AND user_id IN (SELECT user_id FROM train) AND book_id IN (SELECT book_id FROM train)
"""

DENSE_CORE_FILTER_SQL = f"""
WITH RECURSIVE {RATED_SQL},
peeled AS (
    SELECT 0 AS pass, user_id, book_id, count(*) AS n_rows, avg(rating) AS mean_rating,
           false AS is_stable
    FROM rated GROUP BY user_id, book_id
    UNION ALL
    SELECT pass + 1, user_id, book_id, n_rows, mean_rating, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) > 10
                    AND count(*) OVER (PARTITION BY book_id) > 10 AS stays
          FROM peeled WHERE NOT is_stable)
    QUALIFY stays)
SELECT user_id, book_id, n_rows, mean_rating FROM peeled WHERE is_stable
"""

ATTACH_EXTERNAL_IDS_SQL = """
SELECT i.*, u.external_id AS user_external_id, b.external_id AS book_external_id
FROM interactions i
LEFT JOIN user_id_map u ON u.user_id = i.user_id
LEFT JOIN book_id_map b ON b.book_id = i.book_id
"""

SQL_OVER_NAMED_TABLES_SQL = f"""
WITH {_ACTIVE_USERS_SQL}, ratings AS (SELECT * FROM rated) {RATING_DISTRIBUTION}
"""

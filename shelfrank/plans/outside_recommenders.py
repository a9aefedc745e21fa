"""Jobs that evaluate ranked lists from external recommenders for a panel of users."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.outside_lists import (
    compute_exposure,
    build_leaderboard,
    score_lists,
)
from shelfrank.plans.inputs import RATED_SQL, ideal_dcg_sql, load_ratings
from shelfrank.sources.tables import read_table


def ranked_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, precision and NDCG per list, against its user's rated books."""
    ranked_lists = read_table(spark, data_dir, "ranked_lists").drop("recommender")
    return score_lists(ranked_lists, load_ratings(spark, data_dir)).drop("user_id")


def recommender_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ranking metrics per recommender, weighting all users equally."""
    return build_leaderboard(
        read_table(spark, data_dir, "ranked_lists"), load_ratings(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue coverage, popularity bias and the Gini coefficient per recommender."""
    return compute_exposure(
        read_table(spark, data_dir, "ranked_lists"), load_ratings(spark, data_dir)
    )


RANKED_LIST_METRICS_SQL = f"""
WITH {RATED_SQL},
entries AS (
    SELECT list_id, user_id, unnest(recommendations) AS book_id,
           generate_subscripts(recommendations, 1) AS j
    FROM ranked_lists),
hits AS (
    SELECT list_id, j, row_number() OVER (PARTITION BY list_id ORDER BY j) AS hits
    FROM entries SEMI JOIN rated USING (user_id, book_id)),
sizes AS (
    SELECT list_id, (SELECT count(DISTINCT book_id) FROM rated WHERE user_id = l.user_id) AS n
    FROM ranked_lists l)
SELECT list_id, n AS n_relevant, count(j) AS n_hits,
       coalesce(sum(hits / j) / n, 0) AS average_precision,
       count(*) FILTER (j <= 10) / 10 AS precision_at_10,
       count(*) FILTER (j <= 100) / 100 AS precision_at_100,
       count(*) FILTER (j <= 500) / 500 AS precision_at_500,
       coalesce(sum(1 / log2(j + 1)) FILTER (j <= 100) / {ideal_dcg_sql("n", 100)}, 0)
           AS ndcg_at_100
FROM sizes LEFT JOIN hits USING (list_id) GROUP BY list_id, n
"""

RECOMMENDER_LEADERBOARD_SQL = f"""
SELECT recommender, sum(n_lists)::BIGINT AS n_lists, count(*) AS n_users, avg(ap) AS mean_ap,
       avg(p) AS precision_at_100, avg(ndcg) AS ndcg_at_100
FROM (SELECT recommender, count(*) AS n_lists, avg(average_precision) AS ap,
             avg(precision_at_100) AS p, avg(ndcg_at_100) AS ndcg
      FROM ({RANKED_LIST_METRICS_SQL}) JOIN ranked_lists USING (list_id)
      WHERE user_id IS NOT NULL GROUP BY recommender, user_id)
GROUP BY recommender
"""

RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {RATED_SQL},
books AS (SELECT book_id, count(*) AS popularity FROM rated GROUP BY ALL),
entries AS (SELECT recommender, unnest(recommendations) AS book_id FROM ranked_lists),
counts AS (
    SELECT r.recommender, b.book_id, popularity, count(e.book_id) AS x
    FROM (SELECT DISTINCT recommender FROM ranked_lists) r LEFT JOIN books b ON true
    LEFT JOIN entries e ON e.recommender = r.recommender AND e.book_id = b.book_id
    GROUP BY ALL),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY recommender ORDER BY x) AS i,
           (SELECT nullif(count(*), 0) FROM books) AS n
    FROM counts)
SELECT recommender, sum(x)::BIGINT AS n_slots, count(*) FILTER (x > 0) AS n_books,
       n_books / n AS coverage, sum(x * popularity) / nullif(n_slots, 0) AS mean_popularity,
       sum((2 * i - n - 1) * x) / nullif(n * n_slots, 0) AS gini
FROM ordered GROUP BY recommender, n
"""

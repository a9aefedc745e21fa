"""Jobs that score and rank observed user-book pairs with a stored model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.draws import SEED
from shelfrank.operators.evaluation import (
    HELD_OUT_CUTOFFS,
    HeldOutEvaluation,
    error_by_history,
    rating_error,
)
from shelfrank.operators.ranking import (
    LIST_LENGTH,
    collect_top_k_lists,
    top_k_with_positions,
)
from shelfrank.operators.ratings import collapse_duplicates
from shelfrank.operators.splits import held_out_rows, train_rows
from shelfrank.plans.inputs import (
    RATED_SQL,
    SCORE_SQL,
    SPLITS_SQL,
    ideal_dcg_sql,
    load_model,
    load_ratings,
    load_splits,
)
from shelfrank.sources.storage import append_report
from shelfrank.sources.tables import read_table


def score_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a rating for every interaction whose user and book are both in the model."""
    pairs = read_table(spark, data_dir, "interactions").select(
        "user_id", "book_id", "rating"
    )
    return load_model(spark, data_dir, model_dir).score(
        pairs, "prediction", is_scan=True
    )


def rmse_by_split(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split_seed: int = SEED,
) -> DataFrame:
    """Compute RMSE per split for the model and for a baseline that predicts the training mean."""
    model = load_model(spark, data_dir, model_dir, split_seed)
    splits = load_splits(spark, data_dir, seed=split_seed)
    return rating_error(model, splits, train_rows(splits))


def error_by_activity(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split_seed: int = SEED,
) -> DataFrame:
    """Compute held-out error, binned by the number of training ratings per user and per book."""
    model = load_model(spark, data_dir, model_dir, split_seed)
    return error_by_history(model, load_splits(spark, data_dir, seed=split_seed))


def actual_top_books(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's ground truth: an array of their `k` top-rated books, including ties."""
    top_k_lists = collect_top_k_lists(load_ratings(spark, data_dir), "rating", k)
    return top_k_lists.withColumnRenamed("lowest", "lowest_rating")


def predicted_top_books(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = LIST_LENGTH,
    keep_ties: bool = True,
) -> DataFrame:
    """Rank each user's rated books by predicted score and return the top `k`."""
    ratings = collapse_duplicates(load_ratings(spark, data_dir))
    scored = load_model(spark, data_dir, model_dir).score(ratings)
    return top_k_with_positions(scored, "score", k, keep_ties).selectExpr(
        "user_id", "list_position", "book_id", "score", "rank AS score_rank"
    )


def heldout_ranking_report(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    results_dir: str | None = None,
    cutoffs: Sequence[int] = HELD_OUT_CUTOFFS,
    split_seed: int = SEED,
) -> DataFrame:
    """Compute held-out RMSE, MAP, precision and NDCG, and append the report to `results_dir`."""
    report = _build_evaluation(spark, data_dir, model_dir, cutoffs, split_seed).report()
    return append_report(report, results_dir, "heldout_ranking_report")


def heldout_metrics_per_user(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoffs: Sequence[int] = HELD_OUT_CUTOFFS,
    split_seed: int = SEED,
) -> DataFrame:
    """Compute `heldout_ranking_report` metrics per user, to find where the model underperforms."""
    return _build_evaluation(spark, data_dir, model_dir, cutoffs, split_seed).per_user()


def _build_evaluation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    cutoffs: Sequence[int],
    seed: int,
) -> HeldOutEvaluation:
    model = load_model(spark, data_dir, model_dir, seed)
    held_out = held_out_rows(load_splits(spark, data_dir, seed=seed, read_once=True))
    return HeldOutEvaluation(model, held_out, cutoffs=cutoffs)


def _scored_sql(table_name: str) -> str:
    return f"""scored AS (
    SELECT r.*, {SCORE_SQL} AS score
    FROM {table_name} r
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN book_factors b USING (book_id))"""


SCORE_PAIRS_SQL = f"""
WITH {_scored_sql("interactions")}
SELECT user_id, book_id, rating, score AS prediction FROM scored WHERE score IS NOT NULL
"""

RMSE_BY_SPLIT_SQL = f"""
WITH {SPLITS_SQL}, {_scored_sql("splits")}
SELECT split, count(*) AS n_rows, count(score) AS scored_rows,
       sqrt(avg((rating - score) ** 2)) AS rmse,
       sqrt(avg((rating - (SELECT avg(rating) FROM train)) ** 2) FILTER (score IS NOT NULL))
           AS baseline_rmse
FROM scored GROUP BY split
"""

ERROR_BY_ACTIVITY_SQL = f"""
WITH {SPLITS_SQL}, {_scored_sql("held_out")},
users AS (SELECT user_id, count(*) AS n FROM train GROUP BY ALL),
books AS (SELECT book_id, count(*) AS n FROM train GROUP BY ALL)
SELECT list_max([x FOR x IN [0, 1, 10, 100, 1000] IF x <= coalesce(users.n, 0)]) AS user_band,
       list_max([x FOR x IN [0, 1, 10, 100, 1000] IF x <= coalesce(books.n, 0)]) AS book_band,
       count(*) AS n_rows, count(score) AS scored_rows, avg(score - rating) AS mean_error,
       sqrt(avg((score - rating) ** 2)) AS rmse
FROM scored LEFT JOIN users USING (user_id) LEFT JOIN books USING (book_id) GROUP BY ALL
"""

ACTUAL_TOP_BOOKS_SQL = f"""
WITH {RATED_SQL}
SELECT user_id, list(book_id ORDER BY rating DESC, book_id) AS book_ids, count(*) AS n_listed,
       min(rating) AS lowest_rating
FROM (SELECT * FROM rated QUALIFY rank() OVER (PARTITION BY user_id ORDER BY rating DESC) <= 500)
GROUP BY user_id
"""

PREDICTED_TOP_BOOKS_SQL = f"""
WITH {RATED_SQL}, {_scored_sql("rated")}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS list_position,
       book_id, score, rank() OVER (PARTITION BY user_id ORDER BY score DESC) AS score_rank
FROM scored WHERE score IS NOT NULL QUALIFY score_rank <= 500
"""

_PER_USER_SQL = f"""{SPLITS_SQL}, {_scored_sql("held_out")},
relevant AS (
    SELECT DISTINCT user_id, book_id, 1 AS hit FROM held_out
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY rating DESC) <= 500),
sizes AS (SELECT user_id, count(*) AS n FROM relevant GROUP BY ALL),
listed AS (
    SELECT split, user_id, coalesce(hit, 0) AS hit, count(*) OVER so_far AS j,
           count(hit) OVER so_far AS hits
    FROM scored LEFT JOIN relevant USING (user_id, book_id) WHERE score IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY score DESC, book_id ROWS UNBOUNDED PRECEDING)
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY score DESC) <= 500),
per_user AS (
    SELECT split, user_id, n, sum(hit * hits / j) / n AS ap, sum(hit) FILTER (j <= 100) / 100 AS p,
           sum(hit / log2(j + 1)) FILTER (j <= 100) / {ideal_dcg_sql("n", 100)} AS ndcg
    FROM listed JOIN sizes USING (user_id) GROUP BY split, user_id, n)"""

_ERRORS_SQL = "count(score) AS scored_rows, sqrt(avg((rating - score) ** 2)) AS rmse"

HELDOUT_RANKING_REPORT_SQL = f"""
WITH {_PER_USER_SQL}, errors AS (SELECT split, {_ERRORS_SQL} FROM scored GROUP BY split)
SELECT split, scored_rows, count(*) AS n_users, rmse, avg(ap) AS mean_ap,
       avg(p) AS precision_at_100, avg(ndcg) AS ndcg_at_100
FROM per_user JOIN errors USING (split) GROUP BY ALL
"""

HELDOUT_METRICS_PER_USER_SQL = f"""
WITH {_PER_USER_SQL}, errors AS (SELECT user_id, {_ERRORS_SQL} FROM scored GROUP BY user_id)
SELECT user_id, split, scored_rows, rmse, n AS n_relevant, ap AS average_precision,
       p AS precision_at_100, ndcg AS ndcg_at_100
FROM per_user JOIN errors USING (user_id)
"""

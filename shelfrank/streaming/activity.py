"""Streaming metrics over the ratings in the change feed.

Streaming state is used for deduplication. Each micro-batch is then merged into a stored table with
one row per user, day or list position, so no batch rescans the feed's history. No watermark is set
because ratings must be counted no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import cohort
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.ratings import MIN_RATINGS
from shelfrank.operators.updates import PAIR_KEYS, timestamped_ratings
from shelfrank.plans.inputs import COHORT_SQL, SCORE_SQL, load_model
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import resolve_output_folder
from shelfrank.streaming.keyed_table import KeyedTable
from shelfrank.streaming.runner import deduplicate_stream, for_each_batch, read_stream

_DAILY_SUMS = ("n_ratings", "n_late", "scored_rows", "squared_error")


def active_users_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_active_users` in `folder`."""
    schema = "user_id bigint, n_books bigint, active_on date, cohort string"
    return KeyedTable(spark, f"{folder}/active_users", schema, ["user_id"])


def daily_error_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_daily_rmse` in `folder`."""
    schema = (
        "change_date date, n_ratings bigint, n_late bigint, scored_rows bigint, "
        "squared_error double, rmse double"
    )
    return KeyedTable(spark, f"{folder}/daily_error", schema, ["change_date"])


def weekly_top_books_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_weekly_top_books` in `folder`."""
    schema = "week_start date, list_position int, book_id bigint, n_users bigint"
    return KeyedTable(
        spark, f"{folder}/weekly_top_books", schema, ["week_start", "list_position"]
    )


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect when a user has rated enough distinct books to enter the experiment.

    The activation date depends only on a user's earliest `MIN_RATINGS` books, so only those and a
    running count are stored.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_active_users")
    output_table = active_users_table(spark, folder)
    progress_table = KeyedTable(
        spark,
        f"{folder}/rating_progress",
        "user_id bigint, n_books bigint, "
        "earliest array<struct<changed_at timestamp_ntz, book_id bigint>>",
        ["user_id"],
    )

    def upsert_active_users(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df, session=spark)
        previous_progress = progress_table.read(
            batch_id, only=batch_events.select("user_id").distinct()
        )
        updated_progress = progress_table.commit(
            _update_user_progress(previous_progress, batch_events), batch_id
        )
        active_users = updated_progress.where(
            F.col("n_books") >= MIN_RATINGS
        ).withColumns(
            {
                "active_on": F.expr("date(array_max(earliest.changed_at))"),
                "cohort": cohort(),
            }
        )
        output_table.commit(active_users, batch_id)

    feed = read_stream(spark, data_dir, "interaction_updates", files_per_batch)
    ratings = timestamped_ratings(feed).select(*PAIR_KEYS, "changed_at")
    new_pairs = deduplicate_stream(ratings.select(*PAIR_KEYS)).withColumn(
        "n_books", F.lit(1)
    )
    events = ratings.unionByName(new_pairs, allowMissingColumns=True)
    for_each_batch(events, upsert_active_users, folder, interval)
    return output_table.read()


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming ratings with the saved model and track its daily RMSE and coverage."""
    folder = resolve_output_folder(spark, output_dir, "stream_daily_rmse")
    model = load_model(spark, data_dir, model_dir)
    output_table = daily_error_table(spark, folder)

    def upsert_daily_metrics(batch_df: DataFrame, batch_id: int) -> None:
        # Score as a batch query in the job's own session, where Spark can split skewed join
        # partitions caused by hot user keys.
        scored = model.score(materialize(batch_df, session=spark), keep_unknown=True)
        row_metrics = scored.selectExpr(
            "date(changed_at) AS change_date",
            "1 AS n_ratings",
            "int(logged_at > changed_at + INTERVAL 24 HOURS) AS n_late",
            "int(score IS NOT NULL) AS scored_rows",
            "pow(rating - score, 2) AS squared_error",
        )
        daily_totals = (
            row_metrics.unionByName(output_table.read(batch_id).drop("rmse"))
            .groupBy("change_date")
            .agg(*[F.sum(name).alias(name) for name in _DAILY_SUMS])
        )
        output_table.commit(
            daily_totals.selectExpr(
                "*", "sqrt(try_divide(squared_error, scored_rows)) AS rmse"
            ),
            batch_id,
        )

    feed = read_stream(spark, data_dir, "interaction_updates", files_per_batch)
    ratings = timestamped_ratings(feed).select(
        "update_id", *PAIR_KEYS, "rating", "changed_at", "logged_at"
    )
    for_each_batch(
        deduplicate_stream(ratings, ["update_id"]),
        upsert_daily_metrics,
        folder,
        interval,
    )
    return output_table.read().drop("squared_error")


def stream_weekly_top_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    k: int = 100,
) -> DataFrame:
    """Maintain the top `k` books per week, ranked by number of distinct raters.

    Counts never decrease, so only the previous top `k` and books with updated counts are reranked.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_top_books")
    output_table = weekly_top_books_table(spark, folder)

    def upsert_top_books(batch_df: DataFrame, batch_id: int) -> None:
        candidates = (
            batch_df.unionByName(output_table.read(batch_id).drop("list_position"))
            .groupBy("week_start", "book_id")
            .agg(F.max("n_users").alias("n_users"))
        )
        output_table.commit(
            top_k_per_group(candidates, ["week_start"], "n_users DESC, book_id", k),
            batch_id,
        )

    feed = read_stream(spark, data_dir, "interaction_updates", files_per_batch)
    weekly_pairs = timestamped_ratings(feed).selectExpr(
        "trunc(date(changed_at), 'week') AS week_start", *PAIR_KEYS
    )
    counts = (
        deduplicate_stream(weekly_pairs)
        .groupBy("week_start", "book_id")
        .agg(F.count("*").alias("n_users"))
    )
    for_each_batch(counts, upsert_top_books, folder, interval)
    return output_table.read()


def _update_user_progress(previous_progress: DataFrame, events: DataFrame) -> DataFrame:
    """Merge `events` into `previous_progress` to get each user's book count and earliest books.

    An event is either a rating (`changed_at` is set) or the first occurrence of a user-book pair
    (`n_books` is 1).
    """
    counts = (
        events.select("user_id", "n_books")
        .unionByName(previous_progress.drop("earliest"))
        .groupBy("user_id")
        .agg(F.sum("n_books").alias("n_books"))
    )
    first_rated = (
        events.where("changed_at IS NOT NULL")
        .drop("n_books")
        .unionByName(previous_progress.selectExpr("user_id", "inline(earliest)"))
        .groupBy(*PAIR_KEYS)
        .agg(F.min("changed_at").alias("changed_at"))
    )
    earliest_books = (
        top_k_per_group(first_rated, ["user_id"], "changed_at, book_id", MIN_RATINGS)
        .groupBy("user_id")
        .agg(F.expr("collect_list(struct(changed_at, book_id)) AS earliest"))
    )
    return counts.join(earliest_books, "user_id")


_FEED_RATINGS_SQL = """ratings AS (
    SELECT DISTINCT * FROM interaction_updates
    WHERE change_type = 'upsert' AND user_id IS NOT NULL AND book_id IS NOT NULL
      AND changed_at IS NOT NULL AND rating > 0)"""

STREAM_ACTIVE_USERS_SQL = f"""
WITH {_FEED_RATINGS_SQL}
SELECT user_id, count(*) AS n_books, list(first_rated ORDER BY first_rated)[11]::DATE AS active_on,
       {COHORT_SQL} AS cohort
FROM (SELECT user_id, min(changed_at) AS first_rated FROM ratings GROUP BY user_id, book_id)
GROUP BY user_id HAVING n_books > 10
"""

STREAM_DAILY_RMSE_SQL = f"""
WITH {_FEED_RATINGS_SQL}
SELECT changed_at::DATE AS change_date, count(*) AS n_ratings,
       count(*) FILTER (logged_at > changed_at + INTERVAL 24 HOURS) AS n_late,
       count({SCORE_SQL}) AS scored_rows, sqrt(avg((rating - {SCORE_SQL}) ** 2)) AS rmse
FROM ratings LEFT JOIN user_factors u USING (user_id) LEFT JOIN book_factors b USING (book_id)
GROUP BY ALL
"""

STREAM_WEEKLY_TOP_BOOKS_SQL = f"""
WITH {_FEED_RATINGS_SQL}
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, book_id)::INT
           AS list_position,
       book_id, n_users
FROM (SELECT date_trunc('week', changed_at)::DATE AS week_start, book_id,
             count(DISTINCT user_id) AS n_users
      FROM ratings GROUP BY ALL)
QUALIFY list_position <= 100
"""

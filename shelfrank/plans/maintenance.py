"""Jobs that update stored tables and models from the interaction change feed."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED
from shelfrank.functions.metrics import rmse
from shelfrank.operators import als
from shelfrank.operators.model import MODEL_TABLES, FactorModel
from shelfrank.operators.ratings import filter_active_users, select_ratings
from shelfrank.operators.splits import split_ratings
from shelfrank.operators.updates import (
    PAIR_KEYS,
    apply_changes,
    count_differences,
    invalid_updates,
    get_latest_changes,
    timestamped_ratings,
)
from shelfrank.plans.inputs import load_model, splits_sql
from shelfrank.session import map_concurrently
from shelfrank.sources.saved_splits import SplitProvenance, SplitStore
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.storage import (
    VersionedTable,
    append_report,
    exists,
    fingerprint,
    resolve_output_folder,
    pin_settings,
    write_once,
)
from shelfrank.sources.tables import read_table, create_literal_table, table_path

_DECISION = (
    "cutoff string, scored_rows bigint, stored_rmse double, new_rmse double, is_promoted boolean, "
    "published_dir string"
)


def merge_interaction_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new `interactions` table with the change feed's upserts and deletes applied.

    Invalid updates are written to the `quarantine` table. A rerun with the same `output_dir` writes
    only the tables that the previous run did not complete.
    """
    output_path = resolve_output_folder(spark, output_dir, "merge_interaction_updates")
    interactions = read_table(spark, data_dir, "interactions")
    updates = read_table(spark, data_dir, "interaction_updates")
    pin_settings(
        spark,
        output_path,
        data=map_concurrently(spark, fingerprint, (interactions, updates)),
    )
    write_once(invalid_updates(updates), table_path(output_path, "quarantine"))
    merged = apply_changes(interactions, get_latest_changes(updates))
    return write_once(merged, table_path(output_path, "interactions"))


def refresh_saved_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Save a new version of `splits` with the change feed applied, and return the differences.

    Starts from the latest unsampled splits of these interactions in `output_dir`, creating them
    first if none exist. A user's splits depend only on their own rows, so only changed users are
    recomputed. The feed must contain all changes since the interactions snapshot was taken.
    """
    interactions = read_table(spark, data_dir, "interactions")
    updates = read_table(spark, data_dir, "interaction_updates")
    ratings = select_ratings(interactions)
    provenance = SplitProvenance(
        seed, 1.0, *map_concurrently(spark, fingerprint, (ratings, updates))
    )
    store = SplitStore(
        spark, resolve_output_folder(spark, output_dir, "refresh_saved_splits")
    )
    existing = store.find(seed, 1.0, provenance.ratings)
    old_splits, _ = existing or store.add(
        split_ratings(ratings, seed=seed), provenance._replace(feed=None)
    )

    changes = materialize(get_latest_changes(updates))
    changed_users = materialize(changes.select("user_id").distinct())
    merged = apply_changes(
        interactions.join(changed_users, "user_id", "left_semi"), changes
    )
    recomputed_splits = split_ratings(materialize(select_ratings(merged)), seed=seed)
    unchanged_splits = old_splits.join(changed_users, "user_id", "left_anti")
    new_splits, _ = store.add(
        unchanged_splits.unionByName(recomputed_splits), provenance
    )

    before, after = (
        splits.join(changed_users, "user_id", "left_semi").select(
            "user_id", "book_id", "rating", "split"
        )
        for splits in (old_splits, new_splits)
    )
    return count_differences(before, after)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-04-21",
    model_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Retrain on data as of `cutoff`, and promote the new model if it lowers RMSE on later ratings.

    `cutoff` is an ISO date or timestamp, in UTC unless it specifies a time zone, and is compared
    with each update's `logged_at`. Each run saves the new model as a version of `retrained` and the
    selected model as a version of `published`; see `published_model_dir`. The promotion decision is
    appended to the report in `results_dir`. Returns every later rating with both predictions.
    """
    output_path = resolve_output_folder(spark, output_dir, "retrain_and_promote")
    updates = read_table(spark, data_dir, "interaction_updates")
    is_before_cutoff = F.col("logged_at") < _utc_timestamp_literal(cutoff)
    retrained_versions = VersionedTable(spark, f"{output_path}/retrained")
    version = max(retrained_versions.numbers(), default=0) + 1
    with scratch_scope():
        changes = get_latest_changes(updates.where(is_before_cutoff))
        snapshot = apply_changes(read_table(spark, data_dir, "interactions"), changes)
        fitted_model = als.fit(
            filter_active_users(materialize(select_ratings(snapshot)))
        )
        new_model = fitted_model.save(retrained_versions.path_of(version))

    stored_model = load_model(spark, data_dir, model_dir)
    eval_ratings = (
        timestamped_ratings(updates.where(~is_before_cutoff))
        .select("update_id", *PAIR_KEYS, "rating")
        .distinct()
    )
    predictions, n_scored, stored_rmse, new_rmse = _compare_model_predictions(
        stored_model, new_model, eval_ratings
    )
    is_promoted = n_scored > 0 and new_rmse < stored_rmse
    published_dir = VersionedTable(spark, f"{output_path}/published").path_of(version)
    (new_model if is_promoted else stored_model).save(published_dir)
    decision = cutoff, n_scored, stored_rmse, new_rmse, is_promoted, published_dir
    report = create_literal_table(spark, [decision], _DECISION)
    append_report(report, results_dir or output_dir, "retrain_and_promote")
    return predictions.withColumn("is_promoted", F.lit(is_promoted))


def published_model_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest complete model published by `retrain_and_promote`."""
    versions = VersionedTable(spark, f"{output_dir}/published")
    for version_dir in map(versions.path_of, reversed(versions.numbers())):
        if all(exists(spark, table_path(version_dir, name)) for name in MODEL_TABLES):
            return version_dir
    raise FileNotFoundError(f"no model is published in {output_dir}")


def _utc_timestamp_literal(text: str) -> Column:
    timestamp = datetime.fromisoformat(text)
    utc_timestamp = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(utc_timestamp.isoformat()).cast("timestamp_ntz")


def _compare_model_predictions(
    stored_model: FactorModel, new_model: FactorModel, ratings: DataFrame
) -> tuple:
    """Return the predictions, the count of rows both models scored, and each one's RMSE on them."""
    stored_predictions = stored_model.score(
        ratings, "stored_prediction", keep_unknown=True
    )
    predictions = materialize(
        new_model.score(stored_predictions, "new_prediction", keep_unknown=True)
    )
    scored_by_both = predictions.where(
        "stored_prediction IS NOT NULL AND new_prediction IS NOT NULL"
    )
    metrics = scored_by_both.agg(
        F.count("*"), rmse("stored_prediction"), rmse("new_prediction")
    )
    return predictions, *metrics.first()


LATEST_CHANGES_SQL = """latest AS (
    SELECT * FROM interaction_updates
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND changed_at IS NOT NULL
      AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

MERGED_SQL = f"""{LATEST_CHANGES_SQL},
merged AS (
    SELECT *, NULL::BIGINT AS update_id FROM interactions ANTI JOIN latest USING (user_id, book_id)
    UNION ALL
    SELECT user_id, book_id, is_read, rating, is_reviewed, update_id
    FROM latest WHERE change_type = 'upsert')"""

MERGE_INTERACTION_UPDATES_SQL = f"WITH {MERGED_SQL} SELECT * FROM merged"

REFRESH_SAVED_SPLITS_SQL = f"""
WITH {MERGED_SQL},
before AS (SELECT user_id, book_id, rating, split, count(*) AS n
           FROM ({splits_sql("interactions")}) GROUP BY ALL),
after AS (SELECT user_id, book_id, rating, split, count(*) AS n
          FROM ({splits_sql("merged")}) GROUP BY ALL)
SELECT user_id, book_id, rating, split,
       coalesce(before.n, 0) AS old_rows, coalesce(after.n, 0) AS new_rows
FROM before FULL JOIN after USING (user_id, book_id, rating, split)
WHERE before.n IS DISTINCT FROM after.n
"""

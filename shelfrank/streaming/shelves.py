"""Incremental updates to user shelves and the recommendations that depend on them.

No watermark is set because updates must be processed no matter how late they arrive. A deleted
user-book pair stays in the streaming state as a tombstone, so an older upsert cannot restore it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.catalog import Recommender
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.ratings import distinct_pairs
from shelfrank.operators.updates import PAIR_KEYS, get_latest_changes
from shelfrank.plans.inputs import SCORE_SQL, load_model
from shelfrank.plans.maintenance import LATEST_CHANGES_SQL, MERGED_SQL
from shelfrank.sources.buckets import BucketSpec
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import (
    resolve_output_folder,
    read_table_metadata,
    write_table,
)
from shelfrank.sources.tables import read_table, table_path
from shelfrank.streaming.keyed_table import KeyedTable
from shelfrank.streaming.runner import for_each_batch, read_stream


def latest_interactions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_latest_interactions` in `folder`."""
    schema = "user_id bigint, book_id bigint, update_id bigint, is_read int, rating int, is_reviewed int"
    return KeyedTable(spark, f"{folder}/latest_interactions", schema, PAIR_KEYS)


def recommendations_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_refresh_recommendations`: one `entries` array per user."""
    entry_type = "struct<list_position int, book_id bigint, score double>"
    schema = f"user_id bigint, entries array<{entry_type}>"
    return KeyedTable(spark, f"{folder}/recommendations", schema, ["user_id"])


def stream_latest_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest record per user-book pair, handling late data, duplicates and deletes."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_interactions")
    output_table = latest_interactions_table(spark, folder)
    feed = read_stream(spark, data_dir, "interaction_updates", files_per_batch)
    for_each_batch(get_latest_changes(feed), output_table.commit, folder, interval)
    return output_table.read()


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Recompute a user's top `k` unshelved books whenever their shelf changes.

    The catalog is indexed once at each startup. The first run saves the initial shelves to
    `output_dir`, bucketed by user, so each batch reads only the shelves of the affected users.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_refresh_recommendations")
    model = load_model(spark, data_dir, model_dir)
    recommender = Recommender(model)
    bucket_spec, initial_shelves = _initialize_shelves(spark, data_dir, folder)
    overrides_table = KeyedTable(
        spark,
        f"{folder}/shelf_changes",
        "user_id bigint, book_id bigint, shelved boolean",
        PAIR_KEYS,
    )
    output_table = recommendations_table(spark, folder)

    def upsert_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        changes = overrides_table.commit(
            batch_df.selectExpr(*PAIR_KEYS, "NOT is_deleted AS shelved"), batch_id
        )
        users = materialize(model.only("user", changes).users)
        changed_pairs = overrides_table.read(only=users)
        unchanged_pairs = join_aggregate(
            bucket_spec.rows_for(initial_shelves, users),
            changed_pairs,
            PAIR_KEYS,
            "left_anti",
        )
        shelves = unchanged_pairs.unionByName(
            changed_pairs.where("shelved").select(*PAIR_KEYS)
        )
        recommendations = recommender.recommend(users, k, exclude=shelves)
        entries = F.expr(
            "sort_array(collect_list(struct(list_position, book_id, score)))"
        )
        entries_by_user = recommendations.groupBy("user_id").agg(
            entries.alias("entries")
        )
        output_table.commit(users.join(entries_by_user, "user_id", "left"), batch_id)

    feed = read_stream(spark, data_dir, "interaction_updates", files_per_batch)
    for_each_batch(get_latest_changes(feed), upsert_recommendations, folder, interval)
    return output_table.read().selectExpr("user_id", "inline(entries)")


def _initialize_shelves(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[BucketSpec, DataFrame]:
    name, keys = "initial_shelves", ["user_id"]
    if metadata := read_table_metadata(spark, table_path(folder, name)):
        saved_shelves = read_table(
            spark, folder, name, "user_id bigint, book_id bigint, bucket int"
        )
        return BucketSpec(**metadata), saved_shelves
    interactions = read_table(spark, data_dir, "interactions")
    bucket_spec = BucketSpec.fitting(interactions, keys)
    pairs = bucket_spec.arrange(distinct_pairs(interactions))
    return bucket_spec, write_table(
        pairs, table_path(folder, name), ["bucket"], bucket_spec._asdict()
    )


STREAM_LATEST_INTERACTIONS_SQL = f"""
WITH {LATEST_CHANGES_SQL}
SELECT user_id, book_id, update_id, is_read, rating, is_reviewed
FROM latest WHERE change_type = 'upsert'
"""

STREAM_REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {MERGED_SQL},
scores AS (
    SELECT user_id, book_id, {SCORE_SQL} AS score FROM user_factors u, book_factors b
    WHERE user_id IN (SELECT user_id FROM latest))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS list_position,
       book_id, score
FROM scores ANTI JOIN merged USING (user_id, book_id) QUALIFY list_position <= 10
"""

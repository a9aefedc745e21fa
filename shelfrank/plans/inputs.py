"""Input loaders shared across jobs, and their reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.draws import SEED, is_sampled
from shelfrank.operators.model import FactorModel, read_split_seed
from shelfrank.operators.ratings import select_ratings
from shelfrank.operators.splits import split_ratings
from shelfrank.session import run_steps_concurrently
from shelfrank.sources import genre_json
from shelfrank.sources.saved_splits import SplitProvenance, SplitStore, Splits
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import exists, fingerprint
from shelfrank.sources.tables import read_table, table_path


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_ratings(read_table(spark, data_dir, "interactions"))


def load_splits(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 1.0,
    seed: int = SEED,
    read_once: bool = False,
) -> DataFrame:
    """Load or compute the splits for a sample of users.

    Reuses compatible splits saved in `data_dir`; see `find_saved_splits`. Otherwise splits the
    interactions and materializes the result for reuse within the job, unless `read_once` is set.
    """
    if saved_splits := find_saved_splits(spark, data_dir, fraction, seed):
        return saved_splits.rows
    splits = split_ratings(load_ratings(spark, data_dir), fraction=fraction, seed=seed)
    return splits if read_once else materialize(splits)


def find_saved_splits(
    spark: SparkSession, data_dir: str, fraction: float, seed: int
) -> Splits | None:
    """Return the requested user sample from the latest saved splits that cover it and match `seed`.

    If `data_dir` has interactions, the splits must match the fingerprint of the current ratings.
    Otherwise they cannot be recomputed, so a ValueError is raised if splits are saved but none
    are compatible.
    """
    store = SplitStore(spark, data_dir)
    sample_filter = is_sampled(fraction, seed)
    if not store.exist():
        return None
    has_source = exists(spark, table_path(data_dir, "interactions"))
    source_fingerprint = (
        fingerprint(load_ratings(spark, data_dir)) if has_source else None
    )
    if saved_splits := store.find(seed, fraction, source_fingerprint):
        return Splits(
            saved_splits.rows.where(sample_filter),
            saved_splits.origin._replace(fraction=fraction),
        )
    if not has_source:
        raise ValueError(
            f"{data_dir} has no interactions, and no splits of fraction {fraction} and seed {seed}"
        )
    return None


def compute_splits(
    spark: SparkSession, data_dir: str, fraction: float, seed: int
) -> Splits:
    """Split the interactions in `data_dir` and attach the provenance needed to save the result."""
    ratings = load_ratings(spark, data_dir)
    splits, source_fingerprint = run_steps_concurrently(
        spark,
        lambda: split_ratings(ratings, fraction=fraction, seed=seed),
        lambda: fingerprint(ratings),
    )
    return Splits(splits, SplitProvenance(seed, fraction, source_fingerprint))


def load_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    split_seed: int | None = None,
) -> FactorModel:
    """Load a saved model.

    `split_seed` identifies the evaluation splits. To prevent data leakage, it must match the
    model's training split seed if one was recorded.
    """
    model_path = model_dir or data_dir
    training_seed = None if split_seed is None else read_split_seed(spark, model_path)
    if training_seed not in (None, split_seed):
        raise ValueError(
            f"the model in {model_path} was trained under split seed {training_seed}, "
            f"so it has seen rows that split seed {split_seed} holds out"
        )
    return FactorModel.load(spark, model_path)


def load_id_maps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_id_map"), read_table(
        spark, data_dir, "book_id_map"
    )


def load_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the genre files, mapped to numeric ids."""
    lines = read_table(spark, data_dir, "genre_json_lines")
    return genre_json.good_lines(
        genre_json.parse_lines(lines, *load_id_maps(spark, data_dir))
    )


def user_hash_fraction_sql(salt: str) -> str:
    return f"(('0x' || substr(md5('{salt}:{SEED}:' || user_id), 1, 8))::BIGINT / 4294967296)"


COHORT_SQL = f"""CASE WHEN {user_hash_fraction_sql("split")} < 0.6 THEN 'train'
    WHEN {user_hash_fraction_sql("split")} < 0.8 THEN 'validation' ELSE 'test' END"""

# Predicted score for user row `u` and book row `b`.
SCORE_SQL = "(list_dot_product(u.features, b.features) + b.bias + u.bias)"

RATED_SQL = """rated AS (
    SELECT user_id, book_id, rating FROM interactions
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating > 0)"""


def splits_sql(source: str) -> str:
    return f"""
    SELECT *, CASE WHEN row_no % 2 = 0 THEN cohort ELSE 'train' END AS split
    FROM (SELECT user_id,
                 row_number() OVER (PARTITION BY user_id ORDER BY book_id, rating) AS row_no,
                 book_id, rating, {COHORT_SQL} AS cohort
          FROM {source} WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating > 0
          QUALIFY count(*) OVER (PARTITION BY user_id) > 10)"""


SPLITS_SQL = f"""splits AS MATERIALIZED ({splits_sql("interactions")}),
train AS (SELECT * FROM splits WHERE split = 'train'),
held_out AS (SELECT * FROM splits WHERE split <> 'train')"""


def ideal_dcg_sql(n_relevant: str, k: int) -> str:
    return f"list_sum([1 / log2(j + 1) FOR j IN generate_series(1, least({k}, {n_relevant}))])"

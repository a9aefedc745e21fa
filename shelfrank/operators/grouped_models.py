"""Train one rating model per group (e.g. per genre), for any number and size of groups.

Each id is encoded separately in each group, so groups have no users or books in common. A single
distributed fit then trains all models at once, with no ratings leaking between groups.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED
from shelfrank.functions.metrics import rmse, weighted_mean
from shelfrank.functions.vectors import dot
from shelfrank.operators import als
from shelfrank.operators.evaluation import HeldOutEvaluation
from shelfrank.operators.model import MODEL_TABLES, FactorModel
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.rating_blocks import RatingBlocks
from shelfrank.operators.ratings import SIDES, unpivot_by_side, collapse_duplicates
from shelfrank.operators.splits import held_out_rows, train_rows, validation_rows
from shelfrank.operators.tuning import ALS_RANKS, ALS_REGS, fits_to_fill_cluster
from shelfrank.session import map_concurrently
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import write_table
from shelfrank.sources.tables import SCHEMAS, read_table, table_path

_REPORT_COLUMNS = (
    "latent_factors reg_param scored_rows n_users baseline_rmse rmse mean_ap precision_at_k "
    "ndcg_at_k"
).split()


class GroupedModels(NamedTuple):
    """The user and book tables of a `FactorModel`, each with an extra column named by `group`."""

    group: str
    users: DataFrame
    books: DataFrame
    rank: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` from each row's group model, dropping rows that cannot be scored."""
        users = self.users.selectExpr(self.group, "user_id", "features AS p")
        books = self.books.selectExpr(self.group, "book_id", "features AS q")
        return (
            rows.join(users, [self.group, "user_id"])
            .join(books, [self.group, "book_id"])
            .select(*rows.columns, dot("p", "q", range(self.rank)).alias("prediction"))
        )

    def save(self, model_dir: str) -> None:
        """Write `user_factors` and `book_factors`, partitioned by group."""
        tables = {"user_factors": self.users, "book_factors": self.books}
        map_concurrently(
            self.users.sparkSession,
            lambda name: write_table(
                tables[name], table_path(model_dir, name), [self.group]
            ),
            tables,
        )


def load_group_model(
    spark: SparkSession, model_dir: str, group_col: str, value: str
) -> FactorModel:
    """Load one group's model from the partitions where `group_col` equals `value`."""
    users, books = (
        read_table(spark, model_dir, name, f"{SCHEMAS[name]}, {group_col} string")
        .where(F.col(group_col) == value)
        .drop(group_col)
        for name in MODEL_TABLES
    )
    return FactorModel(users, books)


def fit_per_group(
    ratings: DataFrame,
    group_col: str,
    rank: int = als.RANK,
    reg: float = als.REG,
    seed: int = SEED,
) -> GroupedModels:
    """Fit one model per value of `group_col`, equivalent to running `als.fit` on each group."""
    id_index = _GroupedIdIndex(ratings, group_col)
    initial_factors = als.initialize_features(
        id_index.of("book"), "book_id", rank, seed
    )
    joint_model = als.refit(
        id_index.encode(ratings),
        initial_factors.selectExpr("code AS book_id", "features"),
        reg,
    )
    return id_index.decode(joint_model.rounded())


class GroupedGridSearch:
    """Per-group grid search, equivalent to running `tuning.AlsGrid` on each group of the splits.

    `trials` has the group, `trial_no`, `latent_factors`, `reg_param` and the validation `rmse`. The
    trial with the lowest RMSE is selected, with ties going to the earliest. A group with no scored
    validation rows has no trials.
    """

    def __init__(
        self,
        splits: DataFrame,
        group_col: str,
        ranks: Sequence[int] = ALS_RANKS,
        regs: Sequence[float] = ALS_REGS,
        iterations: int = als.ITERATIONS,
        seed: int = SEED,
    ):
        self._group = group_col
        self._codes = _GroupedIdIndex(splits, group_col)
        self._splits = materialize(
            self._codes.encode(collapse_duplicates(splits, group_col, "split"))
        )
        train = train_rows(self._splits)
        validation = validation_rows(self._splits)
        parallelism = fits_to_fill_cluster(train)
        blocks = RatingBlocks(train, max(ranks) * len(regs), parallelism)
        book_id_map = self._codes.of("book").selectExpr("code AS id", "book_id")

        def evaluate_rank(rank_index: int) -> tuple[als.RegularizationPath, DataFrame]:
            path = als.fit_path(
                blocks, ranks[rank_index], regs, iterations, seed, book_id_map
            )
            errors = path.errors(validation, [group_col]).select(
                group_col, F.posexplode("errors")
            )
            trials = errors.select(
                group_col,
                (F.col("pos") + rank_index * len(regs) + 1).alias("trial_no"),
                F.lit(ranks[rank_index]).alias("latent_factors"),
                F.lit([*map(float, regs)])[F.col("pos")].alias("reg_param"),
                F.col("col").alias("rmse"),
            )
            return path, materialize(trials)

        spark = splits.sparkSession
        paths, trials = zip(
            *map_concurrently(spark, evaluate_rank, range(len(ranks)), parallelism)
        )
        self.trials = _union(trials)
        valid_trials = self.trials.where("NOT isnan(rmse)")
        self._winners = materialize(
            top_k_per_group(valid_trials, [group_col], "rmse, trial_no", 1).drop("rmse")
        )
        factors = [self._winning_factors(paths, len(regs), side) for side in SIDES]
        self._joint = FactorModel(
            *map_concurrently(spark, materialize, factors), max(ranks)
        )

    def save_winners(self, model_dir: str) -> None:
        """Write each group's best model with its original ids; see `load_group_model`."""
        self._codes.decode(self._joint).save(model_dir)

    def report(self, cutoffs: Sequence[int]) -> DataFrame:
        """Return the best hyperparameters and `HeldOutEvaluation` metrics by group, `split` and `k`."""
        group_col, rank = self._group, self._joint.rank
        # Zero-pad the best models to a common rank, which does not affect scores.
        padded = F.expr(f"concat(features, array_repeat(0D, {rank} - size(features)))")
        users, books = (
            self._joint.side(side).withColumn("features", padded) for side in SIDES
        )
        model = FactorModel(users, books, rank)
        group_keys = [group_col, "split"]
        evaluation = HeldOutEvaluation(
            model, held_out_rows(self._splits), cutoffs=cutoffs, by=group_keys
        )
        mean_rating = weighted_mean(F.col("rating"), "copies").alias("mean")
        group_means = materialize(
            train_rows(self._splits).groupBy(group_col).agg(mean_rating)
        )
        baselines = evaluation.scored.join(group_means, group_col).groupBy(*group_keys)
        stack_args = ", ".join(f"{k:d}, precision_at_{k}, ndcg_at_{k}" for k in cutoffs)
        return (
            evaluation.report()
            .join(
                baselines.agg(rmse("mean", "copies").alias("baseline_rmse")), group_keys
            )
            .join(self._winners, group_col)
            .selectExpr(
                "*",
                f"stack({len(cutoffs)}, {stack_args}) (k, precision_at_k, ndcg_at_k)",
            )
            .select(*group_keys, "k", *_REPORT_COLUMNS)
        )

    def _winning_factors(
        self, paths: Sequence[als.RegularizationPath], n_regs: int, side: str
    ) -> DataFrame:
        id_col = f"{side}_id"
        best_trial_by_id = self._codes.of(side).join(self._winners, self._group)
        models = [path.model(index) for path in paths for index in range(n_regs)]
        # Join only the models that were selected for at least one group.
        best_trials = [
            row.trial_no
            for row in self._winners.select("trial_no").distinct().collect()
        ]
        factors = [
            models[n - 1].side(side).withColumn("trial_no", F.lit(n))
            for n in best_trials or [1]
        ]
        join_keys = best_trial_by_id.selectExpr(f"code AS {id_col}", "trial_no")
        return (
            _union(factors)
            .join(join_keys, join_keys.columns)
            .select(id_col, "features", "bias")
        )


class _GroupedIdIndex:
    """Maps each (group, id) pair to a surrogate key, `code`, preserving id order within a group."""

    def __init__(self, rows: DataFrame, group_col: str):
        ids = materialize(unpivot_by_side(rows, group_col).distinct())
        self._group = group_col
        self._numbered = materialize(
            with_row_number(ids, ["side"], [group_col, "id"], "code")
        )

    def of(self, side: str) -> DataFrame:
        side_codes = self._numbered.where(f"side = '{side}'")
        return side_codes.selectExpr(self._group, f"id AS {side}_id", "code")

    def encode(self, rows: DataFrame) -> DataFrame:
        for side in SIDES:
            id_col = f"{side}_id"
            rows = rows.join(self.of(side), [self._group, id_col]).drop(id_col)
            rows = rows.withColumnRenamed("code", id_col)
        return rows

    def decode(self, joint_model: FactorModel) -> GroupedModels:
        users, books = (
            joint_model.side(side)
            .withColumnRenamed(f"{side}_id", "code")
            .join(self.of(side), "code")
            .select(self._group, f"{side}_id", "features", "bias")
            for side in SIDES
        )
        return GroupedModels(self._group, users, books, joint_model.rank)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)

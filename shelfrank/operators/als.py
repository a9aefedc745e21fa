"""Explicit-feedback ALS (alternating least squares) with weighted regularization (Zhou et al., 2008).

The objective matches MLlib's `ALS`, and the tests compare the two implementations. MLlib's
estimator is not used because it keeps all of a user's ratings in one task, accepts only 32-bit
ids, uses single precision, and supports neither warm starts nor early stopping.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED
from shelfrank.functions.metrics import rmse
from shelfrank.functions.vectors import dot, vector
from shelfrank.operators.model import FactorModel
from shelfrank.operators.rating_blocks import RatingBlocks
from shelfrank.operators.ratings import (
    OTHER_SIDE,
    SIDES,
    row_weight_sql,
    collapse_duplicates,
)
from shelfrank.session import map_concurrently
from shelfrank.sources.scratch import (
    discard,
    is_cached,
    materialize,
    scratch_scope,
    ensure_stored,
)
from shelfrank.sources.tables import create_literal_table

RANK = 25
REG = 0.1
ITERATIONS = 5

_TRAINING_HISTORY_SCHEMA = "iteration_no int, objective double, train_rmse double, validation_rmse double, is_best boolean"


class _IterationMetrics(NamedTuple):
    iteration_no: int
    objective: float
    train_rmse: float | None
    validation_rmse: float | None


class RegularizationPath:
    """Models with the same rank and different regularization values, trained in a single pass.

    `joint` holds the concatenated feature vectors of all the models.
    """

    def __init__(self, joint: FactorModel, rank: int):
        self.joint = joint
        self._features = [
            range(start, start + rank) for start in range(0, joint.rank, rank)
        ]

    def model(self, index: int) -> FactorModel:
        return self.joint.with_features(self._features[index])

    def errors(self, ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return an `errors` array per group with each model's RMSE on known users and books."""
        users = self.joint.users.selectExpr("user_id", "features AS p")
        books = self.joint.books.selectExpr("book_id", "features AS q")
        errors = [
            rmse(dot("p", "q", dims), row_weight_sql(ratings))
            for dims in self._features
        ]
        joined = ratings.join(users, "user_id").join(books, "book_id")
        return joined.groupBy(*group_cols).agg(F.array(*errors).alias("errors"))


def fit(
    ratings: DataFrame,
    rank: int = RANK,
    reg: float = REG,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> FactorModel:
    """Factorize explicit ratings. Predictions are plain dot products; all biases are 0."""
    with scratch_scope() as keep:
        blocks = RatingBlocks(ratings, rank)
        initial_books = initialize_features(blocks.ids("book"), "id", rank, seed)
        users, books = map(
            keep, _run_als_iterations(blocks, initial_books, rank, [reg], iterations)
        )
    return as_model(users, books, rank).rounded()


def fit_path(
    blocks: RatingBlocks,
    rank: int,
    regs: Sequence[float],
    iterations: int = ITERATIONS,
    seed: int = SEED,
    book_id_mapping: DataFrame | None = None,
) -> RegularizationPath:
    """Fit one model per regularization value. Each matches the result of `fit` for that value.

    If the ratings use encoded ids, `book_id_mapping` maps each `id` to the original `book_id`,
    which seeds its initial features.
    """
    book_ids = blocks.ids("book").selectExpr("*", "id AS book_id")
    if book_id_mapping is not None:
        book_ids = blocks.ids("book").join(book_id_mapping, "id")
    initial_books = initialize_features(book_ids, "book_id", rank, seed).withColumn(
        "features", F.expr(f"flatten(array_repeat(features, {len(regs)}))")
    )
    users, books = _run_als_iterations(blocks, initial_books, rank, regs, iterations)
    return RegularizationPath(as_model(users, books, rank * len(regs)).rounded(), rank)


def initialize_features(
    books: DataFrame, id_column: str, rank: int, seed: int = SEED
) -> DataFrame:
    """Add initial `features` derived deterministically from the id and the seed.

    The first feature is 1, so the first ALS half-step already captures each user's baseline rating.
    """

    def feature_sql(i: int) -> str:
        return f"xxhash64({seed:d}, {i}, {id_column}) / {2**63}D / 10" if i else "1D"

    return books.withColumn("features", vector(feature_sql, rank))


def refit(
    ratings: DataFrame,
    book_factors: DataFrame,
    reg: float = REG,
    iterations: int = ITERATIONS,
) -> FactorModel:
    """Warm-start training from the given book factors, using only the ratings of those books."""
    with scratch_scope() as keep:
        blocks, initial_books, rank = _warm_start(ratings, book_factors)
        return as_model(
            *map(
                keep,
                _run_als_iterations(blocks, initial_books, rank, [reg], iterations),
            ),
            rank,
        )


def refit_until_converged(
    train: DataFrame,
    validation: DataFrame,
    book_factors: DataFrame,
    reg: float = REG,
    min_improvement: float = 0.001,
    max_iterations: int = 20,
) -> tuple[DataFrame, FactorModel]:
    """Train like `refit`, stopping once validation RMSE improves by less than `min_improvement`.

    Returns the per-iteration metrics and the model from the iteration flagged `is_best`.
    """
    train, validation = (
        materialize(collapse_duplicates(df)) for df in (train, validation)
    )
    blocks, books, rank = _warm_start(train, book_factors)
    within_pair_sse, unscored = _compute_error_correction(train, blocks)
    history: list[_IterationMetrics] = []
    best, best_factors = None, ()
    for iteration_no in range(1, max_iterations + 1):
        users, books = _run_als_iterations(
            blocks, books, rank, [reg], 1, with_errors=True
        )
        current = _evaluate_iteration(
            iteration_no, users, books, rank, reg, within_pair_sse, unscored, validation
        )
        history.append(current)
        improvement = (
            math.inf if best is None else best.validation_rmse - current.validation_rmse
        )
        if improvement > 0:
            for df in best_factors:
                discard(df)
            best, best_factors = current, (users, books)
        if improvement < min_improvement or current.validation_rmse is None:
            break
    rows = [(*metrics, metrics is best) for metrics in history]
    return create_literal_table(
        train.sparkSession, rows, _TRAINING_HISTORY_SCHEMA
    ), as_model(*best_factors, rank)


def fold_in(model: FactorModel, ratings: DataFrame, reg: float = REG) -> DataFrame:
    """Compute factors for ids missing from the model, as `side`, `id`, `features` and `n_ratings`.

    Each side runs one ALS half-step with the other side fixed, after subtracting the fixed side's
    bias from the ratings. Ratings where both the user and the book are unknown are ignored.
    """
    ratings_with_bias = collapse_duplicates(ratings)
    for side in SIDES:
        biases = model.side(side).selectExpr(f"{side}_id", f"bias AS {side}_bias")
        ratings_with_bias = ratings_with_bias.join(biases, f"{side}_id", "left")
    residuals = ratings_with_bias.where(
        "(user_bias IS NULL) != (book_bias IS NULL)"
    ).selectExpr(
        "user_id",
        "book_id",
        "copies",
        "rating - coalesce(user_bias, book_bias) AS rating",
    )
    blocks = RatingBlocks(residuals, model.rank)

    def solve_new_factors(side: str) -> DataFrame:
        other_side = OTHER_SIDE[side]
        # Fill missing fixed factors with zeros. This only affects known ids, which are dropped below.
        fixed_factors = _with_features(
            blocks, other_side, model.side(other_side), "left"
        ).withColumn(
            "features", F.expr(f"coalesce(features, array_repeat(0D, {model.rank}))")
        )
        return (
            blocks.solve(side, fixed_factors, model.rank, [reg])
            .join(model.side(side).selectExpr(f"{side}_id AS id"), "id", "left_anti")
            .selectExpr(f"'{side}' AS side", "id", "features", "n_ratings")
        )

    return solve_new_factors("user").unionByName(solve_new_factors("book"))


def _run_als_iterations(
    blocks: RatingBlocks,
    books: DataFrame,
    rank: int,
    regs: Sequence[float],
    iterations: int,
    with_errors: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS iterations and return the user and book factors.

    Each half-step is materialized and replaces the previous one, so only one half-step's shuffle
    data is on disk at a time. Before the final iteration, book factors may be cached only in memory.
    In that case, the user factors they were computed from are retained until the next user factors
    are written, to allow recovery from executor loss.
    """
    if iterations < 1 or min(regs) <= 0:
        raise ValueError(
            "the number of iterations and the regularization must be positive"
        )
    previous_factors = ()
    with scratch_scope() as keep:
        for iteration_no in range(1, iterations + 1):
            users = ensure_stored(blocks.solve("user", books, rank, regs))
            for df in previous_factors:
                discard(df)
            is_intermediate = iteration_no < iterations
            books = ensure_stored(
                blocks.solve(
                    "book", users, rank, regs, None, with_errors, is_intermediate
                )
            )
            previous_factors = books, users
            if is_intermediate and not is_cached(books):
                discard(users)
        return keep(users), keep(books)


def _warm_start(
    ratings: DataFrame, book_factors: DataFrame
) -> tuple[RatingBlocks, DataFrame, int]:
    (rank,) = book_factors.selectExpr("size(features)").first() or (0,)
    blocks = RatingBlocks(ratings, rank, books=book_factors)
    return blocks, _with_features(blocks, "book", book_factors, "inner"), rank


def _with_features(
    blocks: RatingBlocks, side: str, factors: DataFrame, how: str
) -> DataFrame:
    return blocks.ids(side).join(
        factors.selectExpr(f"{side}_id AS id", "features"), "id", how
    )


def as_model(users: DataFrame, books: DataFrame, rank: int) -> FactorModel:
    return FactorModel(
        users.selectExpr("id AS user_id", "features", "0D AS bias"),
        books.selectExpr("id AS book_id", "features", "0D AS bias"),
        rank,
    )


def _compute_error_correction(
    train: DataFrame, blocks: RatingBlocks
) -> tuple[float, DataFrame]:
    """Return what the solver's per-book `error` omits from the squared error on collapsed ratings.

    The first value is the sum of squared errors (SSE) of each pair's ratings around their mean,
    which is independent of the model. The second holds the ratings of books that are solved in
    multiple chunks, which must be scored separately.
    """
    fitted_ratings = train.join(
        blocks.ids("book").selectExpr("id AS book_id"), "book_id", "left_semi"
    )
    chunked_ids = blocks.cut_ids("book").selectExpr("id AS book_id")
    unchunked, unscored = (
        fitted_ratings.join(chunked_ids, "book_id", how)
        for how in ("left_anti", "left_semi")
    )
    pair_window = "OVER (PARTITION BY user_id, book_id)"
    mean_expr = (
        f"sum(copies * rating) {pair_window} / sum(copies) {pair_window} AS mean"
    )
    within_pair_sse = unchunked.selectExpr("*", mean_expr).selectExpr(
        "nvl(sum(copies * pow(rating - mean, 2)), 0)"
    )
    return within_pair_sse.first()[0], materialize(unscored)


def _evaluate_iteration(
    iteration_no: int,
    users: DataFrame,
    books: DataFrame,
    rank: int,
    reg: float,
    within_pair_sse: float,
    unscored: DataFrame,
    validation: DataFrame,
) -> _IterationMetrics:
    model = as_model(users, books, rank)
    l2_penalty = F.col("n_ratings") * dot("features", "features", range(rank))
    errors = books.selectExpr("error", "n_ratings AS n_rows")
    if not unscored.isEmpty():
        scored = model.only("book", unscored).score(unscored)
        errors = errors.union(scored.selectExpr("copies * pow(rating - score, 2)", "0"))
    summaries = (
        errors.agg(
            F.expr("coalesce(sum(error), 0)") + within_pair_sse, F.sum("n_rows")
        ),
        model.score(validation).agg(rmse("score", "copies")),
        users.unionByName(books.drop("error")).agg(
            F.coalesce(F.sum(l2_penalty), F.lit(0.0))
        ),
    )
    (squared_error, n_rows), (validation_rmse,), (total_penalty,) = map_concurrently(
        validation.sparkSession, lambda summary: summary.first(), summaries
    )
    train_rmse = math.sqrt(squared_error / n_rows) if n_rows else None
    return _IterationMetrics(
        iteration_no, squared_error + reg * total_penalty, train_rmse, validation_rmse
    )

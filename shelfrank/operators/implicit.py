"""The shelf model: alternating least squares on implicit feedback (Hu, Koren and Volinsky, 2008).

It predicts which books a user shelves rather than their ratings, so unrated rows and low-activity
users also contribute. Every unobserved user-book pair is a weak negative. These enter each half
step as one small Gram matrix, so cost scales with the shelved pairs, not with users times books.
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfrank.functions.draws import SEED
from shelfrank.operators import als
from shelfrank.operators.model import FactorModel
from shelfrank.operators.rating_blocks import RatingBlocks
from shelfrank.operators.ratings import HAS_BOTH_IDS
from shelfrank.sources.scratch import discard, is_stored, materialize, scratch_scope

RANK = 10
ITERATIONS = 10


def build_weighted_pairs(interactions: DataFrame) -> DataFrame:
    """Return each shelved pair with a `weight` of 2, plus 1 each if ever read, rated or reviewed."""
    signals = ("is_read = 1", "rating > 0", "is_reviewed = 1")
    weight_sql = " + ".join(["2", *(f"max(if({signal}, 1, 0))" for signal in signals)])
    pairs = interactions.where(HAS_BOTH_IDS).groupBy("user_id", "book_id")
    return pairs.agg(F.expr(weight_sql).alias("weight"))


def fit(
    pairs: DataFrame,
    rank: int = RANK,
    reg: float = als.REG,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> FactorModel:
    """Fit implicit ALS on distinct pairs with an integer `weight` above 1. All biases are 0.

    The objective sums `weight * (1 - score)**2` over observed pairs, `score**2` over unobserved
    pairs, and for each vector `reg` times its number of pairs times its squared L2 norm.
    """
    if iterations < 1 or reg <= 0:
        raise ValueError(
            "the number of iterations and the regularization must be positive"
        )
    # Apart from the `score**2` term shared by all pairs, an observed pair acts as a weighted rating.
    pseudo_ratings = pairs.selectExpr(
        "*", "weight - 1 AS copies", "weight / (weight - 1) AS rating"
    )
    with scratch_scope() as keep:
        blocks = RatingBlocks(pseudo_ratings, rank)
        books, gram = _materialize_with_gram_matrix(
            als.initialize_features(blocks.ids("book"), "id", rank, seed), rank
        )
        stale_tables = (books,)
        for iteration in range(1, iterations + 1):
            users, gram = _materialize_with_gram_matrix(
                blocks.solve("user", books, rank, [reg], gram), rank
            )
            for table in stale_tables:
                discard(table)
            updated_books = blocks.solve(
                "book", users, rank, [reg], gram, is_interim=iteration < iterations
            )
            books, gram = _materialize_with_gram_matrix(updated_books, rank)
            stale_tables = books, users
        return als.as_model(keep(users), keep(books), rank).rounded()


def _materialize_with_gram_matrix(
    vectors: DataFrame, rank: int
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the vectors if needed and return them with their Gram matrix."""
    upper_indices = np.triu_indices(rank)
    sums_sql = ", ".join(
        f"nvl(sum(features[{i}] * features[{j}]), 0)" for i, j in zip(*upper_indices)
    )
    gram_expr = F.expr(f"array({sums_sql}) AS sums")
    gram = np.empty((rank, rank))
    if is_stored(vectors):
        (upper_values,) = vectors.agg(gram_expr).first()
    else:
        observation = Observation()
        vectors = materialize(vectors.observe(observation, gram_expr))
        upper_values = observation.get["sums"]
    gram[upper_indices] = gram.T[upper_indices] = upper_values
    return vectors, gram

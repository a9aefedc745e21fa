"""The latent factor model shared by all training and evaluation code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot
from shelfrank.operators.joins import join_users_and_books
from shelfrank.operators.ratings import SIDES
from shelfrank.session import map_concurrently
from shelfrank.sources.storage import read_table_metadata, write_once, write_table
from shelfrank.sources.tables import read_table, table_path

MODEL_TABLES = ("user_factors", "book_factors")
# About the precision of a 32-bit float.
WEIGHT_GRID = 2**20


def read_split_seed(spark: SparkSession, model_dir: str) -> int | None:
    """Return the seed of the splits that the model in `model_dir` was trained on, if recorded."""
    return read_table_metadata(spark, table_path(model_dir, "user_factors")).get(
        "split_seed"
    )


class FactorModel:
    """Latent factors: one row per `user_id` and one per `book_id`, with `features` and `bias`.

    A user's score for a book is the dot product of their features plus both biases.
    """

    def __init__(self, users: DataFrame, books: DataFrame, rank: int | None = None):
        self.users = users
        self.books = books
        self._rank = rank

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FactorModel:
        return cls(*(read_table(spark, model_dir, name) for name in MODEL_TABLES))

    def save(
        self, model_dir: str, split_seed: int | None = None, resume: bool = False
    ) -> FactorModel:
        """Write the `user_factors` and `book_factors` tables and return the reloaded model.

        `split_seed` records which splits supplied the training rows. Existing tables raise an error
        unless `resume` is set, in which case they are kept as the output of an earlier attempt.
        """
        metadata = None if split_seed is None else {"split_seed": split_seed}

        def write_factors(side: str) -> DataFrame:
            path = table_path(model_dir, f"{side}_factors")
            return (write_once if resume else write_table)(
                self.side(side), path, notes=metadata
            )

        return FactorModel(
            *map_concurrently(self.users.sparkSession, write_factors, SIDES), self._rank
        )

    @property
    def rank(self) -> int:
        """The number of latent features."""
        if self._rank is None:
            row = self.stacked().selectExpr("size(features)").first()
            self._rank = row[0] if row else 0
        return self._rank

    def side(self, side: str) -> DataFrame:
        return {"user": self.users, "book": self.books}[side]

    def score(
        self,
        pairs: DataFrame,
        output_col: str = "score",
        keep_unknown: bool = False,
        is_scan: bool = False,
    ) -> DataFrame:
        """Add the score of each user-book pair as `output_col`.

        Rows with an id unknown to the model are dropped, or scored null if `keep_unknown` is set.
        See `join_users_and_books` for `is_scan`.
        """
        users = self.users.selectExpr("user_id", "features AS _p", "bias AS _user_bias")
        books = self.books.selectExpr("book_id", "features AS _q", "bias AS _book_bias")
        score = (
            dot("_p", "_q", range(self.rank))
            + F.col("_book_bias")
            + F.col("_user_bias")
        )
        joined = join_users_and_books(pairs, users, books, keep_unknown, is_scan)
        return joined.select(*pairs.columns, score.alias(output_col))

    def known(self, pairs: DataFrame) -> DataFrame:
        """Return the rows whose user and book both have factors."""
        known_user_pairs = pairs.join(self.users, "user_id", "left_semi")
        return known_user_pairs.join(self.books, "book_id", "left_semi").select(
            *pairs.columns
        )

    def only(self, side: str, df: DataFrame) -> FactorModel:
        """Return the model with the given `side` restricted to the ids that occur in `df`."""
        id_col = f"{side}_id"
        tables = {"user": self.users, "book": self.books}
        tables[side] = tables[side].join(
            df.select(id_col).distinct(), id_col, "left_semi"
        )
        return FactorModel(tables["user"], tables["book"], self._rank)

    def rounded(self) -> FactorModel:
        """Return the model with all weights rounded to multiples of 1 / `WEIGHT_GRID`.

        Dot products of these weights are exact in 64-bit floats, so other programs can reproduce
        scores and ties regardless of summation order.
        """
        quantize = f"rint({{}} * {WEIGHT_GRID}) / {WEIGHT_GRID}".format
        weights = {
            "features": F.expr(f"transform(features, x -> {quantize('x')})"),
            "bias": F.expr(quantize("bias")),
        }
        users = self.users.withColumns(weights)
        books = self.books.withColumns(weights)
        return FactorModel(users, books, self._rank)

    def with_features(self, indices: range) -> FactorModel:
        """Return the model restricted to a contiguous range of features."""
        sliced = {"features": F.slice("features", indices.start + 1, len(indices))}
        users = self.users.withColumns(sliced)
        books = self.books.withColumns(sliced)
        return FactorModel(users, books, len(indices))

    def queries(self) -> DataFrame:
        """Return the users as `id`, `vector` and `offset`, for searching `book_vectors`."""
        return self.users.selectExpr(
            "bigint(user_id) AS id",
            "array_append(features, 1D) AS vector",
            "bias AS offset",
        )

    def book_vectors(self) -> DataFrame:
        """Return `book_id` and `vector`, such that score = dot(query, vector) + query offset."""
        return self.books.selectExpr(
            "bigint(book_id) AS book_id", "array_append(features, bias) AS vector"
        )

    def stacked(self) -> DataFrame:
        """Union both factor tables into one with `side`, `id`, `features` and `bias`."""
        users, books = (
            self.side(side).selectExpr(
                f"'{side}' AS side", f"{side}_id AS id", "features", "bias"
            )
            for side in SIDES
        )
        return users.unionByName(books)

    @classmethod
    def unstack(cls, stacked: DataFrame, rank: int | None = None) -> FactorModel:
        """Rebuild a model from the output of `stacked`."""
        users, books = (
            stacked.where(f"side = '{side}'").selectExpr(
                f"id AS {side}_id", "features", "bias"
            )
            for side in SIDES
        )
        return cls(users, books, rank)

    def weights(self, with_bias: bool = False) -> DataFrame:
        """Return one row per `side`, `id` and `feature_no`, optionally with the bias last."""
        weights_sql = "array_append(features, bias)" if with_bias else "features"
        return self.stacked().selectExpr(
            "side", "id", f"posexplode({weights_sql}) AS (feature_no, weight)"
        )

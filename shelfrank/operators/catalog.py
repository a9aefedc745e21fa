"""Full-catalog queries: top-k recommendations per user and similar-book search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.cells import nearest_directions
from shelfrank.operators.model import FactorModel
from shelfrank.operators.retrieval import CatalogIndex, explode_lists, top_k
from shelfrank.operators.shortlists import approximate_top_k
from shelfrank.sources.scratch import materialize


class Recommender:
    """Indexes a model's catalog once and reuses the index across batches of users."""

    def __init__(self, model: FactorModel):
        self._books = model.books
        self._index = CatalogIndex(model.book_vectors(), model.queries())

    def recommend(self, users: DataFrame, k: int, exclude: DataFrame) -> DataFrame:
        """Return the result of the module-level `recommend` for a subset of the model's users."""
        queries = FactorModel(users, self._books).queries()
        recommendations = self._index.top_k(queries, k, _to_exclusions(exclude))
        return explode_lists(recommendations.withColumnRenamed("id", "user_id"))


def recommend(
    model: FactorModel, k: int, exclude: DataFrame | None = None
) -> DataFrame:
    """Return each user's top `k` books as `user_id`, `list_position`, `book_id` and `score`.

    Ties are broken by ascending book id. Pairs in `exclude` are never recommended.
    """
    return explode_lists(recommend_as_lists(model, k, exclude))


def recommend_as_lists(
    model: FactorModel,
    k: int,
    exclude: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return the `recommend` result before `explode_lists`: one row per user, cheap to join by user.

    If given, `labels` must have at most one `label` per `book_id`. The result then includes a
    `labels` array, with nulls for unlabeled books.
    """
    exclusions = None if exclude is None else _to_exclusions(exclude)
    books = model.book_vectors()
    if labels is not None:
        books = materialize(books.join(labels, "book_id", "left"))
    recommendations = top_k(model.queries(), books, k, exclusions)
    return recommendations.withColumnRenamed("id", "user_id")


def list_positions(
    model: FactorModel, pairs: DataFrame, k: int, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the `recommend` rows that match `pairs`, without materializing every list.

    The result has `user_id`, `book_id` and `list_position`. `pairs` must not overlap `exclude`.
    """
    exclusions = None if exclude is None else _to_exclusions(exclude)
    model_without_user_bias = FactorModel(
        model.users.withColumn("bias", F.lit(0.0)), model.books, model.rank
    )
    scored_pairs = model_without_user_bias.score(
        pairs.select("user_id", "book_id")
    ).selectExpr("bigint(user_id) AS id", "bigint(book_id) AS book_id", "score")
    queries = model.queries()
    positions = CatalogIndex(model.book_vectors(), queries).positions(
        queries, scored_pairs, k, exclusions
    )
    return positions.withColumnRenamed("id", "user_id")


def recommend_approximately(model: FactorModel, k: int) -> DataFrame:
    """Approximate `recommend` by scoring only a candidate set per user, at a small cost in recall."""
    recommendations = approximate_top_k(model.queries(), model.book_vectors(), k)
    return explode_lists(recommendations).withColumnRenamed("id", "user_id")


def similar_books(book_factors: DataFrame, k: int) -> DataFrame:
    """Return the approximate top `k` other books by cosine `similarity` for each non-zero vector."""
    # Scale by the largest absolute feature first to avoid overflow or underflow when squaring.
    unit_vectors = materialize(
        book_factors.selectExpr(
            "book_id",
            "features",
            "greatest(array_max(features), -array_min(features)) AS largest",
        )
        .where("largest > 0")
        .selectExpr("book_id", "transform(features, x -> x / largest) AS scaled")
        .selectExpr(
            "*", "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x)) AS length"
        )
        .selectExpr(
            "bigint(book_id) AS book_id", "transform(scaled, x -> x / length) AS vector"
        )
    )
    queries = unit_vectors.selectExpr("book_id AS id", "vector", "0D AS offset")
    # Lists are already sorted, so removing the self-match just shifts later entries up by one.
    own_position_expr = (
        f"coalesce(nullif(array_position(book_ids, id), 0), {k + 1}) AS own_position"
    )
    return (
        explode_lists(
            nearest_directions(queries, unit_vectors, k + 1).selectExpr(
                "*", own_position_expr
            )
        )
        .where("list_position != own_position")
        .selectExpr(
            "id AS book_id",
            "list_position - int(list_position > own_position) AS list_position",
            "book_id AS similar_book_id",
            "score AS similarity",
        )
    )


def _to_exclusions(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("user_id AS id", "book_id")

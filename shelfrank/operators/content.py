"""Estimate latent factors for cold-start (unrated) books from their genre and review text.

A book's prior is the mean vector of the known books in its genre. Each word adjusts that prior
using the residuals of the known books containing the word, relative to their own genre priors. The
weight of this text adjustment is fitted on leave-one-out predictions for the known books.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot, vector
from shelfrank.operators import implicit
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.model import FactorModel
from shelfrank.operators.ratings import distinct_pairs
from shelfrank.session import task_size
from shelfrank.sources.scratch import materialize

# A word's effect is shrunk by half when it appears in this many known books.
WORD_DAMPING = 5.0
# A book's text adjustment is shrunk by half when its word weights sum to this value.
TEXT_DAMPING = 5.0

# The weight that `implicit.build_weighted_pairs` assigns to a book that was read and rated.
_RATED_WEIGHT = 4
_ITERATIONS = 5


def fit_tastes(train: DataFrame) -> FactorModel:
    """Fit the implicit-feedback model for cold-start estimation, with L2-normalized book vectors.

    A cold-start book must be matched to its likely readers, which the implicit model predicts and
    the rating model does not. A vector's norm reflects popularity, which cannot be inferred from
    a description.
    """
    pairs = distinct_pairs(train).withColumn("weight", F.lit(_RATED_WEIGHT))
    model = implicit.fit(pairs, iterations=_ITERATIONS)
    norm = F.sqrt(dot("features", "features", range(model.rank)))
    books_with_norm = model.books.withColumn("length", norm)
    unit_vector = vector(
        lambda i: f"nvl(try_divide(features[{i}], length), 0)", model.rank
    )
    books = books_with_norm.select("book_id", unit_vector.alias("features"), "bias")
    return FactorModel(model.users, books, model.rank)


def estimate_book_factors(model: FactorModel, descriptions: DataFrame) -> DataFrame:
    """Estimate `features` and `bias` for books in `descriptions` that are missing from the model.

    `descriptions` has columns `book_id`, `genre` and `review_text`, with any number of rows per
    book. A genre with no known books falls back to the global mean.
    """
    n_dims = model.rank + 1
    known_books = model.books.selectExpr(
        "book_id", "array_append(features, bias) AS actual"
    )
    genres = materialize(descriptions.select("book_id", "genre").distinct())
    priors = materialize(
        _genre_priors(genres, known_books, n_dims).join(known_books, "book_id", "left")
    )
    cold_start_books = priors.where("actual IS NULL")

    residuals = priors.where("actual IS NOT NULL").select(
        "book_id",
        vector(lambda i: f"actual[{i}] - prior[{i}]", n_dims).alias("residual"),
    )
    word_lists = materialize(_word_lists(descriptions, residuals))
    words = word_lists.selectExpr("book_id", "residual", "inline(words)")
    n_documents = (
        word_lists.where("residual IS NOT NULL").select("book_id").distinct().count()
    )
    word_stats = materialize(
        words.where("residual IS NOT NULL")
        .groupBy("word")
        .agg(
            vector(lambda i: f"sum(residual[{i}])", n_dims).alias("total"),
            F.count("*").alias("n_books"),
            F.expr(f"ln({n_documents} / count(*)) AS rarity"),
        )
    )
    adjustments = materialize(_mean_word_effects(words, word_stats, n_dims))
    sum_products, sum_squares = (
        F.sum(dot("pull", column, range(n_dims))) for column in ("residual", "pull")
    )
    (text_weight,) = (
        adjustments.join(residuals, "book_id")
        .agg(F.try_divide(sum_products, sum_squares))
        .first()
    )
    estimate = vector(
        lambda i: f"prior[{i}] + {max(text_weight or 0, 0)}D * nvl(pull[{i}], 0)",
        n_dims,
    )
    return (
        cold_start_books.join(adjustments, "book_id", "left")
        .select("book_id", estimate.alias("estimate"))
        .selectExpr(
            "book_id",
            f"slice(estimate, 1, {model.rank}) AS features",
            f"estimate[{model.rank}] AS bias",
        )
    )


def _mean_word_effects(
    words: DataFrame, word_stats: DataFrame, n_dims: int
) -> DataFrame:
    """Compute each book's TF-IDF-weighted mean word effect, leaving out its own `residual`."""
    damped_count = f"n_books - int(residual IS NOT NULL) + {WORD_DAMPING}D"
    effect = vector(
        lambda i: f"(total[{i}] - nvl(residual[{i}], 0)) / ({damped_count})", n_dims
    )
    return (
        _join_word_usage(words, word_stats)
        .select(
            "book_id", effect.alias("effect"), F.expr("ln(1 + n) * rarity AS weight")
        )
        .groupBy("book_id")
        .agg(_damped_mean("effect", "weight", TEXT_DAMPING, n_dims).alias("pull"))
    )


def _join_word_usage(words: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Join word statistics, broadcasting the most frequent words so only rare ones are shuffled."""
    broadcast_limit = task_size(word_stats.sparkSession, "wordsPerTask")
    if word_stats.count() <= broadcast_limit:
        return words.join(F.broadcast(word_stats), "word")
    frequent_words = F.broadcast(
        materialize(
            word_stats.orderBy(F.desc("n_books"), "word").limit(broadcast_limit)
        )
    )
    rare_words = words.join(frequent_words, "word", "left_anti")
    return words.join(frequent_words, "word").unionByName(
        rare_words.join(word_stats, "word")
    )


def _word_lists(descriptions: DataFrame, residuals: DataFrame) -> DataFrame:
    """Return each book's word counts (`words`) and `residual`, chunking books with very long text."""
    # Each word takes at least two characters, including its separator.
    chars_per_chunk = 2 * task_size(descriptions.sparkSession, "pairsPerPiece")
    n_chunks = F.expr(f"ceil(sum(length(review_text)) / {chars_per_chunk}) AS n_pieces")
    chunked_books = materialize(
        descriptions.groupBy("book_id").agg(n_chunks).where("n_pieces > 1")
    )
    replicated_residuals = residuals.join(chunked_books, "book_id", "left").selectExpr(
        "book_id", "residual", "explode(sequence(0L, nvl(n_pieces, 1) - 1)) AS piece"
    )
    return (
        _word_counts(descriptions)
        .join(chunked_books, "book_id", "left")
        .groupBy("book_id", F.expr("pmod(xxhash64(word), nvl(n_pieces, 1)) AS piece"))
        .agg(F.expr("sort_array(collect_list(struct(word, n))) AS words"))
        .join(replicated_residuals, ["book_id", "piece"], "left")
    )


def _word_counts(descriptions: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("review_text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)
    )
    return (
        descriptions.select("book_id", F.explode(words).alias("word"))
        .groupBy("book_id", "word")
        .agg(F.count("*").alias("n"))
    )


def _genre_priors(genres: DataFrame, known_books: DataFrame, n_dims: int) -> DataFrame:
    global_mean = known_books.selectExpr(
        *[f"coalesce(avg(actual[{i}]), 0D)" for i in range(n_dims)]
    ).first()
    centroids = (
        genres.join(known_books, "book_id")
        .groupBy("genre")
        .agg(vector(lambda i: f"avg(actual[{i}])", n_dims).alias("center"))
    )
    prior = vector(lambda i: f"coalesce(avg(center[{i}]), {global_mean[i]}D)", n_dims)
    genres_with_centroids = join_aggregate(genres, centroids, "genre", "left")
    return genres_with_centroids.groupBy("book_id").agg(prior.alias("prior"))


def _damped_mean(
    vector_col: str, weight_col: str, damping: float, n_dims: int
) -> Column:
    return vector(
        lambda i: f"sum({weight_col} * {vector_col}[{i}]) / (sum({weight_col}) + {damping}D)",
        n_dims,
    )

"""Evaluate predictions and ranked lists against held-out ratings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.metrics import (
    average_precision,
    ndcg_at,
    precision_at,
    rmse,
    weighted_mean,
)
from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.model import FactorModel
from shelfrank.operators.numbering import with_running_totals
from shelfrank.operators.ranking import (
    LIST_LENGTH,
    collapse_duplicate_entries,
    top_k_with_ties,
)
from shelfrank.operators.ratings import (
    SIDES,
    count_ratings,
    distinct_pairs,
    collapse_duplicates,
    expand_duplicates,
)
from shelfrank.operators.splits import held_out_rows, train_rows
from shelfrank.sources.scratch import materialize

ACTIVITY_BANDS = (0, 1, 10, 100, 1000)
HELD_OUT_CUTOFFS = (100,)
_ROW_COUNT_EXPRS = (
    "sum(copies) AS n_rows",
    "sum(if(score IS NULL, 0, copies)) AS scored_rows",
)


def compute_list_metrics(
    lists: DataFrame,
    hits: DataFrame,
    join_keys: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates from `functions.metrics` to `lists`, over the `hits` matched on `join_keys`."""
    matched = join_aggregate(hits, lists, join_keys)
    # If both sides of a union are partitioned by the key, Spark plans no shuffle for the
    # aggregation, which fails if adaptive query execution then partitions them differently.
    repartitioned = lists.repartition(F.xxhash64(*join_keys))
    return (
        matched.unionByName(repartitioned, allowMissingColumns=True)
        .groupBy(*lists.columns)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def number_hits(hits: DataFrame, partition_key: str) -> DataFrame:
    """Number each list's hits as `hit_no`. Assumes each list fits in a single array value."""
    return hits.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_key} ORDER BY list_position) AS hit_no",
    )


def mean_over_users(
    per_user: DataFrame, by: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Count `n_users` and average the metrics per group, weighting all users equally."""
    return per_user.groupBy(*by).agg(
        F.count("*").alias("n_users"),
        *[F.avg(name).alias(name) for name in metric_cols],
    )


def rating_error(model: FactorModel, ratings: DataFrame, train: DataFrame) -> DataFrame:
    """Compute RMSE per `split` for the model and a baseline predicting the mean training rating.

    Both are computed only on the rows that the model can score.
    """
    mean_rating = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    return (
        model.score(collapse_duplicates(ratings, "split"), keep_unknown=True)
        .groupBy("split")
        .agg(
            *map(F.expr, _ROW_COUNT_EXPRS),
            rmse("score", "copies").alias("rmse"),
            rmse(F.when(F.col("score").isNotNull(), mean_rating), "copies").alias(
                "baseline_rmse"
            ),
        )
    )


def error_by_history(
    model: FactorModel, splits: DataFrame, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute held-out error by user and book activity band, based on training rating counts."""
    predictions = model.score(
        collapse_duplicates(held_out_rows(splits)), keep_unknown=True
    )
    band_cases = " ".join(
        f"WHEN n_ratings >= {band} THEN {band}" for band in sorted(bands)[::-1]
    )
    for side in SIDES:
        rating_counts = count_ratings(train_rows(splits), side)
        predictions = join_aggregate(
            predictions, rating_counts, f"{side}_id", "left"
        ).selectExpr(
            *predictions.columns, f"CASE {band_cases} ELSE 0 END AS {side}_band"
        )
    return predictions.groupBy("user_band", "book_band").agg(
        *map(F.expr, _ROW_COUNT_EXPRS),
        weighted_mean(F.expr("score - rating"), "copies").alias("mean_error"),
        rmse("score", "copies").alias("rmse"),
    )


class HeldOutEvaluation:
    """Error and ranking metrics for a model's predictions on held-out rows.

    Only a user's own held-out rows are ranked, up to rank `list_length`. The predicted list and the
    relevant books thus come from the same rows, so almost every entry is a hit for any model.
    Use `CatalogEvaluation` to compare rankings. The `by` columns must be constant for each user.
    """

    def __init__(
        self,
        model: FactorModel,
        held_out: DataFrame,
        list_length: int = LIST_LENGTH,
        cutoffs: Sequence[int] = HELD_OUT_CUTOFFS,
        by: Sequence[str] = ("split",),
    ):
        self._rows = materialize(
            model.score(collapse_duplicates(held_out, *by), keep_unknown=True)
        )
        self.scored = self._rows.where("score IS NOT NULL")
        self._length, self._by = list_length, by
        self._metrics = {"average_precision": average_precision()}
        for k in cutoffs:
            self._metrics |= {
                f"precision_at_{k}": precision_at(k),
                f"ndcg_at_{k}": ndcg_at(k),
            }

    def per_user(self) -> DataFrame:
        """Return RMSE, average precision, precision and NDCG for each user with a scored row."""
        top_rated = distinct_pairs(top_k_with_ties(self._rows, "rating", self._length))
        relevant = materialize(top_rated.withColumn("is_hit", F.lit(1)))
        relevant_counts = relevant.groupBy("user_id").agg(
            F.count("*").alias("n_relevant")
        )
        errors = self.scored.groupBy("user_id", *self._by).agg(
            F.sum("copies").alias("scored_rows"), rmse("score", "copies").alias("rmse")
        )
        list_metrics = compute_list_metrics(
            relevant_counts, self._hits(relevant), ["user_id"], self._metrics
        )
        return errors.join(list_metrics, "user_id")

    def report(self) -> DataFrame:
        """Return the RMSE over all scored rows and the mean ranking metrics for each split."""
        return (
            self.per_user()
            .groupBy(*self._by)
            .agg(
                F.expr("sum(scored_rows) AS scored_rows"),
                F.expr("count(*) AS n_users"),
                F.expr(
                    "sqrt(sum(scored_rows * rmse * rmse) / sum(scored_rows)) AS rmse"
                ),
                *[F.avg(name).alias(name) for name in self._metrics],
            )
            .withColumnRenamed("average_precision", "mean_ap")
        )

    def _hits(self, relevant: DataFrame) -> DataFrame:
        ranked = (
            top_k_with_ties(
                collapse_duplicate_entries(self.scored, "score"), "score", self._length
            )
            .join(relevant, ["user_id", "book_id"], "left")
            .fillna({"is_hit": 0})
        )
        total_exprs = {"last_position": "copies", "last_hit": "is_hit * copies"}
        running_totals = with_running_totals(
            materialize(ranked), ["user_id"], ["rank", "book_id"], total_exprs
        )
        return expand_duplicates(running_totals.where("is_hit = 1")).selectExpr(
            "user_id",
            "last_position - copy AS list_position",
            "last_hit - copy AS hit_no",
        )

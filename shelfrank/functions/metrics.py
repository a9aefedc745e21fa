"""Aggregate expressions for rating error and ranking metrics.

Ranking metrics aggregate the hits of one list: rows with the `list_position` of a relevant book
and its `hit_no`, the cumulative hit count. They are normalized by the grouping column `n_relevant`.
A list without hits is represented by one row of nulls and scores 0. Definitions follow MLlib's
`RankingMetrics`, with binary relevance.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.vectors import literal


def rmse(prediction: Column | str = "score", weight_expr: str = "1") -> Column:
    """Compute the root mean squared error against `rating`, ignoring null predictions."""
    prediction_col = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sqrt(
        weighted_mean(F.pow(F.col("rating") - prediction_col, 2), weight_expr)
    )


def weighted_mean(value: Column, weight_expr: str) -> Column:
    """Compute the mean of non-null values, weighted by the SQL expression `weight_expr`."""
    weight = F.expr(weight_expr)
    return F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))


def average_precision() -> Column:
    return F.expr("coalesce(try_divide(sum(hit_no / list_position), n_relevant), 0D)")


def precision_at(k: int) -> Column:
    """Compute precision at `k`, dividing by `k` even if the list is shorter."""
    return F.expr(f"count_if(list_position <= {k:d}) / {k:d}")


def recall_at(k: int) -> Column:
    return F.expr(
        f"coalesce(try_divide(count_if(list_position <= {k:d}), n_relevant), 0D)"
    )


def ndcg_at(k: int) -> Column:
    dcg = F.expr(f"sum(if(list_position <= {k:d}, 1 / log2(list_position + 1), NULL))")
    ideal_dcgs = list(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
    )
    last_position = F.expr(f"int(least(n_relevant, {k:d}))")
    ideal_dcg = F.get(literal(ideal_dcgs, "array<double>"), last_position - 1)
    return F.coalesce(dcg / ideal_dcg, F.lit(0.0))

"""The bias baseline: the mean rating plus one offset per user and one per book."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_aggregate
from shelfrank.operators.ratings import OTHER_SIDE, SIDES
from shelfrank.session import map_concurrently, task_size
from shelfrank.sources.scratch import materialize, scratch_scope

# Truncate lineage at this interval to keep query plans small and limit recomputation on failure.
_SWEEPS_PER_CHECKPOINT = 3


class OffsetModel(NamedTuple):
    mean: float
    users: DataFrame
    books: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Ids not seen in training have an offset of 0."""
        prediction_sql = (
            f"{self.mean}D + coalesce(user_offset, 0) + coalesce(book_offset, 0)"
        )
        return (
            df.join(self.users, "user_id", "left")
            .join(self.books, "book_id", "left")
            .selectExpr(*df.columns, f"{prediction_sql} AS prediction")
        )


def fit_offsets(
    train: DataFrame, iterations: int = 10, damping: float = 10.0
) -> OffsetModel:
    """Fit book and user offsets by alternately setting them to their damped mean residual.

    An offset is the sum of its `n` residuals divided by `n + damping`. The only term that changes
    between iterations is `pull`, the sum of its neighbors' offsets. Pairs are stored as adjacency
    lists, so each iteration shuffles partial sums of that term rather than one row per pair.
    """
    with scratch_scope() as keep:
        pairs = materialize(
            train.groupBy("user_id", "book_id").agg(
                F.count("*").alias("n"), F.sum("rating").alias("total")
            )
        )
        (mean,) = pairs.selectExpr("coalesce(sum(total) / sum(n), 0D)").first()
        adjacency_dfs = map_concurrently(
            train.sparkSession, lambda side: _store_lists(pairs, side), SIDES
        )
        adjacency = dict(zip(SIDES, adjacency_dfs, strict=True))
        offset_sql = f"(total - n * {mean}D - pull) / (n + {damping}D)"

        def join_neighbor_sums(side: str, neighbor_sums: DataFrame | None) -> DataFrame:
            if neighbor_sums is None:
                return adjacency[side].withColumn("pull", F.lit(0.0))
            return join_aggregate(adjacency[side], neighbor_sums, "id")

        def propagate_offsets(side: str, neighbor_sums: DataFrame | None) -> DataFrame:
            return (
                join_neighbor_sums(side, neighbor_sums)
                .selectExpr(
                    f"{offset_sql} AS offset",
                    "counts",
                    "posexplode(partners) AS (place, id)",
                )
                .groupBy("id")
                .agg(F.expr("sum(counts[place] * offset) AS pull"))
            )

        def materialize_offsets(
            side: str, neighbor_sums: DataFrame | None
        ) -> DataFrame:
            chunks_by_id = join_neighbor_sums(side, neighbor_sums).groupBy(
                F.col("id").alias(f"{side}_id")
            )
            return keep(
                materialize(
                    chunks_by_id.agg(F.expr(f"first({offset_sql}) AS {side}_offset"))
                )
            )

        book_sums = None
        for iteration in range(1, iterations):
            book_sums = propagate_offsets("user", propagate_offsets("book", book_sums))
            if iteration % _SWEEPS_PER_CHECKPOINT == 0 or iteration == iterations - 1:
                book_sums = materialize(book_sums)
        user_sums = propagate_offsets("book", book_sums)
        return OffsetModel(
            mean,
            materialize_offsets("user", user_sums),
            materialize_offsets("book", book_sums),
        )


def _store_lists(pairs: DataFrame, side: str) -> DataFrame:
    """Materialize the adjacency lists for one side.

    Each `id` has its rating count `n`, rating sum `total`, and `partners` with their `counts`.
    A high-degree id is split across several rows, each holding a chunk of the two arrays.
    """
    chunk_size = task_size(pairs.sparkSession, "pairsPerPiece")
    edges = pairs.selectExpr(
        f"{side}_id AS id", f"{OTHER_SIDE[side]}_id AS partner", "n", "total"
    )
    agg_exprs = ("sum(n) AS whole_n", "sum(total) AS whole_total", "count(*) AS degree")
    high_degree_ids = materialize(
        edges.groupBy("id").agg(*map(F.expr, agg_exprs)).where(f"degree > {chunk_size}")
    )
    return materialize(
        edges.join(high_degree_ids, "id", "left")
        .groupBy(
            "id", F.expr(f"pmod(hash(partner), ceil(degree / {chunk_size})) AS piece")
        )
        .agg(
            F.expr("coalesce(max(whole_n), sum(n)) AS n"),
            F.expr("coalesce(max(whole_total), sum(total)) AS total"),
            F.expr("collect_list(struct(partner, n)) AS entries"),
        )
        .selectExpr(
            "id", "n", "total", "entries.partner AS partners", "entries.n AS counts"
        )
    )

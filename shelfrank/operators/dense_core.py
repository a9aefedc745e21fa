"""K-core filtering of the rating graph, so that every user and book has enough interactions."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.ratings import MIN_RATINGS, SIDES
from shelfrank.session import run_steps_concurrently
from shelfrank.sources.buckets import BucketSpec
from shelfrank.sources.scratch import discard, materialize


def compute_k_core(pairs: DataFrame, min_partners: int = MIN_RATINGS) -> DataFrame:
    """Return the distinct pairs of the largest subgraph with all degrees at least `min_partners`.

    Each pass prunes the nodes below the minimum degree and decrements their neighbors' degrees,
    until none are left to prune. Only the degree table is rewritten. Pairs are bucketed by both
    user id and book id, so each pass reads only the buckets of the pruned nodes.
    """
    pairs = materialize(pairs)
    is_low_degree = F.col("degree") < min_partners

    def materialize_degrees(degrees: DataFrame) -> tuple[DataFrame, int]:
        observation = Observation()
        materialized = materialize(
            degrees.observe(observation, F.count_if(is_low_degree).alias("n_weak"))
        )
        return materialized, observation.get["n_weak"]

    edges = pairs.selectExpr(
        "stack(2, 'user', user_id, book_id, 'book', book_id, user_id) AS (side, id, partner)"
    )
    buckets = BucketSpec.fitting(edges, ["side", "id"])
    bucketed_edges, (degrees, n_to_prune) = run_steps_concurrently(
        pairs.sparkSession,
        lambda: materialize(buckets.arrange(edges), ["bucket"]),
        lambda: materialize_degrees(
            edges.groupBy("side", "id").agg(F.count("*").alias("degree"))
        ),
    )
    while n_to_prune:
        pruned_nodes = broadcast_if_small(
            degrees.where(is_low_degree).select("side", "id"), n_to_prune
        )
        decrements = buckets.rows_for(bucketed_edges, pruned_nodes).selectExpr(
            "if(side = 'user', 'book', 'user')", "partner", "-1", "false"
        )
        changes = (
            degrees.where(~is_low_degree)
            .withColumn("is_kept", F.lit(True))
            .union(decrements)
        )
        updated_degrees = changes.groupBy("side", "id").agg(
            F.sum("degree").alias("degree"), F.max("is_kept").alias("is_kept")
        )
        previous_degrees = degrees
        degrees, n_to_prune = materialize_degrees(
            updated_degrees.where("is_kept").drop("is_kept")
        )
        discard(previous_degrees)
    discard(bucketed_edges)
    core = pairs
    for side in SIDES:
        core = core.join(_select_side_ids(degrees, side), f"{side}_id", "left_semi")
    return core.select(*pairs.columns)


def _select_side_ids(degrees: DataFrame, side: str) -> DataFrame:
    return degrees.where(f"side = '{side}'").selectExpr(f"id AS {side}_id")

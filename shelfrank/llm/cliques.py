"""Detect large cliques of near-duplicates without pairwise comparisons.

Jaccard distance is a metric. By the triangle inequality, texts within half the maximum distance of
a common center all match each other, so their edges can be counted without enumerating them. For
texts derived from a template, the shingles present in a majority of them form such a center.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import minhash
from shelfrank.llm.batches import Columns, annotate, as_bytes
from shelfrank.llm.skew import skew_lookup_join
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources.scratch import materialize

# Texts sampled to estimate a bucket's center. A poor center affects runtime, but not recall.
_CENTER_SAMPLE_SIZE = 15
_ROUNDING_MARGIN = 1e-9


def find_cliques(
    bucket_members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return nodes close to their bucket's center, with `clique` and its total `clique_weight`.

    `bucket_members` must be materialized and have `node`, `weight`, `text`, `crowd` (the oversized
    bucket's ID) and `slices` (the number of salt values for that bucket). A clique's ID is its
    smallest node. Buckets with the same center form a single clique.
    """

    def build_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        return [minhash.shingle_set(text, shingle_words) for text in as_bytes(texts)]

    def compute_center(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique_counts(
            np.concatenate(build_shingle_sets(sample["text"]))
        )
        center = np.sort(shingles[2 * counts > sample.num_rows]).tobytes()
        return (
            sample.select(["crowd", "slices"])
            .slice(0, 1)
            .append_column("centre", [[center]])
        )

    def compute_similarity(texts: pa.Array, centers: pa.Array) -> Columns:
        center_sets = (
            np.frombuffer(center, np.uint64) for center in centers.to_pylist()
        )
        return [list(map(minhash.similarity, build_shingle_sets(texts), center_sets))]

    centers = (
        top_k_per_group(
            bucket_members, ["crowd"], "xxhash64(node)", _CENTER_SAMPLE_SIZE
        )
        .groupBy("crowd")
        .applyInArrow(compute_center, "crowd bigint, slices bigint, centre binary")
        .selectExpr("crowd", "explode(sequence(0, slices - 1)) AS slice", "centre")
    )
    salted = bucket_members.withColumn(
        "slice", F.pmod(F.xxhash64("node"), F.col("slices"))
    )
    with_centers = salted.join(centers, ["crowd", "slice"])
    clique_members = materialize(
        annotate(
            with_centers,
            [F.col("text"), F.col("centre")],
            compute_similarity,
            "similarity double",
        )
        .where(F.col("similarity") > (1 + threshold) / 2 + _ROUNDING_MARGIN)
        .select("node", "weight", F.sha2("centre", 256).alias("centre"))
    )
    clique_stats = clique_members.groupBy("centre").agg(
        F.min("node").alias("clique"), F.sum("weight").alias("clique_weight")
    )
    labeled = skew_lookup_join(
        clique_members,
        materialize(clique_stats),
        "centre",
        uses="clique_weight",
        salt="node",
    )
    return labeled.select("node", "clique", "clique_weight")

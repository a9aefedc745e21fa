"""Connected components, computed over an edge DataFrame or in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.skew import skew_lookup_join
from shelfrank.sources.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with a `component`, identified by one of its nodes.

    Each iteration assigns every node to the minimum of itself and its neighbors under a new
    ordering, then contracts each group into one node (Lacki et al., 2018). The number of
    iterations is logarithmic in the component size, even for a path graph.
    """
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, len(leader_mappings)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, leaders, "a", "b"), leaders, "b", "a"
        )
        previous_edges = edges
        edges = materialize(contracted.where("a != b").distinct())
        if leader_mappings:
            discard(previous_edges)
        leader_mappings.append(leaders)

    labels = leader_mappings[0].selectExpr("node", "leader AS component")
    for leaders in leader_mappings[1:]:
        labels = _relabel_nodes(labels, leaders, "component", "node")
    return labels


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")

    def build_sort_key(node_col: str):
        # Tasks link nodes to their smallest connected node, so ID order works best in iteration 0.
        order = F.xxhash64(F.lit(iteration), node_col) if iteration else F.col(node_col)
        return F.struct(order.alias("order"), F.col(node_col).alias("node"))

    leader = F.min(F.least(build_sort_key("node"), build_sort_key("other")))
    return neighbors.groupBy("node").agg(
        leader["node"].alias("leader"), F.count("*").alias("degree")
    )


def _relabel_nodes(
    df: DataFrame, leaders: DataFrame, node_col: str, other_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.withColumnRenamed("node", node_col)
    joined = skew_lookup_join(
        df, lookup, node_col, uses="degree", salt=other_col, how="left"
    )
    return joined.select(other_col, F.coalesce("leader", node_col).alias(node_col))

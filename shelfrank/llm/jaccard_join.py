"""Similarity self-join of a corpus, using Jaccard similarity over word n-grams.

1. Documents with identical shingle sets are deduplicated into one node, so they add no comparisons.
2. Nodes whose MinHash signatures collide in an LSH band share a bucket. A bucket too large for one
   task is split into slices, and each pair of slices forms a tile. Near-duplicates of one template
   in such a bucket are first proven to form a clique, whose pairs need no comparison.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once its posterior
   probability of meeting the threshold falls below the tolerance. Each pair is assigned to the
   first band it collides in, so it is compared only once.
4. Text is joined only to nodes with a remaining candidate pair, and those pairs are scored exactly.

Candidate pairs exist only inside tasks. For clustering, a tile emits each node's link count and one
edge that preserves its connectivity. Near-duplicates outside a clique still take quadratic work,
distributed over as many tiles as needed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfrank.llm import minhash
from shelfrank.llm.arrays import bounded_slices, concat_ranges, run_offsets
from shelfrank.llm.bands import NODES_PER_SLICE, BandIndex
from shelfrank.llm.batches import Columns, annotate, as_bytes, map_groups
from shelfrank.llm.cliques import find_cliques
from shelfrank.llm.columns import (
    document_key,
    first_row,
    text_or_empty,
    unwrap_row,
    wrap_row,
)
from shelfrank.llm.components import connected_components, local_connected_components
from shelfrank.llm.skew import skew_lookup_join
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6

_PAIRS_PER_BATCH = 100_000


class _MatchConfig(NamedTuple):
    """Parameters a task uses to find similar pairs within its tiles."""

    shingle_words: int
    threshold: float
    band_width: int
    fewest_matches: list[int]

    def candidates(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row index pairs that pass pruning. Each tile must be sorted by `side`."""
        tiles, sides, bands, cliques, sizes = (
            rows[name].to_numpy() for name in ("tile", "side", "band", "clique", "size")
        )
        values = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), minhash.VALUE_TYPE
        )
        signatures = values.reshape(len(tiles), -1)
        keys = minhash.band_keys(signatures, self.band_width)
        starts = np.where(
            sides == 0, np.arange(1, len(tiles) + 1), _run_stops(tiles, sides)
        )
        n_pairs = _run_stops(tiles) - starts
        for chunk in bounded_slices(n_pairs, _PAIRS_PER_BATCH):
            left = np.repeat(np.arange(chunk.start, chunk.stop), n_pairs[chunk])
            left, right = _deduplicate_band_pairs(
                keys, bands, left, concat_ranges(starts[chunk], n_pairs[chunk])
            )
            size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            eligible = (size_ratio >= self.threshold) & (
                cliques[left] != cliques[right]
            )
            yield minhash.prune_candidate_pairs(
                signatures, left[eligible], right[eligible], self.fewest_matches
            )

    def links(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's row index pairs that meet the threshold, with their similarities."""
        offsets = run_offsets(rows["tile"].to_numpy())
        for start, length in zip(offsets, np.diff(offsets)):
            tile = rows.slice(start, length)
            left, right = map(np.concatenate, zip(*self.candidates(tile)))
            texts = as_bytes(tile["text"])
            shingle_sets = [
                minhash.shingle_set(text, self.shingle_words) for text in texts
            ]
            similarity = minhash.similarities(shingle_sets, left, right)
            is_match = similarity >= self.threshold
            yield start + left[is_match], start + right[is_match], similarity[is_match]


class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    There are no false positives. With the defaults, the false negative rate is about 1e-5 at the
    threshold and below 1e-7 at a similarity of 0.85. Text is split on ASCII whitespace, and only
    A-Z is lowercased. A text with fewer than `shingle_words` words is a single shingle, so it only
    matches the same word sequence; null, empty and blank texts match each other. Every row is a
    document, even if its `doc_id` is null or duplicated. Only `doc_id` and `text` affect the
    result, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tolerance: float = TOLERANCE,
        nodes_per_slice: int = NODES_PER_SLICE,
    ):
        min_matches = minhash.fewest_matches(threshold, tolerance)
        self._rule = _MatchConfig(
            shingle_words, threshold, minhash.band_width(threshold), min_matches
        )
        self._rows = wrap_row(docs, document=document_key())
        self._sketches = materialize(_compute_sketches(self._rows, shingle_words))
        self._nodes = materialize(_deduplicate_sketches(self._sketches))
        self._bands = BandIndex(self._nodes, self._rule.band_width, nodes_per_slice)

    def classes(self) -> DataFrame:
        """Return one row per document with its near-duplicate cluster (connected component).

        `class_id` is the cluster's smallest `doc_id` and `class_size` is its row count. `kept`
        flags exactly one row per cluster, the one with the smallest ID (nulls last). `n_links`
        counts the other rows that meet the threshold. `representative_id` is the ID that
        represents the row in `pairs`.
        """
        return self._classified().select(
            F.col("document.id").alias("doc_id"),
            "class_id",
            "n_links",
            "class_size",
            "kept",
            "representative_id",
        )

    def pairs(self) -> DataFrame:
        """Return `doc_id_a`, `doc_id_b` and `jaccard` for each link between distinct shingle sets.

        Each set is identified by its smallest `doc_id`. Groups of near-duplicates yield many pairs.
        """
        rule = self._rule

        def emit_pairs(rows: pa.RecordBatch) -> Iterator[Columns]:
            ids = rows["document"].field("id")
            for left, right, similarity in rule.links(rows):
                yield ids.take(left), ids.take(right), similarity

        schema = "a bigint, b bigint, jaccard double"
        matches = map_groups(
            self._candidate_tiles(self._nodes), "tile", emit_pairs, schema, ["side"]
        )
        return matches.selectExpr(
            "if(b < a, b, a) AS doc_id_a", "if(b < a, a, b) AS doc_id_b", "jaccard"
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input to the `kept` row of each cluster, with its original columns."""
        members = self._classified().where("class_size > 1")
        keep_flags = materialize(
            members.groupBy("document").agg(
                F.max("kept").alias("kept"), F.count("*").alias("n")
            )
        )
        salt = F.spark_partition_id()
        rows = skew_lookup_join(
            self._rows, keep_flags, "document", uses="n", salt=salt, how="left"
        )
        unique_rows = rows.where("n IS NULL OR kept AND n = 1")
        if keep_flags.where("kept AND n > 1").isEmpty():
            return unwrap_row(unique_rows)
        return unwrap_row(
            unique_rows.unionByName(
                rows.where("kept AND n > 1").dropDuplicates(["document"])
            )
        )

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        """Join the document `text` onto the given nodes."""
        selected_nodes = materialize(nodes)
        join_keys = broadcast_if_small(
            selected_nodes.select("document"), selected_nodes.count()
        )
        texts = (
            self._rows.select("document", text_or_empty("row.text").alias("text"))
            .join(join_keys, "document", "left_semi")
            .dropDuplicates(["document"])
        )
        return selected_nodes.join(texts, "document")

    def _candidate_tiles(self, nodes: DataFrame) -> DataFrame:
        """Return the tile rows that still have a candidate pair after pruning, with their text."""
        candidates = materialize(
            _filter_rows_with_candidates(self._bands.tiles(nodes), self._rule)
        )
        return candidates.join(
            self._with_texts(nodes.join(candidates, "node", "left_semi")), "node"
        )

    def _nodes_in_cliques(self) -> DataFrame:
        if not self._bands.is_crowded:
            return self._nodes
        hot_buckets = self._bands.crowds().join(
            self._nodes.select("node", "document", "weight"), "node"
        )
        texts = materialize(self._with_texts(hot_buckets))
        cliques = materialize(
            find_cliques(texts, self._rule.shingle_words, self._rule.threshold)
        )
        joined = self._nodes.drop("clique", "clique_weight").join(
            cliques, "node", "left"
        )
        clique = F.coalesce("clique", "node")
        weight = F.coalesce("clique_weight", "weight")
        return materialize(
            joined.withColumns({"clique": clique, "clique_weight": weight})
        )

    def _linked_nodes(self) -> DataFrame:
        """Return the nodes that have duplicates or links, with their `component` and `n_links`."""
        rule, nodes = self._rule, self._nodes_in_cliques()
        tiles = self._candidate_tiles(nodes)
        schema = "node bigint, root bigint, n_links bigint"
        tile_edges = map_groups(
            tiles, "tile", partial(_summarize_links, rule=rule), schema, ["side"]
        )
        clique_edges = nodes.selectExpr(
            "node", "clique AS root", "clique_weight - weight AS n_links"
        )
        edges = materialize(tile_edges.unionByName(clique_edges.where("n_links > 0")))
        components = connected_components(edges.selectExpr("node AS a", "root AS b"))
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        return (
            self._nodes.join(degrees.join(components, "node"), "node", "left")
            .where("weight > 1 OR n_links > 0")
            .selectExpr(
                "digest",
                "node",
                "weight",
                "document.id AS representative_id",
                "coalesce(component, node) AS component",
                "weight - 1 + coalesce(n_links, 0) AS n_links",
            )
        )

    def _classified(self) -> DataFrame:
        nodes = materialize(self._linked_nodes())
        representative = first_row("representative_id", "node").alias("first")
        clusters = materialize(
            nodes.groupBy("component").agg(
                representative, F.sum("weight").alias("class_size")
            )
        )
        assignments = materialize(
            skew_lookup_join(
                nodes, clusters, "component", uses="class_size", salt="node"
            )
        )
        rows = skew_lookup_join(
            self._sketches,
            assignments,
            "digest",
            uses="weight",
            salt="row_key",
            how="left",
        )
        return rows.selectExpr(
            "document",
            "coalesce(first.doc_id, document.id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(row_key = first.row_key, true) AS kept",
            "coalesce(representative_id, document.id) AS representative_id",
        )


def _compute_sketches(rows: DataFrame, shingle_words: int) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple[bytes, int, bytes]:
        shingles = minhash.shingle_set(text, shingle_words)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            minhash.signature(shingles).tobytes(),
        )

    sketches = annotate(
        rows.select("document", text_or_empty("row.text").alias("text")),
        [F.col("text")],
        lambda texts: list(zip(*map(compute_sketch, as_bytes(texts)))),
        "digest binary, size bigint, signature binary",
    )
    return sketches.drop("text").withColumn("row_key", F.monotonically_increasing_id())


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, keyed by its first row; `weight` is its row count.

    Each node starts as a singleton clique.
    """
    representative = first_row(
        "document.id", "row_key", "document", "size", "signature"
    )
    return (
        sketches.groupBy("digest")
        .agg(representative.alias("first"), F.count("*").alias("weight"))
        .selectExpr(
            "digest",
            "weight",
            "first.row_key AS node",
            "first.row_key AS clique",
            "weight AS clique_weight",
            "first.document",
            "first.size",
            "first.signature",
        )
    )


def _filter_rows_with_candidates(tiles: DataFrame, rule: _MatchConfig) -> DataFrame:
    def filter_batch(rows: pa.RecordBatch) -> Iterator[Columns]:
        has_candidate = np.zeros(rows.num_rows, dtype=bool)
        for left, right in rule.candidates(rows):
            has_candidate[left] = has_candidate[right] = True
        yield rows.select(["tile", "side", "band", "node"]).filter(
            has_candidate
        ).columns

    schema = "tile bigint, side tinyint, band int, node bigint"
    return map_groups(tiles, "tile", filter_batch, schema, order=["side"])


def _summarize_links(rows: pa.RecordBatch, rule: _MatchConfig) -> Iterator[Columns]:
    """Yield each linked node, its tile-local root (smallest connected node) and weighted degree."""
    nodes = rows["node"].to_numpy()
    weights = rows["weight"].to_numpy()
    roots = nodes.copy()
    n_links = np.zeros_like(weights)
    for left, right, _ in rule.links(rows):
        np.add.at(n_links, left, weights[right])
        np.add.at(n_links, right, weights[left])
        if len(left):
            start, stop = left.min(), right.max() + 1
            sorted_nodes, ranks = np.unique(nodes[start:stop], return_inverse=True)
            root_ranks = local_connected_components(
                len(sorted_nodes), ranks[left - start], ranks[right - start]
            )
            roots[start:stop] = sorted_nodes[root_ranks[ranks]]
    yield nodes[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _run_stops(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end offset of each row's run of equal keys."""
    offsets = run_offsets(*keys)
    return np.repeat(offsets[1:], np.diff(offsets))


def _deduplicate_band_pairs(
    keys: np.ndarray, bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collide in an earlier band than their tile's."""
    for band in range(bands[left].max(initial=0)):
        is_new = (keys[band][left] != keys[band][right]) | (bands[left] <= band)
        left, right = left[is_new], right[is_new]
    return left, right

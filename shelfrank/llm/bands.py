"""LSH banding: bucket nodes by signature band and split the buckets into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import minhash
from shelfrank.llm.skew import skew_lookup_join
from shelfrank.sources.scratch import materialize

NODES_PER_SLICE = 1024
_SHINGLES_PER_SLICE = 1_000_000


class BandIndex:
    """An index of LSH buckets with multiple nodes. `nodes` needs `node`, `size` and `signature`."""

    def __init__(
        self, nodes: DataFrame, band_width: int, nodes_per_slice: int = NODES_PER_SLICE
    ):
        self._nodes_per_slice = nodes_per_slice
        n_bands = minhash.N_HASHES // band_width
        n_bytes = band_width * minhash.VALUE_TYPE.itemsize
        members = nodes.selectExpr(
            "*", f"explode(sequence(0, {n_bands - 1})) AS band"
        ).selectExpr(
            "node",
            "size",
            "band",
            f"xxhash64(band, substring(signature, band * {n_bytes} + 1, {n_bytes})) AS bucket",
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("n"),
            self._slices(F.count("*"), F.sum("size")).alias("slices"),
        )
        shared_buckets = materialize(bucket_stats.where("n > 1"))
        self._members = materialize(
            skew_lookup_join(members, shared_buckets, "bucket", uses="n", salt="node")
        )
        self.is_crowded = not shared_buckets.where("slices > 1").isEmpty()

    def crowds(self) -> DataFrame:
        """Return each `node` in a multi-slice bucket, its largest one as `crowd`, and `slices`."""
        largest = F.max(F.struct("n", "bucket", "slices")).alias("largest")
        largest_by_node = self._members.where("slices > 1").groupBy("node").agg(largest)
        return largest_by_node.selectExpr(
            "node", "largest.bucket AS crowd", "largest.slices"
        )

    def tiles(self, nodes: DataFrame) -> DataFrame:
        """Return a row per node and `tile`, so each pair in a bucket shares just one of its tiles.

        Within a tile, `side` 0 is compared with itself, or side -1 with side 1. `nodes` must also
        have a `clique` column; pairs within the same clique may be skipped.
        """
        assignments = self._members.where("slices = 1").selectExpr(
            "bucket", "band", "node", "0L AS own", "0L AS other"
        )
        if self.is_crowded:
            assignments = assignments.unionByName(
                self._sliced(nodes.select("node", "clique"))
            )
        return assignments.join(nodes, "node").selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "tinyint(sign(own - other)) AS side",
            *("band", "node", "clique", "size", "signature"),
        )

    def _sliced(self, cliques: DataFrame) -> DataFrame:
        """Assign oversized buckets' members an `own` slice, with a row per `other` slice to compare.

        The bucket's largest clique gets the last slices, which are only compared with slices
        outside that clique.
        """
        members = self._members.where("slices > 1").join(cliques, "node")
        clique_stats = members.groupBy("bucket", "clique").agg(
            F.count("*").alias("n"), F.sum("size").alias("size")
        )
        largest = F.max(F.struct("n", "size", "clique"))
        slice_counts = clique_stats.groupBy("bucket").agg(
            F.sum("n").alias("uses"),
            largest["clique"].alias("main"),
            self._slices(largest["n"], largest["size"]).alias("in_main"),
            self._slices(
                F.sum("n") - largest["n"], F.sum("size") - largest["size"]
            ).alias("in_rest"),
        )
        slice_expr = "if(clique = main, in_rest + pmod(hash(node), in_main), pmod(hash(node), in_rest))"
        return (
            skew_lookup_join(
                members,
                materialize(slice_counts.where("in_rest > 0")),
                "bucket",
                "uses",
                salt="node",
            )
            .withColumn("n_met", F.expr("in_rest + if(clique = main, 0, in_main)"))
            .withColumn("own", F.expr(slice_expr))
            .selectExpr(
                "bucket",
                "band",
                "node",
                "own",
                "explode(sequence(0, n_met - 1)) AS other",
            )
        )

    def _slices(self, n_nodes: Column, n_shingles: Column) -> Column:
        return F.ceil(
            F.greatest(
                n_nodes / self._nodes_per_slice, n_shingles / _SHINGLES_PER_SLICE
            )
        )

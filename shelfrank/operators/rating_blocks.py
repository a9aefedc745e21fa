"""Block-partitioned rating matrix for solving all user or all book factors in a single pass.

Ids are hash-partitioned into blocks. Each task solves as many blocks as it can while keeping their
neighbors' factor vectors in memory, and a vector is sent once to each task that needs it rather
than once per rating. Duplicate ratings of a user-book pair are aggregated into a count and a sum.
High-degree ids are split across blocks, and their partial normal equations are summed afterwards.

The more tasks there are, the more copies of each vector a shuffle has to write. Large datasets are
therefore solved without a shuffle: each task reads its own blocks and scans the stored factor
table for the vectors it needs. Like a broadcast, this has a size limit, `scanBytesPerTask`, above
which the solver falls back to shuffling the vectors.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfrank.functions.least_squares import (
    solve_share,
    solve_summed_equations,
    solve_turns,
)
from shelfrank.functions.parcels import PACKED_BLOCK_SCHEMA, pack_by_block, unpack_block
from shelfrank.functions.vectors import union_with_empty_arrays
from shelfrank.operators.ratings import (
    OTHER_SIDE,
    SIDES,
    unpivot_by_side,
    row_weight_sql,
)
from shelfrank.operators.scans import MAX_SCANS, union_as_partitions, store_scan_results
from shelfrank.session import MAX_TASKS, map_concurrently, task_size
from shelfrank.sources.scratch import (
    discard,
    extend,
    transfer_ownership,
    cache_table,
    is_stored,
    materialize,
)

# Below this many pairs, task startup overhead exceeds the compute time.
_MIN_BLOCK_SIZE = 20_000
_SAMPLES_PER_PIECE = 100
_BYTES_PER_ENTRY = 24
_HEADER_SCHEMA = "id bigint, routes array<int>, n_ratings bigint, is_piece boolean"
_ENTRIES_SCHEMA = "partners array<bigint>, counts array<bigint>, totals array<double>"
_PAIR_DTYPE = np.dtype(
    {
        "names": ["id", "is_piece", "partner", "route", "n", "total"],
        "formats": [np.int64, bool, np.int64, np.int32, np.int64, float],
    }
)


class RatingBlocks:
    """Ratings materialized once by user and once by book, for reuse across iterations and fits.

    Fewer blocks mean fewer copies of each vector, so the block count is the minimum needed to fit
    in memory and to use the available cores, which are shared among `concurrent_fits` fits. A block
    fits in `bytesPerBlock` even if every pair needs a distinct vector of length `width`. `ratings`
    may be pre-aggregated. If `books` is given, only the ratings of its `book_id`s are used.
    """

    def __init__(
        self,
        ratings: DataFrame,
        width: int,
        concurrent_fits: int = 1,
        books: DataFrame | None = None,
    ):
        spark = ratings.sparkSession
        weight_sql = row_weight_sql(ratings)
        pairs = ratings.groupBy(
            *[F.expr(f"bigint({side}_id) AS {side}_id") for side in SIDES]
        ).agg(
            F.expr(f"sum({weight_sql}) AS n"),
            F.expr(f"double(sum({weight_sql} * rating)) AS total"),
        )
        pairs = materialize(
            pairs if books is None else pairs.join(books, "book_id", "left_semi")
        )
        split_size = task_size(spark, "pairsPerPiece")
        degrees = _estimate_degrees(
            pairs, one_in=max(1, split_size // _SAMPLES_PER_PIECE)
        )
        degree_stats = (
            degrees.groupBy("side").agg(F.sum("degree"), F.max("degree")).collect()
        )
        n_pairs = max((total for _, total, _ in degree_stats), default=1)
        cores = math.ceil(spark.sparkContext.defaultParallelism / concurrent_fits)
        blocks_for_memory = max(
            math.ceil(n_pairs / task_size(spark, "pairsPerBlock")),
            math.ceil(
                n_pairs
                * (_BYTES_PER_ENTRY + 8 * width)
                / task_size(spark, "bytesPerBlock")
            ),
        )
        self.n_blocks = max(
            blocks_for_memory, min(cores, math.ceil(n_pairs / _MIN_BLOCK_SIZE))
        )
        self._is_large = blocks_for_memory > 1
        self._list_bytes = n_pairs * _BYTES_PER_ENTRY
        skewed_sides = [
            side for side, _, max_degree in degree_stats if max_degree > split_size
        ]

        pair_splits = pairs.selectExpr("*", "1 AS user_pieces", "1 AS book_pieces")
        for side in skewed_sides:
            skewed_ids = degrees.where(
                f"side = '{side}' AND degree > {split_size}"
            ).selectExpr(
                f"id AS {side}_id", f"ceil(degree / {split_size}) AS {side}_pieces"
            )
            pair_splits = pair_splits.drop(f"{side}_pieces").join(
                materialize(skewed_ids), f"{side}_id", "left"
            )
        adjacency_lists = map_concurrently(
            spark, partial(self._store_lists, pair_splits.fillna(1)), SIDES
        )
        self._lists = dict(zip(SIDES, adjacency_lists, strict=True))
        self._cut_ids = {
            side: materialize(_cut_ids(self._lists[side])) for side in skewed_sides
        }
        discard(pairs)
        self._task_counts = range(cores, self.n_blocks, cores)
        self._ids_by_routes = {
            side: self.ids(side).groupBy(F.size("routes")).count().collect()
            for side in (SIDES if self._is_large else ())
        }

    def ids(self, side: str) -> DataFrame:
        """Return each `id` of a side with its `routes`, the blocks that need its vector."""
        unsplit_ids = self._lists[side].where("NOT is_piece").select("id", "routes")
        return (
            unsplit_ids.unionByName(self._cut_ids[side])
            if side in self._cut_ids
            else unsplit_ids
        )

    def cut_ids(self, side: str) -> DataFrame:
        """Return the high-degree subset of `ids` whose ratings are split across blocks."""
        return self._cut_ids[side] if side in self._cut_ids else self.ids(side).limit(0)

    def n_tasks(self, side: str, width: int) -> int:
        """Return the fewest tasks, in full waves, whose vectors and adjacency lists fit in memory."""
        spark = self._lists[side].sparkSession
        max_vectors = task_size(spark, "vectorBytesPerTask") / (8 + 8 * width)
        max_fraction = task_size(spark, "bytesPerBlock") / self._list_bytes

        def fits_in_memory(n_tasks: int) -> bool:
            fraction = math.ceil(self.n_blocks / n_tasks) / self.n_blocks
            route_histogram = self._ids_by_routes[OTHER_SIDE[side]]
            n_vectors = sum(
                n_ids * (1 - (1 - fraction) ** n_routes)
                for n_routes, n_ids in route_histogram
            )
            return n_vectors <= max_vectors and fraction <= max_fraction

        feasible_counts = self._task_counts[
            bisect_left(self._task_counts, True, key=fits_in_memory) :
        ]
        return min(feasible_counts, default=self.n_blocks)

    def solve(
        self,
        side: str,
        fixed_factors: DataFrame,
        rank: int,
        regs: Sequence[float],
        background: np.ndarray | None = None,
        with_errors: bool = False,
        is_interim: bool = False,
    ) -> DataFrame:
        """Solve for the least-squares factors of one side, given the other side's `fixed_factors`.

        Both tables have `id`, `routes` and `features`; the result also has `n_ratings`. `features`
        concatenates one vector of length `rank` per regularization value in `regs`, so several
        models are fitted in one pass. See `least_squares` for `background` and `with_errors`;
        `error` is 0 for the `cut_ids`. Set `is_interim` if only the next half-step reads the result.
        It may then be cached in memory instead of written, in which case it depends on `fixed_factors`.
        """
        schema = f"{_HEADER_SCHEMA}{', error double' if with_errors else ''}, features array<double>"
        options = {"regs": regs, "background": background, "with_errors": with_errors}
        width = rank * len(regs)
        n_tasks = self.n_tasks(side, width)
        if self._can_scan(side, width, n_tasks):
            stored_factors = (
                fixed_factors
                if is_stored(fixed_factors)
                else cache_table(fixed_factors)
            )
            task_inputs = self._scan_shares(side, stored_factors, n_tasks)
            solved = task_inputs.mapInArrow(partial(solve_share, **options), schema)
            if is_interim and stored_factors is fixed_factors:
                solved = store_scan_results(
                    solved, n_tasks, self.n_tasks(OTHER_SIDE[side], width)
                )
            else:
                solved = materialize(solved)
            if stored_factors is not fixed_factors:
                discard(stored_factors)
        else:
            task_inputs = self._shuffle_shares(side, fixed_factors, n_tasks)
            solved = task_inputs.mapInArrow(partial(solve_turns, **options), schema)
            if side not in self._cut_ids:
                return solved.drop("is_piece")
            solved = materialize(solved)
        if side in self._cut_ids:
            split_factors = _solve_split_ids(solved.where("is_piece"), rank, background)
            with_routes = split_factors.join(self._cut_ids[side], "id")
            solved = extend(
                solved, with_routes.selectExpr("*", "false AS is_piece", "0D AS error")
            )
        return transfer_ownership(solved, solved.where("NOT is_piece").drop("is_piece"))

    def _can_scan(self, side: str, width: int, n_tasks: int) -> bool:
        if not self._is_large or n_tasks > MAX_SCANS:
            return False
        n_vectors = sum(n_ids for _, n_ids in self._ids_by_routes[OTHER_SIDE[side]])
        max_scan_bytes = task_size(self._lists[side].sparkSession, "scanBytesPerTask")
        return n_vectors * (8 + 8 * width) <= max_scan_bytes

    def _scan_shares(
        self, side: str, fixed_factors: DataFrame, n_tasks: int
    ) -> DataFrame:
        """Build one partition per task with its vectors (`turn` 0) and adjacency lists (`turn` 1)."""
        factor_rows = fixed_factors.selectExpr(
            "0 AS turn",
            "id",
            "routes AS needed_in",
            "cast(features AS array<double>) AS features",
        )
        input_df = union_with_empty_arrays(
            factor_rows, self._lists[side].selectExpr("1 AS turn", "*")
        )

        def select_task_input(task_id: int) -> DataFrame:
            block_ids = ", ".join(map(str, range(task_id, self.n_blocks, n_tasks)))
            predicate = f"if(turn = 0, arrays_overlap(needed_in, array({block_ids})), block IN ({block_ids}))"
            return input_df.where(predicate).drop("needed_in", "block")

        return union_as_partitions([*map(select_task_input, range(n_tasks))])

    def _shuffle_shares(
        self, side: str, fixed_factors: DataFrame, n_tasks: int
    ) -> DataFrame:
        """Shuffle and sort so each task reads its vectors (even `turn`), then its adjacency lists."""
        factor_rows = fixed_factors.selectExpr(
            f"explode(array_distinct(transform(routes, route -> route % {n_tasks} * 2))) AS turn",
            "id",
            "cast(features AS array<double>) AS features",
        )
        adjacency_lists = self._lists[side].selectExpr(
            f"block % {n_tasks} * 2 + 1 AS turn", "*"
        )
        return (
            union_with_empty_arrays(factor_rows, adjacency_lists.drop("block"))
            .repartitionById(min(n_tasks, MAX_TASKS), F.expr("int(turn DIV 2)"))
            .sortWithinPartitions("turn")
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(min(self.n_blocks, MAX_TASKS), "block").groupBy(
            "block"
        )

    def _block_of(self, side: str) -> str:
        """Return the SQL expression that assigns a pair to a block when solving for `side`."""
        base_block = f"pmod(xxhash64({side}_id), {self.n_blocks})"
        salt = f"pmod(hash({OTHER_SIDE[side]}_id), {side}_pieces)"
        return f"int(({base_block} + {salt}) % {self.n_blocks})"

    def _store_lists(self, pairs: DataFrame, side: str) -> DataFrame:
        other_side = OTHER_SIDE[side]
        block_pairs = pairs.selectExpr(
            f"{self._block_of(side)} AS block",
            f"{side}_id AS id",
            f"{side}_pieces > 1 AS is_piece",
            f"{other_side}_id AS partner",
            f"{self._block_of(other_side)} AS route",
            "n",
            "total",
        )
        schema = f"block int, {_HEADER_SCHEMA}, {_ENTRIES_SCHEMA}"
        packed_pairs = block_pairs.mapInArrow(
            partial(pack_by_block, fields=_PAIR_DTYPE), PACKED_BLOCK_SCHEMA
        )
        adjacency_lists = self._by_block(packed_pairs).applyInArrow(
            _to_adjacency_lists, schema
        )
        return materialize(adjacency_lists, ["block"] if self._is_large else [])


def _estimate_degrees(pairs: DataFrame, one_in: int) -> DataFrame:
    """Estimate each id's number of neighbors from a sample. This only affects task sizing."""
    sample = pairs.where(f"pmod(xxhash64(user_id, book_id), {one_in}) = 0")
    return (
        unpivot_by_side(sample)
        .groupBy("side", "id")
        .agg(F.expr(f"count(*) * {one_in} AS degree"))
    )


def _to_adjacency_lists(parcels: pa.Table) -> pa.Table:
    """Aggregate a block into one row per id. Neighbors are sorted so later sums are reproducible."""
    aggregations = {
        "routes": ("route", "distinct"),
        "n_ratings": ("n", "sum"),
        "partners": ("partner", "list"),
        "counts": ("n", "list"),
        "totals": ("total", "list"),
    }
    pairs = unpack_block(parcels, _PAIR_DTYPE)
    grouped = pairs.sort_by("partner").group_by(
        ["block", "id", "is_piece"], use_threads=False
    )
    aliases = {"_".join(aggregate): name for name, aggregate in aggregations.items()}
    return grouped.aggregate(list(aggregations.values())).rename_columns(aliases)


def _cut_ids(adjacency_lists: DataFrame) -> DataFrame:
    return (
        adjacency_lists.where("is_piece")
        .selectExpr("id", "explode(routes) AS route")
        .groupBy("id")
        .agg(F.collect_set("route").alias("routes"))
    )


def _solve_split_ids(
    partial_equations: DataFrame, rank: int, background: np.ndarray | None
) -> DataFrame:
    terms = (
        partial_equations.selectExpr(
            "id", "n_ratings", "posexplode(features) AS (position, term)"
        )
        .groupBy("id", "position")
        .agg(F.expr("sum(term) AS term"), F.expr("sum(n_ratings) AS n_ratings"))
    )
    equations = terms.groupBy("id", "n_ratings").agg(
        F.expr("sort_array(collect_list(struct(position, term))).term AS equations")
    )
    return equations.mapInArrow(
        partial(solve_summed_equations, rank=rank, background=background),
        "id bigint, n_ratings bigint, features array<double>",
    )

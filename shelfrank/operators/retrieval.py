"""Exact top-k search by dot product.

A catalog larger than one shard is sorted by how well each book can score for a typical query. All
queries search the head shard first. The k-th best score there is a lower bound (`floor`), and any
other shard whose score upper bound falls below it is pruned for that query.

Queries have an `id`, a `vector` and an `offset` that `explode_lists` adds to scores. Books have a
`book_id` and a `vector`. The result has one row per query, with the arrays `book_ids` and `scores`.
Books may also have a `label`, which is returned in the `labels` array to avoid a join per entry.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.bounds import (
    BoundProjection,
    fit_bound_projection,
    sum_moments,
)
from shelfrank.functions.scoring import (
    select_top_k_books,
    count_ahead,
    filter_top_k_candidates,
    merge_lists,
)
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.tiles import (
    map_tiles,
    shard_count,
    shard_loads,
    with_hidden_books,
)
from shelfrank.session import run_steps_concurrently, task_size
from shelfrank.sources.scratch import discard, materialize

NO_FLOOR = "double('-inf')"
_LISTS = "book_ids array<bigint>, scores array<double>"
_COUNTED = (
    "id bigint, vector array<double>, offset double, wanted_ids array<bigint>, "
    "wanted_scores array<double>, ahead array<bigint>, is_listed array<boolean>"
)


class CatalogIndex:
    """A sharded index of books, built once and reused across searches.

    Results are exact for any query. Pruning works best for queries similar to `typical_queries`.
    """

    def __init__(self, books: DataFrame, typical_queries: DataFrame):
        n_books = books.count()
        n_shards = shard_count(n_books, task_size(books.sparkSession, "booksPerShard"))
        self._books = books.selectExpr("*", "0 AS shard")
        self._frame = None
        self._boxes = None
        if n_shards > 1:
            self._frame = _fit_frame(typical_queries, books)
            schema = f"{books.schema.toDDL()}, reach double, drift double"
            projected = materialize(books.mapInArrow(self._frame.place_books, schema))
            ranked = with_row_number(projected, [], ["-reach", "book_id"], "place")
            shard = F.expr(f"int((place - 1) * {n_shards} DIV {n_books})")
            self._books = materialize(ranked.withColumn("shard", shard))
            self._boxes = _boxes(self._books.where("shard > 0"))
            discard(projected)

    def top_k(
        self, queries: DataFrame, k: int, hidden: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top `k` books, excluding `hidden` pairs. Ties go to the lower id."""
        head_queries = queries.selectExpr("*", "0 AS shard", f"{NO_FLOOR} AS floor")
        head_books = self._books.where("shard = 0")
        tail_books = self._books.where("shard > 0")
        search_head = partial(
            search_shards, head_queries, head_books, {0: queries.count()}, k, hidden
        )
        if self._frame is None:
            return search_head().drop("vector")
        head_results = materialize(
            search_head(partial(self._frame.open_shards, boxes=self._boxes, k=k))
        )
        finished = head_results.where("size(shards) = 0")
        pending = head_results.where("size(shards) > 0")
        min_score_sql = f"coalesce(get(scores, {k - 1}), {NO_FLOOR}) AS floor"
        routed = pending.selectExpr(
            "id", "vector", "offset", min_score_sql, "explode(shards) AS shard"
        )
        loads = shard_loads(routed)
        if hidden is not None:
            pending_ids = broadcast_if_small(pending.select("id"), sum(loads.values()))
            hidden = hidden.join(pending_ids, "id", "left_semi")
        tail_results = search_shards(
            routed, tail_books, loads, k, hidden, has_floors=True
        )
        lists = pending.drop("shards").unionByName(
            tail_results.where("size(book_ids) > 0")
        )
        return finished.drop("vector", "shards").unionByName(merge_shards(lists, k))

    def positions(
        self,
        queries: DataFrame,
        targets: DataFrame,
        k: int,
        hidden: DataFrame | None = None,
    ) -> DataFrame:
        """Return the `list_position` of each pair in `targets` that `top_k` would return.

        `targets` has `id`, `book_id` and the `score` without offset, and must not contain `hidden`
        pairs. Top-k lists are never shuffled: each shard only counts the books ranked above a
        target. After the head shard, a query keeps only the targets that can still be in its top k.
        """
        projection = self._frame
        bounding_boxes = self._boxes
        count_higher_ranked = partial(count_ahead, k=k)

        def count_and_route(tile_queries: pa.Table, tile_books: pa.Table) -> pa.Table:
            candidates = filter_top_k_candidates(
                count_higher_ranked(tile_queries, tile_books), k
            )
            if projection is None or not candidates.num_rows:
                return candidates.append_column(
                    "shards", pa.nulls(len(candidates), pa.list_(pa.int32()))
                )
            return candidates.append_column(
                "shards", projection.shards_reaching(candidates, bounding_boxes)
            )

        head_queries = queries.join(_top_k_wanted_books(targets, k), "id").selectExpr(
            "*", "0 AS shard", f"{NO_FLOOR} AS floor"
        )
        head_books = self._books.where("shard = 0")
        tail_books = self._books.where("shard > 0")
        counts = map_tiles(
            with_hidden_books(head_queries, head_books, hidden),
            head_books,
            {0: queries.count()},
            count_and_route,
            f"{_COUNTED}, floor double, shards array<int>",
            list_length=k,
        )
        if projection is not None:
            head_counts = materialize(counts)
            routed = head_counts.selectExpr(
                "* EXCEPT (ahead, is_listed, shards)", "explode(shards) shard"
            )
            if hidden is not None:
                pending_ids = broadcast_if_small(
                    head_counts.select("id"), head_counts.count()
                )
                hidden = hidden.join(pending_ids, "id", "left_semi")
            tail_queries = with_hidden_books(routed, tail_books, hidden)
            tail_counts = map_tiles(
                tail_queries,
                tail_books,
                shard_loads(routed),
                count_higher_ranked,
                _COUNTED,
            )
            counts = head_counts.drop("floor", "shards").unionByName(tail_counts)
        return (
            counts.selectExpr("id", "inline(arrays_zip(wanted_ids, ahead, is_listed))")
            .where("ahead > 0 OR is_listed")
            .groupBy("id", F.col("wanted_ids").alias("book_id"))
            .agg(
                F.expr("if(bool_or(is_listed), sum(ahead) + 1, NULL) AS list_position")
            )
            .where(f"list_position <= {k:d}")
        )


def top_k(
    queries: DataFrame, books: DataFrame, k: int, hidden: DataFrame | None = None
) -> DataFrame:
    """Build an index and run a single `CatalogIndex.top_k` search."""
    return CatalogIndex(books, queries).top_k(queries, k, hidden)


def search_shards(
    routed: DataFrame,
    books: DataFrame,
    loads: Mapping[int, int],
    k: int,
    hidden: DataFrame | None = None,
    route: Callable[[pa.Table], pa.ListArray] | None = None,
    has_floors: bool = False,
) -> DataFrame:
    """Return the top `k` books scoring above `floor` for each query and `shard` it is routed to.

    `route` maps a table of results to the additional `shards` each query must search. Unless
    `has_floors` is set, tiles are sized on the assumption that every list has `k` entries.
    """

    def search_tile(tile_queries: pa.Table, tile_books: pa.Table) -> pa.Table:
        lists = select_top_k_books(tile_queries, tile_books, k)
        return lists.append_column("shards", route(lists)) if route else lists

    labels_ddl = "".join(
        f", labels array<{dtype}>" for name, dtype in books.dtypes if name == "label"
    )
    shards_ddl = ", shards array<int>" if route else ""
    return map_tiles(
        with_hidden_books(routed, books, hidden),
        books,
        loads,
        search_tile,
        f"id bigint, vector array<double>, offset double, {_LISTS}{labels_ddl}{shards_ddl}",
        list_length=1 if has_floors else k,
    )


def merge_shards(lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-shard results into a single top-k list."""
    sorted_lists = lists.drop("vector").repartition("id").sortWithinPartitions("id")
    return sorted_lists.mapInArrow(partial(merge_lists, k=k), sorted_lists.schema)


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into rows with `list_position`, `book_id`, `score` and an optional `label`."""
    entries = lists.selectExpr(
        "*", "posexplode(arrays_zip(book_ids, scores)) AS (position, entry)"
    )
    label_exprs = ["labels[position] AS label"] if "labels" in lists.columns else []
    return entries.selectExpr(
        "* EXCEPT (offset, book_ids, scores, position, entry)",
        "position + 1 AS list_position",
        "entry.book_ids AS book_id",
        "entry.scores + offset AS score",
        *label_exprs,
    ).drop("labels")


def _top_k_wanted_books(targets: DataFrame, k: int) -> DataFrame:
    """Collect each query's `k` best target books into one row. No others can be in its top k."""
    rank_sql = (
        "dense_rank() OVER (PARTITION BY id ORDER BY score DESC, book_id) AS place"
    )
    return (
        targets.where("NOT isnan(score)")
        .selectExpr("*", rank_sql)
        .where(f"place <= {k:d}")
        .groupBy("id")
        .agg(F.expr("collect_set(struct(book_id, score)) AS own"))
        .selectExpr("id", "own.book_id AS wanted_ids", "own.score AS wanted_scores")
    )


def _fit_frame(queries: DataFrame, books: DataFrame) -> BoundProjection:
    dim = books.selectExpr("size(vector) + 1").first()[0]

    def compute_moments(df: DataFrame, as_directions: bool) -> np.ndarray:
        sum_partition = partial(sum_moments, as_directions=as_directions)
        products = df.select("vector").mapInArrow(
            sum_partition, "products array<double>"
        )
        totals = dict(
            products.select(F.posexplode("products"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return np.reshape([totals.get(i, 0.0) for i in range(dim * dim)], (dim, dim))

    steps = partial(compute_moments, queries, True), partial(
        compute_moments, books, False
    )
    return fit_bound_projection(*run_steps_concurrently(books.sparkSession, *steps))


def _boxes(books: DataFrame) -> np.ndarray:
    """Return each shard's id and bounding box over the two projected coordinates."""
    bound_exprs = [
        f"{agg}({column})" for column in ("reach", "drift") for agg in ("min", "max")
    ]
    return np.array(
        books.groupBy("shard").agg(*map(F.expr, bound_exprs)).collect(), dtype=float
    )

"""Skew-resistant row numbers and running totals over groups of any size.

A window function processes each group in one task, which fails for a shared account that holds a
third of all rows, or when numbering a whole table. This module samples the input to find large
groups and range-partitions them into slices. The window runs per group and slice, and each slice is
offset by the totals of the preceding ones. Rows are shuffled once, and the result is exact for any
slice boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.session import shuffle_partitions, task_size
from shelfrank.sources.tables import create_literal_table

SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 16
COPIES_PER_CHUNK = 65_536


class _SliceBoundaries(NamedTuple):
    """The key hashes of the large groups and their sorted slice boundaries (`places`), as JSON.

    Slice `2i` lies just below boundary `i`, and slice `2i + 1` holds the rows equal to it. `copied`
    lists the slices of duplicate rows that are themselves large.
    """

    key_hashes: list[int]
    places: list[str]
    copied: list[int]


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    group_size: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`; see `with_running_totals`."""
    return with_running_totals(rows, keys, order, {output_col: "1"}, group_size)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    group_size: str | None = None,
) -> DataFrame:
    """Add running totals within the groups given by `keys`; without keys the table is one group.

    `order` holds SQL expressions to sort by, ascending. `totals` maps each new column to the
    integer SQL expression to sum up to and including the current row. `group_size` names an
    optional column for the group's row count.

    Keys must not be null, and rows that tie in keys and order must be equal in all columns. The
    input is scanned several times, so materialize it first if it is expensive to compute.
    """
    sort_fields = ", ".join(f"{expr} AS by_{i}" for i, expr in enumerate(order))
    group_key = f"struct({', '.join(keys) or '0'})"
    keyed = rows.selectExpr("*", f"struct({group_key} AS key, {sort_fields}) AS _place")
    boundaries = _find_slice_boundaries(
        keyed, task_size(rows.sparkSession, "rowsPerGroup") if keys else 0
    )
    if boundaries.places:
        summed = _sum_by_slice(keyed, boundaries, keys, order, totals)
    else:
        summed = _sum_in_window(rows, keys or ["0"], order, totals)
    size_exprs = [f"_rows AS {group_size}"] if group_size else []
    return summed.selectExpr(*rows.columns, *totals, *size_exprs)


def _find_slice_boundaries(keyed: DataFrame, max_group_rows: int) -> _SliceBoundaries:
    """Sample boundaries for groups larger than both an average partition and `max_group_rows`."""
    n_rows = keyed.count()
    if n_rows <= max_group_rows:
        return _SliceBoundaries([], [], [])
    n_slices = min(
        SLICES_PER_PARTITION * shuffle_partitions(keyed.sparkSession), MAX_SLICES
    )
    sample_size = n_slices * SAMPLES_PER_SLICE
    fraction = min(1.0, sample_size / n_rows)
    sample_df = (
        keyed.select("_place")
        .sample(fraction, seed=0)
        .orderBy("_place")
        .limit(2 * sample_size)
    )
    sample = sample_df.selectExpr("xxhash64(_place.key)", "to_json(_place)").collect()

    step = max(1, len(sample) // n_slices)
    skew_threshold = max(step * SLICES_PER_PARTITION, max_group_rows * fraction)
    hot_keys = {
        key
        for key, n in Counter(key for key, _ in sample).items()
        if n >= skew_threshold
    }
    sort_keys = [sort_key for key, sort_key in sample if key in hot_keys]
    boundaries = list(dict.fromkeys(sort_keys[::step]))
    sort_key_counts = Counter(sort_keys)
    duplicate_slices = [
        2 * i + 1
        for i, sort_key in enumerate(boundaries)
        if sort_key_counts[sort_key] >= skew_threshold
    ]
    return _SliceBoundaries(sorted(hot_keys), boundaries, duplicate_slices)


def _sum_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    window_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return rows.selectExpr(
        "*",
        f"count(*) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _rows",
        *[
            f"sum({expr}) OVER ({window_prefix} CURRENT ROW) AS {name}"
            for name, expr in totals.items()
        ],
    )


def _sum_by_slice(
    keyed: DataFrame,
    boundaries: _SliceBoundaries,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    sliced = _with_slice(keyed, boundaries)
    is_duplicate_slice = F.col("_slice").isin(boundaries.copied)
    slice_stats = _aggregate_slices(
        sliced.where("_slice >= 0"), keys, totals, is_duplicate_slice
    )
    summed = _sum_in_window(
        sliced.where(~is_duplicate_slice), [*keys, "_slice"], order, totals
    )
    if boundaries.copied:
        duplicates = _sum_over_duplicates(slice_stats.where(is_duplicate_slice), totals)
        summed = summed.unionByName(duplicates.select(*summed.columns))
    # Safe to broadcast: at most three rows per boundary, and the sample size caps the boundaries.
    offsets = slice_stats.select(
        *keys, "_slice", "_group_rows", *[f"_before_{name}" for name in totals]
    )
    return summed.join(F.broadcast(offsets), [*keys, "_slice"], "left").withColumns(
        {name: F.expr(f"{name} + coalesce(_before_{name}, 0)") for name in totals}
        | {"_rows": F.expr("coalesce(_group_rows, _rows)")}
    )


def _with_slice(keyed: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
    """Replace each sort key with its `_slice`, found by binary search; -1 outside large groups."""
    boundaries_type = f"array<{keyed.schema['_place'].dataType.simpleString()}>"
    is_large_group = f"xxhash64(_place.key) IN ({', '.join(f'{key}L' for key in boundaries.key_hashes)})"
    df = keyed.select(
        "*",
        F.from_json(F.lit(f"[{','.join(boundaries.places)}]"), boundaries_type).alias(
            "_places"
        ),
        F.expr(f"if({is_large_group}, 0, NULL) AS _i"),
    )
    for bit in reversed(range(len(boundaries.places).bit_length())):
        next_index_sql = (
            f"_i + if(get(_places, _i + {2**bit - 1}) < _place, {2**bit}, 0)"
        )
        df = df.withColumn("_i", F.expr(next_index_sql))
    slice_sql = "coalesce(2 * _i + int(get(_places, _i) <=> _place), -1)"
    # `explode` blocks predicate pushdown, which would repeat the search steps in later filters.
    return df.selectExpr(
        "* EXCEPT (_place, _places, _i)", f"explode(array({slice_sql})) AS _slice"
    )


def _aggregate_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    is_duplicate_slice: Column,
) -> DataFrame:
    """Return, per group and slice, the row counts of both and the totals of preceding slices.

    The remaining columns keep their values for duplicate slices and are null otherwise.
    """
    sum_exprs = {f"_before_{name}": expr for name, expr in totals.items()}
    value_cols = [
        F.when(is_duplicate_slice, F.col(name)).alias(name)
        for name in sliced.drop(*keys, "_slice").columns
    ]
    aggregated = sliced.groupBy(*keys, "_slice", *value_cols).agg(
        F.expr("count(*) AS _rows"),
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()],
    )
    stats_by_group = defaultdict(list)
    for stats in aggregated.toArrow().sort_by("_slice").to_pylist():
        stats_by_group[tuple(stats[key] for key in keys)].append(stats)
    rows = []
    for slice_stats in stats_by_group.values():
        n_group_rows, offsets = sum(
            stats["_rows"] for stats in slice_stats
        ), dict.fromkeys(sum_exprs, 0)
        for stats in slice_stats:
            rows.append((*(stats | offsets).values(), n_group_rows))
            offsets = {name: offsets[name] + stats[name] for name in sum_exprs}
    return create_literal_table(
        sliced.sparkSession, rows, f"{aggregated.schema.toDDL()}, _group_rows bigint"
    )


def _sum_over_duplicates(
    slice_stats: DataFrame, totals: Mapping[str, str]
) -> DataFrame:
    """Regenerate duplicate rows from their count, in chunks, and add their running totals.

    This is needed because no slice boundary can separate identical rows.
    """
    chunk_end = f"least(_first + {COPIES_PER_CHUNK - 1}, _rows)"
    return (
        slice_stats.selectExpr(
            "*", f"explode(sequence(1L, _rows, {COPIES_PER_CHUNK})) AS _first"
        )
        .repartition(shuffle_partitions(slice_stats.sparkSession))
        .selectExpr("*", f"explode(sequence(_first, {chunk_end})) AS _copy")
        .selectExpr(
            "*", *[f"_copy * ({expr}) AS {name}" for name, expr in totals.items()]
        )
    )

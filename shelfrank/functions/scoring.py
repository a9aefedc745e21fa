"""Score a tile of queries against a shard of books within one task.

A query is a user or any other entity with a `vector`; its score for a book is the dot product of
their vectors. Scores are reduced incrementally, so the full score matrix never leaves the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import from_ragged, take_lists, to_matrix, to_ragged

_SCORES_PER_BATCH = 2**18
# Matrix multiplication may sum terms in any order, so it cannot distinguish scores within this
# tolerance, relative to the magnitude of their terms.
ROUNDING_TOLERANCE = 1e-13
_TARGET_LIST_COLUMNS = ["wanted_ids", "wanted_scores", "ahead", "is_listed"]


def select_top_k_books(queries: pa.Table, books: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` books scoring at least its `floor`, best first, ties by lower id.

    Excludes books in the query's `hidden` list. Adds `labels` if `books` has a `label` column.
    """
    books = books.sort_by("book_id")
    book_ids = books["book_id"].to_numpy()
    vectors = to_matrix(books["book_vector"])
    query_vectors = to_matrix(queries["vector"])
    tolerances = ROUNDING_TOLERANCE * (
        np.abs(query_vectors) @ np.abs(vectors).max(axis=0)
    )
    thresholds = queries["floor"].to_numpy()
    min_float = np.finfo(float).min
    top_rows, top_scores = [], []
    for row, scores in _iter_query_scores(queries, query_vectors, book_ids, vectors):
        threshold = (
            thresholds[row]
            if thresholds[row] > -np.inf
            else _top_k_lower_bound(scores, k)
        )
        candidates = np.flatnonzero(
            scores >= max(threshold - tolerances[row], min_float)
        )
        # Sum left to right so scores are identical across tiles and match join-based scoring.
        exact_scores = (vectors[candidates] * query_vectors[row]).cumsum(axis=1)[:, -1]
        order = np.argsort(-exact_scores, kind="stable")[:k]
        top_rows.append(candidates[order])
        top_scores.append(exact_scores[order])
    indices = from_ragged(top_rows)
    top_k = (
        queries.select(["id", "vector", "offset"])
        .append_column("book_ids", take_lists(pa.array(book_ids), indices))
        .append_column("scores", from_ragged(top_scores))
    )
    if "label" not in books.column_names:
        return top_k
    return top_k.append_column(
        "labels", take_lists(books["label"].combine_chunks(), indices)
    )


def count_ahead(queries: pa.Table, books: pa.Table, k: int) -> pa.Table:
    """Rank each query's targets (`wanted_ids`, `wanted_scores`) against `select_top_k_books`.

    For each target, `ahead` counts the top-k books ranked above it and `is_listed` indicates
    whether it is in the top k itself.
    """
    top_k = select_top_k_books(queries, books, k)
    (ids, offsets), (scores, _) = (
        to_ragged(top_k[name]) for name in ("book_ids", "scores")
    )
    target_ids, target_offsets = to_ragged(queries["wanted_ids"])
    target_scores = to_ragged(queries["wanted_scores"])[0]
    lengths = np.diff(offsets)
    ranks = np.repeat(lengths, np.diff(target_offsets))
    in_top_k = np.zeros(len(target_ids), bool)
    for row in np.flatnonzero(lengths):
        span, (start, end) = (
            slice(offsets[row], offsets[row + 1]),
            target_offsets[row : row + 2],
        )
        candidates = start + np.flatnonzero(
            target_scores[start:end] >= scores[span][-1]
        )
        book_id = target_ids[candidates, None]
        score = target_scores[candidates, None]
        ranks[candidates] = np.where(
            scores[span] == score, ids[span] < book_id, scores[span] > score
        ).sum(1)
        in_top_k[candidates] = (ids[span] == book_id).any(axis=1)
    result = queries.drop_columns(["floor", "hidden"])
    list_offsets = target_offsets.astype(np.int32)
    for name, values in (("ahead", ranks), ("is_listed", in_top_k)):
        result = result.append_column(
            name, pa.ListArray.from_arrays(list_offsets, values)
        )
    return result.select(["id", "vector", "offset", *_TARGET_LIST_COLUMNS])


def filter_top_k_candidates(ranked: pa.Table, k: int) -> pa.Table:
    """Filter `count_ahead` output to targets with `ahead < k`, dropping queries with none left.

    Each query's lowest remaining score becomes its score threshold (`floor`).
    """
    ranks, offsets = to_ragged(ranked["ahead"])
    candidates = np.flatnonzero(ranks < k)
    new_offsets = candidates.searchsorted(offsets).astype(np.int32)
    result = ranked.drop_columns(_TARGET_LIST_COLUMNS).filter(np.diff(new_offsets) > 0)
    new_offsets = np.unique(new_offsets)
    for name in _TARGET_LIST_COLUMNS:
        values = ranked[name].combine_chunks().flatten().take(candidates)
        result = result.append_column(
            name, pa.ListArray.from_arrays(new_offsets, values)
        )
    thresholds = np.minimum.reduceat(
        to_ragged(ranked["wanted_scores"])[0][candidates], new_offsets[:-1]
    )
    return result.append_column("floor", pa.array(thresholds))


def merge_lists(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge `select_top_k_books` results per query. Rows for the same query must be adjacent."""
    batch_size = max(1, _SCORES_PER_BATCH // max(k, 1))
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            merged = _merge_adjacent(
                pa.concat_batches([*pending, batch.slice(start, batch_size)]), k
            )
            pending = [merged[-1:]]
            if merged.num_rows > 1:
                yield merged[:-1]
    yield from pending


def count_wins(queries: pa.Table, books: pa.Table) -> pa.Table:
    """Compare each query's `positive_scores` with the scores of all books not in its `hidden` list.

    Returns the number of `pairs` and of `wins`, where the positive scores higher (ties count 0.5).
    `unseen_pairs` and `unseen_wins` reuse the same scores, but include only positives flagged
    `is_unseen` and exclude books in the `seen` list.
    """
    books = books.sort_by("book_id")
    book_ids = books["book_id"].to_numpy()
    vectors = to_matrix(books["book_vector"])
    query_vectors = to_matrix(queries["vector"])
    positives, offsets = to_ragged(queries["positive_scores"])
    is_unseen = to_ragged(queries["is_unseen"])[0].astype(bool)
    seen, seen_offsets = to_ragged(queries["seen"])
    seen = book_ids.searchsorted(seen)
    magnitudes = np.abs(query_vectors) @ np.median(np.abs(vectors), axis=0)
    tolerances = ROUNDING_TOLERANCE * (
        np.abs(positives) + np.repeat(magnitudes, np.diff(offsets))
    )
    low = positives - tolerances
    high = positives + tolerances
    counts = np.zeros((4, queries.num_rows))
    for row, scores in _iter_query_scores(queries, query_vectors, book_ids, vectors):
        span = slice(offsets[row], offsets[row + 1])
        seen_scores = scores[seen[seen_offsets[row] : seen_offsets[row + 1]]]
        wins, n_negatives = _count_range_wins(low[span], high[span], scores)
        seen_wins, n_seen = _count_range_wins(low[span], high[span], seen_scores)
        unseen_wins = (wins - seen_wins)[is_unseen[span]]
        counts[:2, row] = wins.sum(), len(wins) * n_negatives
        counts[2:, row] = unseen_wins.sum(), len(unseen_wins) * (n_negatives - n_seen)
    names = ["id", "wins", "pairs", "unseen_wins", "unseen_pairs"]
    return pa.table([queries["id"], *counts], names)


def _count_range_wins(
    low: np.ndarray, high: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, int]:
    """Count non-hidden scores below each range (ties count 0.5) and in total."""
    scores.sort()
    negatives = scores[scores.searchsorted(-np.inf, "right") :]
    n_below = negatives.searchsorted(low, "left")
    n_at_or_below = negatives.searchsorted(high, "right")
    return (n_below + n_at_or_below) / 2, len(negatives)


def _top_k_lower_bound(scores: np.ndarray, k: int) -> float:
    """Return a lower bound on the k-th highest score, using the maxima of O(k) groups."""
    n_groups = max(4 * k, 256)
    if len(scores) > n_groups:
        scores = (
            scores[: len(scores) // n_groups * n_groups]
            .reshape(-1, n_groups)
            .max(axis=0)
        )
    return np.partition(scores, -k)[-k] if len(scores) > k else -np.inf


def _iter_query_scores(
    queries: pa.Table,
    query_vectors: np.ndarray,
    book_ids: np.ndarray,
    vectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's row index and scores, with its `hidden` books masked to `-inf`."""
    excluded, offsets = to_ragged(queries["hidden"])
    excluded = book_ids.searchsorted(excluded)
    vectors_t = np.ascontiguousarray(vectors.T)
    batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
    for start in range(0, len(query_vectors), batch_size):
        for row, scores in enumerate(
            query_vectors[start : start + batch_size] @ vectors_t, start
        ):
            scores[excluded[offsets[row] : offsets[row + 1]]] = -np.inf
            yield row, scores


def _merge_adjacent(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ids = batch["id"].to_numpy(zero_copy_only=False)
    is_first = np.append(True, ids[1:] != ids[:-1])
    row_groups = is_first.cumsum() - 1
    lengths = batch["scores"].value_lengths().to_numpy()
    entry_groups = np.repeat(row_groups, lengths)
    book_ids, scores = (
        batch[name].flatten().to_numpy() for name in ("book_ids", "scores")
    )
    # An entry scoring below the last entry of any full list for its query cannot be in the top k.
    thresholds = np.full(is_first.sum(), -np.inf)
    is_full = lengths >= max(k, 1)
    np.fmax.at(thresholds, row_groups[is_full], scores[lengths.cumsum()[is_full] - 1])
    candidates = np.flatnonzero(~(scores < thresholds[entry_groups]))
    entry_groups = entry_groups[candidates]
    order = candidates[
        np.lexsort((book_ids[candidates], -scores[candidates], entry_groups))
    ]
    sizes = np.bincount(entry_groups, minlength=len(thresholds))
    ranks = np.arange(len(order)) - (sizes.cumsum() - sizes)[entry_groups]
    offsets = np.append(0, np.minimum(sizes, k)).cumsum(dtype=np.int32)
    top_indices = pa.ListArray.from_arrays(offsets, order[ranks < k])
    columns = [
        (
            take_lists(x.flatten(), top_indices)
            if pa.types.is_list(x.type)
            else x.filter(is_first)
        )
        for x in batch.columns
    ]
    return pa.record_batch(columns, schema=batch.schema)

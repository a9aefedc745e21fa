"""Clustering by cosine similarity for approximate nearest neighbor search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import to_matrix

_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1024
_PROBES_PER_BATCH = 1 << 19
# Roughly the number of scores that fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17

BOOKS_PER_CELL = 32


def fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids. The sample must already be shuffled."""
    unit_vectors = _l2_normalize(sample)
    centroids = unit_vectors[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest(unit_vectors, centroids)
        sums = [
            np.bincount(nearest, feature, len(centroids)) for feature in unit_vectors.T
        ]
        centroids = _l2_normalize(np.column_stack(sums))
    return centroids


def add_cluster(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each `vector` to the nearest `cluster` by cosine similarity."""
    for batch in filter(len, batches):
        nearest = _nearest(to_matrix(pa.table(batch)["vector"]), centroids)
        yield batch.append_column("cluster", pa.array(nearest, pa.int32()))


def add_shortlists(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each `vector`, add the `clusters` whose centroid score meets the cluster's threshold."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            is_candidate = (
                to_matrix(pa.table(chunk)["vector"]) @ centroids.T >= thresholds
            )
            offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]).astype(
                np.int32
            )
            clusters = np.nonzero(is_candidate)[1].astype(np.int32)
            yield chunk.append_column(
                "clusters", pa.ListArray.from_arrays(offsets, clusters)
            )


def add_visits(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, sizes: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Add the `effort` nearest `clusters` to probe per `vector`, or more to cover `k` books."""
    for batch in filter(len, batches):
        vectors = to_matrix(pa.table(batch)["vector"])
        rows, clusters = _select_probes(
            vectors, centroids, sizes, batch["effort"].to_numpy(), k
        )
        offsets = rows.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
        probes = pa.ListArray.from_arrays(offsets, clusters.astype(np.int32))
        yield batch.append_column("clusters", probes)


def best_in_cells(queries: pa.Table, books: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` books from its `n_cells` nearest cells.

    Books are clustered into small cells deterministically, so tasks with the same books build the
    same cells. The `n_scored` column counts the books and centroids scored for the query.
    """
    books = books.sort_by("book_id")
    book_ids = books["book_id"].to_numpy()
    vectors = to_matrix(books["book_vector"])
    shuffled = np.random.default_rng(0).permutation(vectors)
    centroids = fit_centroids(shuffled, -(-len(vectors) // BOOKS_PER_CELL))
    cell_ids = _nearest(vectors, centroids)
    sizes = np.bincount(cell_ids, minlength=len(centroids))
    cells = np.split(np.argsort(cell_ids, kind="stable"), sizes.cumsum()[:-1])

    query_vectors = to_matrix(queries["vector"])
    n_probes = queries["n_cells"].to_numpy()
    cumulative_probes = np.minimum(n_probes, len(cells)).cumsum()
    splits = np.flatnonzero(np.diff(cumulative_probes // _PROBES_PER_BATCH)) + 1
    results = []
    for chunk, n_cells in zip(
        np.split(query_vectors, splits), np.split(n_probes, splits), strict=True
    ):
        rows, probed = _select_probes(chunk, centroids, sizes, n_cells, k)
        ends = np.bincount(probed, minlength=len(cells)).cumsum()
        queries_by_cell = np.split(rows[np.argsort(probed, kind="stable")], ends[:-1])
        n_books = np.bincount(rows, sizes[probed], len(chunk)).astype(np.int64)
        results.append(
            (
                *_top_k_in_probed_cells(chunk, vectors, cells, queries_by_cell, k),
                n_books + len(cells),
            )
        )
    top_rows, scores, n_scored = map(np.concatenate, zip(*results, strict=True))
    is_valid = top_rows >= 0
    offsets = np.append(0, is_valid.sum(axis=1)).cumsum(dtype=np.int32)
    return (
        queries.select(["id", "offset"])
        .append_column(
            "book_ids", pa.ListArray.from_arrays(offsets, book_ids[top_rows[is_valid]])
        )
        .append_column("scores", pa.ListArray.from_arrays(offsets, scores[is_valid]))
        .append_column("n_scored", pa.array(n_scored))
    )


def _select_probes(
    vectors: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    n_probes: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, cluster) pairs to probe, ordered by row and then nearest cluster first.

    Each row gets `n_probes` clusters, or more if needed to cover `k` books. Rows need only a few
    clusters, so they are selected by repeated argmax rather than a full sort.
    """
    nonempty = np.flatnonzero(sizes)
    centroids_t, probes = centroids[nonempty].T, []
    for rows in _split_into_batches(np.argsort(n_probes, kind="stable"), len(nonempty)):
        scores = vectors[rows] @ centroids_t
        n_books = np.zeros_like(rows)
        for n_selected in range(1, len(nonempty) + 1):
            nearest = scores.argmax(axis=1)
            scores[np.arange(len(rows)), nearest] = -np.inf
            probes.append((rows, nonempty[nearest]))
            n_books += sizes[nonempty[nearest]]
            is_active = (n_selected < n_probes[rows]) | (n_books < k)
            if not is_active.any():
                break
            if not is_active.all():
                rows = rows[is_active]
                scores = scores[is_active]
                n_books = n_books[is_active]
    rows, clusters = map(np.concatenate, zip(*probes, strict=True))
    order = np.argsort(rows, kind="stable")
    return rows[order], clusters[order]


def _top_k_in_probed_cells(
    queries: np.ndarray,
    vectors: np.ndarray,
    cells: list[np.ndarray],
    queries_by_cell: list[np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` row indices, padded with -1, and their scores, best first."""
    top_rows = np.full((len(queries), k), -1)
    top_scores = np.full((len(queries), k), -np.inf)
    for book_idx, query_idx in zip(cells, queries_by_cell, strict=True):
        scores = np.hstack(
            [top_scores[query_idx], queries[query_idx] @ vectors[book_idx].T]
        )
        rows = np.hstack(
            [
                top_rows[query_idx],
                np.broadcast_to(book_idx, (len(query_idx), len(book_idx))),
            ]
        )
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_rows[query_idx], top_scores[query_idx] = (
            np.take_along_axis(x, top_k, axis=1) for x in (rows, scores)
        )
    # Recompute scores by summing left to right, so they are identical across tiles.
    terms = (
        x.take(top_rows) * y[:, None]
        for x, y in zip(vectors.T.copy(), queries.T, strict=True)
    )
    exact_scores = np.where(top_rows >= 0, sum(terms), -np.inf)
    order = np.lexsort((top_rows, -exact_scores), axis=1)
    return np.take_along_axis(top_rows, order, axis=1), np.take_along_axis(
        exact_scores, order, axis=1
    )


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _split_into_batches(vectors, len(centroids))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _split_into_batches(rows: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    batch_size = max(1, min(_ROWS_PER_BATCH, _SCORES_PER_BATCH // scores_per_row))
    return np.split(rows, range(batch_size, len(rows), batch_size))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)

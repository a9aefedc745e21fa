"""Score upper bounds for pruning book shards, based on a 2D projection of each vector."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import from_matrix, from_ragged, to_matrix, to_ragged

_BOUND_TOLERANCE = 1e-9
# Clamp each variance to at least this fraction of the largest, which keeps rounding errors
# from the change of basis far below the bound tolerance.
_MIN_VARIANCE = 1e-8


class BoundProjection(NamedTuple):
    """A 2D projection whose dot products are upper bounds on those of the original vectors.

    Books, centered on `center`, and queries first undergo separate changes of basis that preserve
    dot products and balance their variances. This shrinks books with a large component in a
    direction that few queries share, such as that of a single very active user.

    Each vector is then decomposed into its component along the mean query `direction` and the norm
    of the residual; by Cauchy-Schwarz, the dot product of two such pairs is an upper bound. The
    pair is rotated by the typical query `angle`, so that the first coordinate (`reach`) dominates
    the bound and the second (`drift`) contributes little.
    """

    center: np.ndarray
    book_axes: np.ndarray
    query_axes: np.ndarray
    direction: np.ndarray
    angle: float

    def place_books(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each book's projected coordinates as `reach` and `drift`."""
        for batch in filter(len, batches):
            vectors = to_matrix(pa.table(batch)["vector"])
            reach, drift = map(
                pa.array, self._place((vectors - self.center) @ self.book_axes)
            )
            yield batch.append_column("reach", reach).append_column("drift", drift)

    def open_shards(self, top_k: pa.Table, boxes: np.ndarray, k: int) -> pa.ListArray:
        """Return, per query, the shards whose upper bound is at least its k-th best score."""
        scores, offsets = to_ragged(top_k["scores"])
        thresholds = [
            scores[j - 1] if 0 < k == j - i else -np.inf for i, j in pairwise(offsets)
        ]
        return self.shards_reaching(
            top_k.append_column("floor", pa.array(thresholds)), boxes
        )

    def shards_reaching(self, queries: pa.Table, boxes: np.ndarray) -> pa.ListArray:
        """Return, per query, the shards whose upper bound meets its score threshold (`floor`).

        Each row of `boxes` is a bounding box: (shard, min reach, max reach, min drift, max drift).
        """
        shards = boxes[:, 0].astype(np.int32)
        reach_ranges = boxes.T[1:3]
        drift_ranges = boxes.T[3:]
        extents = np.abs(boxes[:, 1:]).max(axis=1)
        vectors = to_matrix(queries["vector"])
        thresholds = queries["floor"].to_numpy()
        biases = vectors @ self.center + _BOUND_TOLERANCE * (
            np.abs(vectors) @ np.abs(self.center)
        )
        coords = self._place(vectors @ self.query_axes)
        candidate_shards = []
        for bias, reach, drift, threshold in zip(
            biases, *coords, thresholds, strict=True
        ):
            bounds = (
                bias
                + np.maximum(*(reach * reach_ranges))
                + np.maximum(*(drift * drift_ranges))
            )
            tolerances = _BOUND_TOLERANCE * math.hypot(reach, drift) * extents
            candidate_shards.append(shards[bounds + tolerances >= threshold])
        return from_ragged(candidate_shards)

    def _place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parallel = vectors @ self.direction
        orthogonal = np.linalg.norm(
            vectors - np.outer(parallel, self.direction), axis=1
        )
        cos = math.cos(self.angle)
        sin = math.sin(self.angle)
        return cos * parallel + sin * orthogonal, cos * orthogonal - sin * parallel


def sum_moments(
    batches: Iterator[pa.RecordBatch], as_directions: bool
) -> Iterator[pa.RecordBatch]:
    """Append a 1 to each `vector` and yield the sum of their self outer `products` per batch."""
    for batch in filter(len, batches):
        vectors = to_matrix(pa.table(batch)["vector"])
        if as_directions:
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            vectors = vectors / np.where(norms > 0, norms, 1)
        augmented = np.column_stack([vectors, np.ones(len(vectors))])
        yield pa.record_batch(
            [from_matrix((augmented.T @ augmented).reshape(1, -1))], ["products"]
        )


def fit_bound_projection(
    query_moments: np.ndarray, book_moments: np.ndarray
) -> BoundProjection:
    """Fit the projection from the `sum_moments` totals of the normalized queries and the books."""
    queries, books = (
        sums / max(sums[-1, -1], 1) for sums in (query_moments, book_moments)
    )
    center = books[-1, :-1]
    query_root = _matrix_sqrt(queries[:-1, :-1])
    book_root = _matrix_sqrt(books[:-1, :-1] - np.outer(center, center))
    rotation, singular_values, _ = np.linalg.svd(book_root.T @ query_root)
    query_axes = book_root @ rotation / np.sqrt(singular_values)
    mean_query = queries[-1, :-1] @ query_axes
    parallel = np.linalg.norm(mean_query)
    orthogonal = math.sqrt(
        max(np.trace(query_axes.T @ queries[:-1, :-1] @ query_axes) - parallel**2, 0)
    )
    direction = mean_query / parallel if parallel else np.eye(len(mean_query))[0]
    book_axes = np.linalg.inv(query_axes).T
    return BoundProjection(
        center, book_axes, query_axes, direction, math.atan2(orthogonal, parallel)
    )


def _matrix_sqrt(moments: np.ndarray) -> np.ndarray:
    """Return an invertible square root of a symmetric matrix, up to a scale factor."""
    variances, axes = np.linalg.eigh(moments)
    variance_ratios = (
        variances / variances[-1] if variances[-1] > 0 else np.ones_like(variances)
    )
    return axes * np.sqrt(np.maximum(variance_ratios, _MIN_VARIANCE))

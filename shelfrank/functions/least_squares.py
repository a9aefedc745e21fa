"""Batched ridge regression for one task in an alternating least squares (ALS) half step.

Each id has an adjacency list of neighbors (`partners`) with fixed factors. Its own factor vector
minimizes the sum of squared rating errors plus `reg` times its rating count times its squared norm.

Implicit feedback adds `background`, the Gram matrix of all fixed factors, which shrinks the score
of every possible neighbor towards 0 (Hu, Koren and Volinsky, 2008). Counts then act as confidence
weights, and the penalty scales with the number of neighbors instead.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    group_by_turn,
    from_matrix,
    collect_vectors,
    to_ragged,
)

_ENTRIES_PER_BATCH = 4096


class _Batch(NamedTuple):
    """Adjacency lists of similar length, padded to a common length with zero counts.

    Each entry aggregates the ratings for one neighbor. The regression uses their mean, weighted
    by the square root of their count.
    """

    lists: np.ndarray
    partners: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    penalties: np.ndarray


def solve_turns(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    """Load fixed factors from each even `turn`, then stream the next turn through `solve_lists`."""
    for turn, group in group_by_turn(batches):
        if turn % 2 == 0:
            fixed_factors = collect_vectors(group)
        else:
            for lists in group:
                yield from solve_lists(
                    pa.table(lists), *fixed_factors, **options
                ).to_batches()


def solve_share(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    """Run `solve_turns` on unordered turns 0 and 1, buffering lists until all factors are read."""

    def iter_factors_first() -> Iterator[pa.RecordBatch]:
        buffered_lists = []
        for turn, group in group_by_turn(batches):
            if turn:
                buffered_lists.extend(group)
            else:
                yield from group
        yield from buffered_lists

    return solve_turns(iter_factors_first(), **options)


def solve_lists(
    lists: pa.Table,
    fixed_ids: np.ndarray,
    fixed_features: np.ndarray,
    regs: Sequence[float],
    background: np.ndarray | None,
    with_errors: bool = False,
) -> pa.Table:
    """Replace each list's `partners`, `counts` and `totals` with its least-squares `features`.

    Partial lists (`is_piece`) get their normal equations instead, which can be summed later.
    `with_errors` adds the first model's squared `error` on the mean ratings, or 0 if partial.
    """
    metadata = lists.select(["id", "routes", "n_ratings", "is_piece"])
    # Use one row per (neighbor, model) to avoid copying each model's vectors.
    vectors = fixed_features.reshape(len(fixed_ids) * len(regs), -1)
    models = [(vectors[model_idx:], reg) for model_idx, reg in enumerate(regs)]
    partners, offsets = to_ragged(lists["partners"])
    entries = (
        pc.index_in(partners, pa.array(fixed_ids)).to_numpy() * len(regs),
        to_ragged(lists["counts"])[0],
        to_ragged(lists["totals"])[0],
    )
    is_partial = lists["is_piece"].to_numpy()
    processed_rows = []
    results = []
    errors = np.zeros(lists.num_rows)
    solve_batch = partial(_solve_batch, background=background)
    for mask, compute in ((~is_partial, solve_batch), (is_partial, _normal_equations)):
        for batch in _make_batches(
            np.flatnonzero(mask), offsets, *entries, background is not None
        ):
            outputs = np.stack(
                [compute(batch, vectors, reg) for vectors, reg in models], axis=1
            )
            processed_rows.append(batch.lists)
            results.append(from_matrix(outputs.reshape(len(outputs), -1)))
            if with_errors and compute is solve_batch:
                scores = vectors.take(batch.partners, axis=0) @ outputs[:, 0, :, None]
                errors[batch.lists] = np.square(
                    scores * batch.weights - batch.targets
                ).sum((1, 2))
    if with_errors:
        metadata = metadata.append_column("error", pa.array(errors))
    return metadata.take(np.concatenate(processed_rows)).append_column(
        "features", pa.concat_arrays(results)
    )


def solve_summed_equations(
    batches: Iterator[pa.RecordBatch], rank: int, background: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Solve the normal `equations` summed over partial lists and replace them with `features`."""
    for batch in filter(len, batches):
        equations = batch["equations"].flatten().to_numpy().reshape(-1, rank, rank + 1)
        features = _solve_normal_equations(equations, background).reshape(
            batch.num_rows, -1
        )
        yield batch.drop_columns("equations").append_column(
            "features", from_matrix(features)
        )


def _make_batches(
    lists: np.ndarray,
    offsets: np.ndarray,
    partners: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    is_implicit: bool,
) -> Iterator[_Batch]:
    """Bucket the selected lists by length into padded batches for vectorized multiplication."""
    lengths = np.diff(offsets)[lists]
    pad_multiple = 2 ** np.maximum(np.log2(lengths).astype(int) - 2, 0)
    padded_lengths = -(-lengths // pad_multiple) * pad_multiple
    for length in np.unique(padded_lengths):
        bucket = lists[padded_lengths == length]
        batch_size = max(1, _ENTRIES_PER_BATCH // length)
        for start in range(0, len(bucket), batch_size):
            rows = bucket[start : start + batch_size]
            indices = offsets[rows, None] + np.arange(length)
            is_valid = indices < offsets[rows + 1, None]
            indices = np.where(is_valid, indices, offsets[rows, None])
            n = (counts[indices] * is_valid)[..., None]
            weights = np.sqrt(n)
            means = (totals[indices] / counts[indices])[..., None]
            penalties = (np.sign(n) if is_implicit else n).sum(1, keepdims=True)
            yield _Batch(rows, partners[indices], weights, weights * means, penalties)


def _solve_batch(
    batch: _Batch, vectors: np.ndarray, reg: float, background: np.ndarray | None
) -> np.ndarray:
    length = batch.partners.shape[1]
    rank = vectors.shape[1]
    if length >= rank or background is not None:
        return _solve_normal_equations(
            _normal_equations(batch, vectors, reg), background
        )
    # Most books have fewer raters than features, which makes the dual system smaller.
    design = vectors.take(batch.partners, axis=0) * batch.weights
    kernel = design @ design.mT + reg * batch.penalties * np.eye(length)
    return (design.mT @ _solve_linear_systems(kernel, batch.targets))[..., 0]


def _normal_equations(batch: _Batch, vectors: np.ndarray, reg: float) -> np.ndarray:
    """Build each list's augmented matrix, with the right-hand side as the last column."""
    design = vectors.take(batch.partners, axis=0) * batch.weights
    matrix = design.mT @ design + reg * batch.penalties * np.eye(vectors.shape[1])
    return np.concatenate([matrix, design.mT @ batch.targets], axis=-1)


def _solve_normal_equations(
    equations: np.ndarray, background: np.ndarray | None
) -> np.ndarray:
    matrices = (
        equations[..., :-1] if background is None else equations[..., :-1] + background
    )
    return _solve_linear_systems(matrices, equations[..., -1:])[..., 0]


def _solve_linear_systems(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(matrices, rhs)
    except np.linalg.LinAlgError:
        # With extreme ratings, the regularization is lost to rounding and the matrix is singular.
        return np.linalg.pinv(matrices, hermitian=True) @ rhs

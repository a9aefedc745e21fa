"""Shingle sets, MinHash signatures, and Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfrank.llm.arrays import run_offsets, mix_bits

N_HASHES = 160
HASHES_PER_STEP = 32
VALUE_TYPE = np.dtype("<u2")

# Maximum false negative rate: the probability that a pair at the threshold shares no LSH band.
MAX_BAND_MISS = 1e-5

_SEEDS = np.arange(1, N_HASHES + 1, dtype=np.uint64)
_MULTIPLIERS = (mix_bits(_SEEDS) | 1).astype(np.uint32)[:, None]
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles, ignoring ASCII case.

    A text with fewer than `width` words, including an empty text, produces a single shingle.
    """
    words = text.lower().split() or [b""]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(1, len(words) - width + 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _WORD_FACTOR + word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[run_offsets(shingles)[:-1]]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature over `N_HASHES` permutations, keeping 16 bits of each minimum."""
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    batch_starts = range(0, len(odd_hashes), _SHINGLES_PER_BATCH)
    minima = [
        (_MULTIPLIERS * odd_hashes[i : i + _SHINGLES_PER_BATCH]).min(axis=1)
        for i in batch_starts
    ]
    return (np.minimum.reduce(minima) >> 1).astype(VALUE_TYPE)


def band_width(threshold: float) -> int:
    """Return the largest band width whose false negative rate is at most `MAX_BAND_MISS`."""
    valid_widths = [
        width
        for width in range(1, N_HASHES + 1)
        if (1 - threshold**width) ** (N_HASHES // width) <= MAX_BAND_MISS
    ]
    if not valid_widths or threshold > 1:
        raise ValueError(
            f"{N_HASHES} hashes cannot find the pairs of similarity {threshold}"
        )
    return max(valid_widths)


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band, returning one row per band and one column per signature."""
    bands = signatures[:, : N_HASHES // width * width].reshape(
        len(signatures), -1, width
    )
    factors = mix_bits(np.arange(1, width + 1, dtype=np.uint64))
    return np.ascontiguousarray((bands @ factors).T)


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum matches at each step for P(similarity > `threshold`) >= `tolerance`.

    Under a uniform prior, `m` matches in `n` hashes give a beta posterior for the similarity. Its
    mass above `t` equals the binomial CDF at `m` for `n + 1` trials with success probability `t`.
    """
    min_matches = []
    for n in range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP):
        binomial_pmf = (
            math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            for m in range(n)
        )
        min_matches.append(
            sum(posterior < tolerance for posterior in accumulate(binomial_pmf))
        )
    return min_matches


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, pruning pairs below each step's minimum match count."""
    matches = np.zeros(len(left), dtype=np.int16)
    for hashes, cutoff in zip(np.hsplit(signatures, len(min_matches)), min_matches):
        matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.int16)
        keep_mask = matches >= cutoff
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def similarity(first: np.ndarray, second: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two shingle sets. At most one may be empty."""
    intersection_size = len(np.intersect1d(first, second, assume_unique=True))
    return intersection_size / (len(first) + len(second) - intersection_size)


def similarities(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's Jaccard similarity, using a matrix product when there are many pairs."""
    if len(left) <= 8 * len(sets):
        return np.array([similarity(sets[a], sets[b]) for a, b in zip(left, right)])
    sizes = np.array([*map(len, sets)])
    intersection_sizes = _pairwise_intersection_sizes(sets, sizes)[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _pairwise_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sets. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    intersection_sizes = np.zeros((len(sets), len(sets)), dtype=np.int32)
    block_offsets = run_offsets(columns // _SHINGLES_PER_BATCH)
    for block in map(slice, block_offsets, block_offsets[1:]):
        block_columns = columns[block] % _SHINGLES_PER_BATCH
        incidence = np.zeros((len(sets), block_columns[-1] + 1), dtype=np.float32)
        incidence[rows[block], block_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes

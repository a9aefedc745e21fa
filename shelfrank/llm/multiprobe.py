"""P-stable LSH tables (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

The tables search by Euclidean distance. Inner product search is reduced to this by adding a
coordinate that maps all vectors onto a sphere, with the queries on its equator (Bachrach et al.,
2014). On a sphere the grid needs no random offset, and buckets are more balanced without one
(Li et al., 2014).
"""

import math
from bisect import bisect_left
from typing import NamedTuple, Self

import numpy as np

# Grid cell width, in standard deviations of a neighbour's projection.
_WIDTH_IN_DEVIATIONS = 4.0
_MIN_VARIANCE = 1e-7


class HashTables(NamedTuple):
    """LSH tables whose buckets are the cells of a grid over Gaussian projections.

    `radius` is the maximum norm of the indexed vectors. `cosine` is the mean cosine similarity
    between a query and its true neighbours: a neighbour's projection has a mean of `cosine` times
    the query's and a variance of `1 - cosine**2`. A bucket key is a random linear combination of
    the cell coordinates, with different coefficients for each table.
    """

    directions: np.ndarray
    key_factors: np.ndarray
    radius: float
    n_probes: int
    cosine: float = 0.9

    @classmethod
    def draw(
        cls,
        dimension: int,
        radius: float,
        n_tables: int,
        n_hashes: int,
        n_probes: int,
        seed: int,
    ) -> Self:
        rng = np.random.default_rng(seed)
        flat_directions = _orthogonalize_blocks(
            rng.standard_normal((n_hashes * n_tables, dimension + 1))
        )
        directions = flat_directions.reshape(n_hashes, n_tables, -1).swapaxes(0, 1)
        key_factors = rng.integers(-(2**63), 2**63, (n_tables, n_hashes + 1))
        return cls(directions, key_factors, radius, n_probes)

    def calibrated(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        target_recall: float,
    ) -> Self:
        """Return a copy with the hash and probe counts tuned to reach `target_recall`.

        Each extra hash shrinks the buckets, so this picks the most hashes that still meet the
        target within the probe limit, then the fewest probes needed. `query_idx` maps each true
        neighbour to its row in `queries`.
        """
        cosine = np.vecdot(
            self._on_equator(queries)[query_idx], self._on_sphere(neighbours)
        ).mean()

        def tune_probes(n_hashes: int) -> Self | None:
            tables = self._replace(
                directions=self.directions[:, :n_hashes],
                key_factors=self.key_factors[:, : n_hashes + 1],
                cosine=cosine,
            )
            is_hit = (
                tables.probes(queries)[query_idx]
                == tables.buckets(neighbours)[..., None]
            )
            cumulative_recall = np.logical_or.accumulate(
                is_hit.any(axis=1), axis=1
            ).mean(axis=0)
            n_probes = 1 + int(cumulative_recall.searchsorted(target_recall))
            return (
                tables._replace(n_probes=n_probes)
                if n_probes <= len(cumulative_recall)
                else None
            )

        # Zero hashes is a safe fallback because it puts every vector in one bucket.
        hash_counts = range(1, self.n_hashes + 1)
        return tune_probes(
            bisect_left(hash_counts, True, key=lambda n: tune_probes(n) is None)
        )

    @property
    def n_hashes(self) -> int:
        return self.directions.shape[1]

    @property
    def width(self) -> float:
        """The width of a grid cell."""
        return _WIDTH_IN_DEVIATIONS * math.sqrt(max(_MIN_VARIANCE, 1 - self.cosine**2))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(np.floor(self._positions(self._on_sphere(vectors))))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most probable first.

        The probability that a neighbour falls in a cell is the product of the per-coordinate
        probabilities, with each coordinate perturbed by at most one from its most likely value.
        The coordinates are independent, so beam search finds the exact top `n_probes` cells.
        """
        cells, fractions = np.divmod(
            self._positions(self.cosine * self._on_equator(queries)), 1
        )
        boundaries = (np.arange(-1, 3) - fractions[..., None]) * _WIDTH_IN_DEVIATIONS
        perturbation_probs = (
            np.diff(np.vectorize(math.erf, [float])(boundaries / math.sqrt(2))) / 2
        )
        keys = self._keys(cells)[..., None]
        probs = np.ones(keys.shape)
        for hash_idx in range(self.n_hashes):
            p_lower, p_same, p_upper = np.split(
                perturbation_probs[..., hash_idx, :], 3, axis=-1
            )
            factor = self.key_factors[:, hash_idx, None]
            probs = np.concatenate(
                [probs * p_same, probs * p_lower, probs * p_upper], axis=-1
            )
            keys = np.concatenate([keys, keys - factor, keys + factor], axis=-1)
            top_idx = np.argsort(-probs, axis=-1, kind="stable")[..., : self.n_probes]
            probs, keys = (np.take_along_axis(x, top_idx, -1) for x in (probs, keys))
        return keys

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    @staticmethod
    def _on_equator(queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) / self.width

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        weighted = cells.astype(np.int64) * self.key_factors[:, :-1]
        return weighted.sum(axis=-1) + self.key_factors[:, -1]


def _orthogonalize_blocks(rows: np.ndarray) -> np.ndarray:
    """Orthogonalize Gaussian rows within each block to avoid redundant projections.

    Each row keeps its norm and a uniformly random direction, so stays Gaussian (Ji et al., 2012).
    """
    orthonormal_blocks = []
    for block in np.array_split(rows, math.ceil(len(rows) / rows.shape[1])):
        q, r = np.linalg.qr(block.T)
        orthonormal_blocks.append((q * np.sign(r.diagonal())).T)
    return np.concatenate(orthonormal_blocks) * np.linalg.norm(
        rows, axis=1, keepdims=True
    )

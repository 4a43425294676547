"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012), for unit vectors.

Each half of a vector has its own codebook, so K centroids per half make a grid of K * K cells.
"""

from dataclasses import dataclass, replace

import numpy as np

from cabinvoice.llm.ragged import lengths_to_offsets

_KMEANS_ROUNDS = 12
_CALIBRATION_PAIRS = 8192
_VECTORS_AT_ONCE = 1024


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a margin: the squared distance to probe beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, ...]
    margin: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, cosine: float, recall: float
    ) -> "MultiIndex":
        """Train on unit vectors of even dimension, and calibrate the margin to reach `recall` for
        pairs with a similarity of exactly `cosine`. Recall is higher for more similar pairs.
        """
        rng = np.random.default_rng(0)
        index = cls(
            tuple(_fit_kmeans(half, centroids, rng) for half in np.hsplit(sample, 2))
        )
        required_margins = [
            index._detours(*_sample_pairs_at_cosine(cosine, sample, rng))
            for _ in range(_CALIBRATION_PAIRS // _VECTORS_AT_ONCE)
        ]
        return replace(
            index, margin=float(np.quantile(required_margins, recall, method="higher"))
        )

    @property
    def dimensions(self) -> int:
        return 2 * self.codebooks[0].shape[1]

    def nearest_cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (cells, offsets) listing each vector's cells within the margin, nearest first.

        Runs the multi-sequence algorithm, vectorized over all inputs. With both halves' centroids
        sorted by distance, the next cell is always the first unvisited cell of some row.
        """
        distances = self._extra_distances(vectors)
        row_codes, column_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_costs, column_costs = (np.sort(half, axis=1) for half in distances)
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        visited = np.zeros(row_costs.shape, np.int64)

        active = np.arange(len(vectors))
        active_by_step = []
        cells = []
        while len(active):
            candidate_rows = slice(0, len(cells) + 1)
            next_costs = column_costs[active[:, None], visited[active, candidate_rows]]
            frontier = row_costs[active, candidate_rows] + next_costs
            within_margin = frontier.min(axis=1) <= self.margin
            active = active[within_margin]
            row = frontier[within_margin].argmin(axis=1)
            column = column_codes[active, visited[active, row]]
            visited[active, row] += 1
            active_by_step.append(active)
            cells.append(row_codes[active, row] * len(self.codebooks[1]) + column)
        vector_indices = np.concatenate(active_by_step)
        order = np.argsort(vector_indices, kind="stable")
        return np.concatenate(cells)[order], lengths_to_offsets(
            np.bincount(vector_indices)
        )

    def _extra_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to every centroid minus the minimum."""
        halves = map(_relative_squared_distances, np.hsplit(vectors, 2), self.codebooks)
        return [half - half.min(axis=1, keepdims=True) for half in halves]

    def _detours(self, vectors: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Return the margin each vector needs in order to probe its paired neighbor's cell."""
        rows = np.arange(len(vectors))
        halves = zip(self._extra_distances(vectors), self._extra_distances(neighbors))
        return sum(
            costs[rows, neighbor_costs.argmin(axis=1)]
            for costs, neighbor_costs in halves
        )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    batches = np.array_split(points, len(points) // _VECTORS_AT_ONCE + 1)
    for _ in range(_KMEANS_ROUNDS):
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and synthesize neighbors at `cosine`, along directions the sample varies in."""
    vectors, directions = sample[rng.integers(len(sample), size=(2, _VECTORS_AT_ONCE))]
    directions = directions + 0.1 * normalize_vectors(rng.normal(size=directions.shape))
    orthogonal = normalize_vectors(
        directions - vectors * (vectors * directions).sum(axis=1, keepdims=True)
    )
    return vectors, cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal

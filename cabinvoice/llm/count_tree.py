"""An R-tree over token count vectors for set similarity search.

Based on Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search" (TKDE 2020).
Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minima of two vectors is an upper bound on the size of the sets' intersection.
Using a bounding box's upper corner as one of the vectors bounds the overlap with any set inside it.
"""

import numpy as np

from cabinvoice.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

_FANOUT = 8

# Sparse vectors keep the overlap bound tight, even for a bounding box that covers several of them.
_GROUPS_PER_TOKEN = 4


class CountTree:
    """A bulk-loaded R-tree over non-empty sets of token hashes, given as (tokens, offsets)."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._tokens = tokens
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        n_sets = len(self._sizes)
        n_buckets = _GROUPS_PER_TOKEN * len(tokens) // n_sets
        counts = np.bincount(
            offsets_to_row_indices(offsets) * n_buckets + tokens % n_buckets,
            minlength=n_sets * n_buckets,
        )
        self._points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            n_sets, n_buckets
        )
        self._leaves = _bulk_load_order(self._points, np.arange(n_sets))

        # Levels run from root to leaves and store each node's upper corner and minimum set size.
        self._levels = [(self._points[self._leaves], self._sizes[self._leaves])]
        while len(self._levels[0][0]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            child_starts = np.arange(0, len(corners), _FANOUT)
            parents = np.maximum.reduceat(corners, child_starts), np.minimum.reduceat(
                min_sizes, child_starts
            )
            self._levels.insert(0, parents)

    def candidates(
        self, query_id: int, threshold_pct: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return sets in `mask` whose Jaccard similarity to `query_id` may reach `threshold_pct`."""
        point = self._points[query_id]
        size = self._sizes[query_id]
        nodes = np.zeros(1, np.int64)
        for depth, (corners, min_sizes) in enumerate(self._levels, start=1):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if depth == len(self._levels):
                nodes = nodes[mask[self._leaves[nodes]]]
            overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[
                100 * overlap
                >= threshold_pct * (size + np.maximum(min_sizes[nodes] - overlap, 0))
            ]
        return self._leaves[nodes]

    def similar(
        self, query_id: int, threshold_pct: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` verified to reach `threshold_pct`. Each set must be sorted."""
        if not mask.any() or not len(
            candidate_ids := self.candidates(query_id, threshold_pct, mask)
        ):
            return np.zeros(0, np.int64)
        sizes = self._sizes[candidate_ids]
        query_tokens = self._tokens[
            self._offsets[query_id] : self._offsets[query_id + 1]
        ]
        candidate_tokens = self._tokens[
            concat_ranges(self._offsets[candidate_ids], sizes)
        ]
        is_shared = (
            query_tokens.take(
                np.searchsorted(query_tokens, candidate_tokens), mode="clip"
            )
            == candidate_tokens
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidate_ids[
            100 * overlap >= threshold_pct * (len(query_tokens) + sizes - overlap)
        ]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively splitting on the highest-variance axis."""
    if len(indices) <= _FANOUT:
        return indices
    split_axis = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    split_at = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_bulk_load_order(points, part) for part in np.split(indices, [split_at])]
    )

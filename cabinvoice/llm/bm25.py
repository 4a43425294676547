"""A BM25 inverted index that finds all entries scoring above a threshold, vectorised over queries.

The search is block-max WAND, after Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
Indexes" (SIGIR 2011). Scores are normalised by each entry's score against itself, so one threshold
works for both short and long entries.
"""

import numpy as np
import pandas as pd

from cabinvoice.llm.ragged import concat_ranges, offsets_to_row_indices, run_offsets

_K1, _B = 1.2, 0.75
_BLOCK_POSTINGS = 16


class Bm25Index:
    """An index of non-empty entries, given as (terms, offsets) with 64-bit integer terms."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self._end = len(lengths)
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)

        # Postings are sorted by (term, entry). Each list ends with the sentinel `_end`, which scores 0.
        stride = self._end + 1
        sentinels = np.arange(len(vocabulary)) * stride + self._end
        postings = np.concatenate(
            [term_ids * stride + offsets_to_row_indices(offsets), sentinels]
        )
        self._keys, term_freq = np.unique(postings, return_counts=True)
        term_ids, self._entry = np.divmod(self._keys, stride)
        self._lists = run_offsets(term_ids)

        doc_freq = np.diff(self._lists) - 1
        idf = np.log1p((self._end - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (1 - _B + _B * np.append(lengths, 0) / lengths.mean())
        impact = (
            idf[term_ids]
            * term_freq
            * (_K1 + 1)
            / (term_freq + length_norm[self._entry])
        )
        self_score = np.bincount(self._entry, impact)
        is_real_posting = self._entry < self._end
        self._impact = impact / self_score[self._entry] * is_real_posting

        block_offsets = run_offsets(
            term_ids, concat_ranges(0, doc_freq + 1) // _BLOCK_POSTINGS
        )
        self._list_max = (
            np.maximum.reduceat(self._impact, self._lists[:-1])[term_ids]
            * is_real_posting
        )
        self._block_max = np.maximum.reduceat(self._impact, block_offsets[:-1])
        self._block_last = self._keys[block_offsets[1:] - 1]

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in the index, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that reaches `threshold`, which must be positive.

        Queries are given as parallel arrays of query ids and term ids. Duplicate terms within a
        query count once.
        """
        queries, cursors = self._open_cursors(query_ids, term_ids)
        hits = []
        while len(queries):
            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            cursors = np.take_along_axis(
                cursors, self._entry[cursors].argsort(axis=1), axis=1
            )
            reaches_threshold = self._list_max[cursors].cumsum(axis=1) >= threshold
            is_active = reaches_threshold[:, -1]
            queries = queries[is_active]
            cursors = cursors[is_active]
            reaches_threshold = reaches_threshold[is_active]
            entries = self._entry[cursors]
            pivot = entries[np.arange(len(queries)), reaches_threshold.argmax(axis=1)]
            up_to_pivot = entries <= pivot[:, None]
            rows = np.nonzero(up_to_pivot)[0]
            base_keys = self._keys[cursors[up_to_pivot]] - entries[up_to_pivot]

            # Score the pivot only if the block-max upper bound also reaches the threshold.
            blocks = np.searchsorted(self._block_last, base_keys + pivot[rows])
            is_candidate = np.bincount(rows, self._block_max[blocks]) >= threshold
            candidate_rows = rows[is_candidate[rows]]
            positions = np.searchsorted(
                self._keys, base_keys[is_candidate[rows]] + pivot[candidate_rows]
            )
            impacts = self._impact[positions] * (
                self._entry[positions] == pivot[candidate_rows]
            )
            scores = np.bincount(candidate_rows, impacts, len(queries))
            is_hit = scores >= threshold
            hits += zip(
                queries[is_hit].tolist(),
                pivot[is_hit].tolist(),
                scores[is_hit].tolist(),
            )

            # Otherwise skip ahead: nothing can match until one of those blocks ends or the next
            # posting list's cursor is reached.
            skip_to = np.where(up_to_pivot, self._end, entries).min(axis=1)
            np.minimum.at(skip_to, rows, self._block_last[blocks] - base_keys + 1)
            next_entry = np.where(is_candidate, pivot + 1, skip_to)
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, base_keys + next_entry[rows]
            )
        return hits

    def _open_cursors(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct query ids and a row of cursors for each, padded with exhausted cursors."""
        pair_keys = np.sort(query_ids * len(self._vocabulary) + term_ids)
        query_ids, term_ids = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], len(self._vocabulary)
        )
        offsets = run_offsets(query_ids)
        lengths = np.diff(offsets)
        cursors = np.full((len(lengths), lengths.max(initial=0)), len(self._keys) - 1)
        cursors[offsets_to_row_indices(offsets), concat_ranges(0, lengths)] = (
            self._lists[term_ids]
        )
        return query_ids[offsets[:-1]], cursors

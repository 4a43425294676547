"""An FM-index over word IDs, with matching statistics vectorized across many texts.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000), and
Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed
Full-Text Indexes" (SPIRE 2010). The index stores neither the texts nor their suffix array.
"""

import numpy as np

from cabinvoice.llm.ragged import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits = self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        return self._before.take(word_indices) + np.bitwise_count(low_bits)


class WaveletTree:
    """A sequence of small integers stored as one bit vector per level (wavelet matrix layout)."""

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, _RankBitVector]] = []
        for level in reversed(range(int(values.max()).bit_length())):
            is_set = values & (1 << level) != 0
            self._levels.append((1 << level, _RankBitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before its position) plus a per-value offset."""
        for bit_mask, bit_vector in self._levels:
            ones = bit_vector.ones_before(positions)
            positions = np.where(
                values & bit_mask != 0, bit_vector.zeros + ones, positions - ones
            )
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range [`bounds[0]`, `bounds[1]`)."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for bit_mask, bit_vector in self._levels:
            ones = bit_vector.ones_before(bounds)
            zeros = bounds - ones
            only_ones = zeros[0] == zeros[1]
            bounds = np.where(only_ones, bit_vector.zeros + ones, zeros)
            min_values += bit_mask * only_ones
        return min_values


class FmIndex:
    """Indexes texts (symbols, offsets) with symbols below `alphabet_size` and an owner ID each."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet_size: int,
    ):
        # Each text ends in a unique sentinel for suffix sorting, and in symbol 0 in the index.
        n_texts = len(owners)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(
            np.insert(symbols + n_texts, offsets[1:], np.arange(n_texts))
        )
        text = np.insert(symbols + 1, offsets[1:], 0)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(
            owners.astype(np.int32).repeat(np.diff(offsets) + 1)[suffix_array]
        )

        counts = np.bincount(text, minlength=alphabet_size + 1)
        alphabet = np.arange(alphabet_size + 1)
        self._occurs = counts > 0
        self._shift = lengths_to_offsets(counts)[:-1] - self._preceding.descend(
            alphabet, np.zeros_like(alphabet)
        )

        self._shared = lcp.astype(np.min_scalar_type(lcp.max()))
        prev_smaller = self._size - _next_smaller_indices(self._shared[::-1])[::-1]
        self._enclosing = np.stack(
            [prev_smaller, _next_smaller_indices(self._shared)]
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return, for each position in the query texts, the length of the longest substring
        starting there that also occurs in an indexed text with a smaller owner ID.

        Runs backward search on all texts at once. A match that cannot be extended falls back to
        its parent LCP interval (its longest prefix with more occurrences) and is retried.
        """
        statistics = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        match_len = np.zeros(len(owners), np.int64)
        bounds = np.stack([match_len, match_len + self._size])
        while (is_active := position >= start).any():
            if not is_active.all():
                start, position, owners, match_len, bounds = (
                    array[..., is_active]
                    for array in (start, position, owners, match_len, bounds)
                )
            symbol = symbols[position] + 1
            next_bounds = self._shift[symbol] + self._preceding.descend(symbol, bounds)
            next_bounds *= self._occurs[symbol]
            is_match = (next_bounds[0] < next_bounds[1]) & (
                self._owners.minimum(next_bounds) < owners
            )
            should_advance = is_match | (match_len == 0)

            lcp = self._shared[bounds]
            parent_index = np.where(lcp[0] > lcp[1], bounds[0], bounds[1])
            bounds = np.where(
                is_match, next_bounds, self._enclosing.take(parent_index, axis=1)
            )
            match_len = np.where(is_match, match_len + 1, lcp.max(axis=0))
            statistics[position] = match_len
            position = position - should_advance
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array padded
    with a zero at each end. The last symbol of `text` must be unique.
    """
    size = len(text)
    ranks = [text.astype(np.int32)]
    while True:
        prefix_len = 1 << len(ranks) - 1
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-prefix_len] |= ranks[-1][prefix_len:]
        suffix_array = np.argsort(keys)
        sorted_ranks = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if sorted_ranks[-1] == size - 1:
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = sorted_ranks

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        is_equal = rank.take(suffix_array[:-1] + lcp) == rank.take(
            suffix_array[1:] + lcp
        )
        lcp += is_equal * (1 << level)
    return suffix_array, np.pad(lcp, 1)


def _next_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each next smaller value by pointer jumping. Zeros map to the last index."""
    next_indices = np.where(values > 0, np.arange(1, len(values) + 1), len(values) - 1)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[next_indices[pending]] >= values[pending]]):
        next_indices[pending] = next_indices[next_indices[pending]]
    return next_indices

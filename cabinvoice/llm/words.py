"""Vectorized word tokenization and hashing for blocks of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded. A null text has no words.

    Text i consists of the `vocabulary` entries at indices `codes[offsets[i]:offsets[i + 1]]`, so
    expensive per-word operations run only once per distinct word in the block.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = word_lists.offsets.to_numpy().astype(np.int64)
        self.lengths: np.ndarray = np.diff(self.offsets)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of every word n-gram, including those that cross text boundaries."""
        num_ngrams = max(len(self.codes) - n + 1, 0)
        return self.span_hashes(slice(0, num_ngrams), slice(n, n + num_ngrams))

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span [start, end). Hashes are stable across blocks."""
        prefix_sums, inverse_powers = self._polynomial
        return (
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        num_words = len(self.codes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            hashes[self.codes] * _compute_powers(_HASH_BASE, num_words),
            out=prefix_sums[1:],
        )
        return prefix_sums, _compute_powers(_HASH_BASE_INVERSE, num_words)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in a UTF-8 text."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[0::2], boundaries[1::2]

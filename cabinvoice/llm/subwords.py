"""Byte-level BPE tokenization, with a per-task cache to avoid re-encoding repeated words."""

import base64
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from cabinvoice.llm.ragged import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    to_binaries,
    to_lists,
)

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 64

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class WordEncoder(ABC):
    """Encodes texts by tokenizing their distinct words, with a size-bounded cache of the results.

    The vocabulary is loaded on the driver and serialized with the tasks.
    """

    def __init__(self, token_bytes: list[int]):
        self.size = len(token_bytes)
        self._token_bytes = np.array(token_bytes, np.int32)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @abstractmethod
    def encode_one(self, text: str) -> list[int]:
        """Return the token ids of a single text."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (ids, offsets) for non-null texts. The ids match encoding each text as a whole."""
        data, offsets = from_binaries(texts, np.dtype(np.uint8))
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binaries(data, boundaries).dictionary_encode()
        return self.encode_words(
            words.dictionary, words.indices, np.searchsorted(boundaries, offsets)
        )

    def encode_words(
        self, vocabulary: pa.Array, codes: np.ndarray | pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (ids, offsets) for dictionary-encoded texts, whose `codes` index `vocabulary`."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocabulary = vocabulary.cast(pa.binary())
        # Build the hash table on the block's vocabulary rather than the cache to keep it small.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1, np.int32)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, vocabulary.take(cache_misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(vocabulary.take(cache_misses))]
        )
        ids, word_offsets = from_lists(self._ids.take(cache_indices.take(codes)))
        return ids, word_offsets[offsets]

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, batching adjacent ones that cannot share a token for a 2x speedup."""
        data, offsets = from_binaries(words, np.dtype(np.uint8))
        is_batch_boundary = ~_find_token_boundaries(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        batches = (
            to_binaries(data, offsets[is_batch_boundary]).view(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(self.encode_one, batches)), np.uint32)
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class SubwordEncoder(WordEncoder):
    """A `tokenizers` file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""

    def __init__(self, path: str | None = None):
        self._definition = _read(path, "byte_bpe_50k.json")
        tokenizer = Tokenizer.from_str(self._definition)
        if not _supports_per_word_encoding(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # A byte-level vocabulary maps each byte to one character, so len() gives the byte length.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        super().__init__(list(map(len, tokens)))

    def encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class TiktokenEncoder(WordEncoder):
    """Encoder backed by a `tiktoken` file, by default $TOKENIZER_DIR/byte_bpe_50k.tiktoken.

    It has no special tokens, and is several times faster than a `SubwordEncoder`.
    """

    def __init__(self, path: str | None = None):
        entries = map(str.split, _read(path, "byte_bpe_50k.tiktoken").splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens = sorted(self._ranks, key=self._ranks.get)
        super().__init__(list(map(len, tokens)))
        self.opens_word = np.array([token.startswith(b" ") for token in tokens])

    def encode_one(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _read(path: str | None, default_name: str) -> str:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries that no token spans: whitespace after non-whitespace, and
    a comma or period after a lowercase letter. The start and end of `data` are not marked.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space = (next_bytes == 0x20) | ((next_bytes >= 0x09) & (next_bytes <= 0x0D))
    is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space & (prev_bytes > 0x20)
    is_boundary[1:-1] |= (
        is_punctuation & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return is_boundary


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
        return False
    for added_token in tokenizer.get_added_tokens_decoder().values():
        spans_boundary = _find_token_boundaries(
            np.frombuffer(f"a{added_token.content}".encode(), np.uint8)
        ).any()
        if (
            spans_boundary
            or added_token.lstrip
            or added_token.rstrip
            or not added_token.content.isascii()
        ):
            return False
    return pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space

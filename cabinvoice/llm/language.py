"""Language identification with a string kernel and kernel ridge regression.

Based on Ionescu, Popescu and Cahill, "Can Characters Reveal Your Native Language?" (EMNLP 2014).
The kernel counts the distinct character n-grams of length 1 to 4 shared by two texts, normalised
so that self-similarity is 1. The Nystrom approximation restricts the weights to a small set of
landmark texts, and a one-vs-rest regression is fitted for each language.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, xxhash64

from cabinvoice.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
)
from cabinvoice.llm.tasks import BatchData, map_blocks, map_texts, store, sanitize_text
from cabinvoice.operators.joins import LookupTable

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 20

# Small enough to fit in the CPU cache and to pack a text index and an n-gram hash into one uint32.
_BLOCK_BYTES = 128 << 10
_PASSAGE_BATCH_SIZE = 48

# The landmark bit matrix takes 32 times more memory when unpacked for matrix multiplication.
_NGRAM_BATCH_SIZE = 2048

# Presence features ignore n-gram frequency, so long texts are scored one passage at a time.
# Otherwise a short quotation would carry as much weight as the rest of the text.
_PASSAGE_CHARACTERS = 1000


def extract_ngram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return (hashes, offsets) of each text's distinct n-grams.

    Texts are lowercased and non-letters are replaced with spaces.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded = [padding + text + padding for text in texts]
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(distinct_code_points[-1] + 1, np.uint32)
    char_map[distinct_code_points] = [
        ord(character.lower()[0] if unicodedata.category(character)[0] in "LM" else " ")
        for character in map(chr, distinct_code_points)
    ]
    normalised = char_map.take(code_points)
    start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _NGRAM_HASH_BITS
    key_prefixes = start_keys[:-1].repeat([len(text) for text in padded])

    n_positions = len(normalised) - len(padding)
    keys = np.empty((_MAX_NGRAM_LENGTH, n_positions), np.uint32)
    hashes = np.zeros(n_positions, np.uint32)
    for i in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ normalised[i : i + n_positions]) * np.uint32(0x9E3779B1)
        keys[i] = key_prefixes[:n_positions] | hashes >> 32 - _NGRAM_HASH_BITS
    keys = np.sort(keys, axis=None)
    keys = keys[run_offsets(keys)[:-1]]
    return (keys % (1 << _NGRAM_HASH_BITS)).astype(np.int32), np.searchsorted(
        keys, start_keys
    )


class _Landmarks:
    """Bit matrix of n-gram presence per landmark. Row 0 is reserved for out-of-vocabulary n-grams."""

    def __init__(self, ngrams: np.ndarray, offsets: np.ndarray):
        vocabulary = np.unique(ngrams)
        self.sizes = np.diff(offsets)
        self._row_of = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
        self._row_of[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self._bits = np.zeros((len(vocabulary) + 1, len(self.sizes) // 8 + 1), np.uint8)
        for landmark, (start, end) in enumerate(pairwise(offsets)):
            self._bits[self._row_of[ngrams[start:end]], landmark // 8] |= (
                0x80 >> landmark % 8
            )

    def presence(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-n-gram presence matrix and the bit matrix row of each of its columns."""
        rows = self._row_of.take(ngrams)
        is_used = np.zeros(len(self._bits), bool)
        is_used[rows] = True
        matrix = np.zeros((len(offsets) - 1, is_used.sum()), np.float32)
        matrix[offsets_to_row_indices(offsets), (np.cumsum(is_used) - 1).take(rows)] = 1
        return matrix, np.flatnonzero(is_used)

    def kernel(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the given texts and all landmarks."""
        matrix, rows = self.presence(ngrams, offsets)
        batches = [
            slice(start, start + _NGRAM_BATCH_SIZE)
            for start in range(0, len(rows), _NGRAM_BATCH_SIZE)
        ]
        shared_counts = sum(
            matrix[:, batch] @ self._unpacked(rows[batch]) for batch in batches
        )
        return shared_counts / np.sqrt(np.outer(np.diff(offsets), self.sizes))

    def per_gram(self, weights: np.ndarray) -> np.ndarray:
        """Convert landmark weights to n-gram weights, saving a matrix multiplication per text."""
        scaled = (weights / np.sqrt(self.sizes)[:, None]).astype(np.float32)
        batches = np.array_split(
            np.arange(len(self._bits)), len(self._bits) // 16_384 + 1
        )
        return np.concatenate([self._unpacked(rows) @ scaled for rows in batches])

    def _unpacked(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self.sizes)).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by the landmark count and the n-gram hash space."""

    languages: tuple[str, ...] = ()
    landmarks: _Landmarks | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 8000,
        max_landmarks: int = 512,
        ridge: float = 0.01,
    ) -> "LanguageModel":
        """Fit on at most `max_examples` distinct (text, lang) rows, balanced across languages.

        Sampling depends only on those two columns. Rows with a null lang or no letters are
        skipped; if no rows remain, the model always predicts `und`.
        """
        examples = _sample_examples(labelled, max_examples)
        languages = sorted(
            lang for (lang,) in examples.select("lang").distinct().collect()
        )
        if not languages:
            return cls()
        landmark_examples = examples.filter(col("place") < max_landmarks)
        ngrams = _map_and_collect(
            landmark_examples,
            lambda texts: to_lists(*extract_ngram_hashes(texts)),
            "array<int>",
        )["value"]
        landmarks = _Landmarks(*from_lists(ngrams.combine_chunks()))

        kernel_rows = _map_and_collect(
            examples, partial(_compute_kernel_rows, landmarks), "array<float>"
        )
        kernel = (
            from_lists(kernel_rows["value"].combine_chunks())[0]
            .reshape(len(kernel_rows), -1)
            .astype(float)
        )
        targets = kernel_rows["lang"].to_numpy()[:, None] == np.array(languages, object)
        landmark_kernel = kernel[: kernel.shape[1]] + 1e-6 * np.eye(kernel.shape[1])
        weights = np.linalg.solve(
            kernel.T @ kernel + ridge * landmark_kernel, kernel.T @ targets
        )
        return cls(tuple(languages), landmarks, landmarks.per_gram(weights))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` to every row, based only on its full `text`.

        The score, from 0 to 1, is the language's share of the positive regression outputs times
        the fraction of the text's n-grams in the model's vocabulary. Null texts and texts with no
        letters get `und` with score 0, and ties go to the first language in sort order. Existing
        `lang_pred` and `score` columns are overwritten and other columns are preserved. Empty
        input gives empty output.
        """
        prediction = self._answer()
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_recognised(
        self, documents: DataFrame, min_score: float = 0.25
    ) -> DataFrame:
        """Filter to rows that `identify` assigns a language with at least `min_score`, unchanged."""
        prediction = self._answer()
        has_language = prediction["lang_pred"] != UNDETERMINED
        return documents.filter(has_language & (prediction["score"] >= min_score))

    def _answer(self) -> Column:
        predict = partial(_predict, self.languages, self.landmarks, self.weights)
        schema = "lang_pred string, score double"
        return map_texts([sanitize_text("text")], predict, schema, _BLOCK_BYTES)


def _predict(
    languages: tuple[str, ...],
    landmarks: _Landmarks,
    weights: np.ndarray,
    block: pa.Array,
) -> BatchData:
    texts = block.to_pylist()
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    passage_starts = [range(0, len(text) or 1, _PASSAGE_CHARACTERS) for text in texts]
    passages = [
        text[start : start + _PASSAGE_CHARACTERS]
        for text, starts in zip(texts, passage_starts)
        for start in starts
    ]
    passage_stats = np.concatenate(
        [
            _score_passages(
                landmarks, weights, passages[start : start + _PASSAGE_BATCH_SIZE]
            )
            for start in range(0, len(passages), _PASSAGE_BATCH_SIZE)
        ]
    )
    totals = np.add.reduceat(
        passage_stats, lengths_to_offsets(list(map(len, passage_starts)))[:-1]
    )
    known_fraction = totals[:, 1] / np.maximum(totals[:, 0], 1)
    scores = totals[:, 2:]
    positive_scores = np.maximum(scores, 0)
    confidence = positive_scores.max(axis=1) / np.maximum(
        positive_scores.sum(axis=1), 1e-12
    )
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    best_language = np.array(languages, object)[scores.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, best_language, UNDETERMINED),
        "score": np.round(confidence * known_fraction * has_letter, 6),
    }


def _score_passages(
    landmarks: _Landmarks, weights: np.ndarray, passages: list[str]
) -> np.ndarray:
    """Return one row per passage: the non-blank n-gram count, how many of those are in the
    vocabulary, and the regression outputs weighted by the non-blank count.
    """
    ngrams, offsets = extract_ngram_hashes(passages)
    presence, rows = landmarks.presence(ngrams, offsets)
    products = presence.astype(float) @ np.column_stack(
        [rows > 0, weights[rows]]
    ).astype(float)
    sizes = np.diff(offsets)
    # Every passage has one blank n-gram of each length.
    n_nonblank = sizes - _MAX_NGRAM_LENGTH
    n_known = products[:, 0] - _MAX_NGRAM_LENGTH
    return np.column_stack(
        [n_nonblank, n_known, products[:, 1:] * (n_nonblank / np.sqrt(sizes))[:, None]]
    )


def select_lowest_hashes(df: DataFrame, count: int) -> DataFrame:
    """Return distinct (lang, draw) rows that include the `count` lowest hashes of each language.

    `draw` is a uniform 64-bit hash, so a language's row count gives a threshold that keeps about
    twice `count` rows. Only those need ranking, however skewed the corpus is towards one language.
    """
    hashes = store(df.select("lang", "draw").distinct())
    language_counts = LookupTable(hashes.groupBy("lang").count(), "lang", "count")
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    return (
        language_counts.attach(hashes)
        .filter(expected_rank <= 2 * count + 64)
        .drop("count")
    )


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most `max_examples` (place, lang, text) rows, round-robin across languages."""
    valid = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid = valid.select("lang", sanitize_text("text"), xxhash64("text").alias("draw"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = select_lowest_hashes(valid, max_examples).withColumn("turn", rank)
    sample = (
        ranked.filter(col("turn") <= max_examples)
        .orderBy("turn", "lang")
        .limit(max_examples)
        .toArrow()
    )
    indexed = sample.append_column("place", pa.array(np.arange(len(sample))))
    sample_keys = broadcast(labelled.sparkSession.createDataFrame(indexed))
    examples = valid.join(sample_keys, ["lang", "draw"]).groupBy("place", "lang")
    return store(examples.agg(F.min("text").alias("text")))


def _compute_kernel_rows(landmarks: _Landmarks, texts: list[str]) -> pa.Array:
    kernel = landmarks.kernel(*extract_ngram_hashes(texts)).astype(np.float32)
    return to_lists(kernel.ravel(), np.arange(len(texts) + 1) * kernel.shape[1])


def _map_and_collect(
    examples: DataFrame, func: Callable[[list[str]], pa.Array], value_type: str
) -> pa.Table:
    """Apply `func` to the bounded sample on the executors and collect (lang, value) in order."""

    def compute_values(block: pa.RecordBatch) -> BatchData:
        value = func(block["text"].to_pylist())
        return {"place": block["place"], "lang": block["lang"], "value": value}

    schema = f"place long, lang string, value {value_type}"
    return (
        map_blocks(examples, compute_values, schema, _BLOCK_BYTES)
        .toArrow()
        .sort_by("place")
    )

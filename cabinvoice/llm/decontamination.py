"""Benchmark contamination detection using BM25 retrieval and n-gram overlap verification.

Benchmark questions and answers are indexed by word bigrams. Each training document is split into
passages that serve as queries, and the passages overlap so that no entry is missed at a boundary.
Each hit is verified by measuring how much of the question and of the answer appears near the
passage. Matching ignores case and punctuation. The search does not shuffle document text.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    struct,
    xxhash64,
)

from cabinvoice.llm.bm25 import Bm25Index
from cabinvoice.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from cabinvoice.llm.tasks import map_blocks, store, checkpoint_with_total, sanitize_text
from cabinvoice.llm.words import TokenizedTexts
from cabinvoice.operators.joins import LookupTable

_TERM_WORDS = 2
_OVERLAP_WORDS = 3

# Maximum terms per index entry; longer fields are chunked. A passage has twice as many terms.
_ENTRY_TERMS = 32

_LEAKS_SCHEMA = (
    "doc_id long, digest string, item_id long, first_word long, score double, "
    "question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for treating a benchmark item as leaked.

    A passage must reach `min_score` as a fraction of the entry's BM25 score against itself.
    Trigrams shared with the document near that passage must then cover at least `min_overlap` of
    the question or of the answer, and at least `min_words` words across both. Shorter items never
    match, since they cannot be distinguished from chance overlap.
    """

    min_score: float = 0.5
    min_overlap: float = 0.7
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.min_score < 1 and 0 < self.min_overlap <= 1 and self.min_words >= 2
        ):
            raise ValueError(f"Out of range: {self}")


def build_continuation_items(
    benchmark: DataFrame, min_question_words: int = 13
) -> DataFrame:
    """Split (item_id, text) into (item_id, question, answer), with the last quarter as the answer."""
    words = regexp_extract_all(sanitize_text("text"), lit(r"\S+"), 0)
    question_len = greatest(ceil(size(words) * 0.75), lit(min_question_words)).cast(
        "int"
    )
    question = F.slice(words, 1, question_len)
    answer = F.slice(words, question_len + 1, size(words))
    return benchmark.select(
        "item_id",
        array_join(question, " ").alias("question"),
        array_join(answer, " ").alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document (doc_id, text) and item (item_id, question, answer) found in it.

    The output is (doc_id, digest, item_id, first_word, score, question_overlap, answer_overlap):
    the text's SHA-256, the word offset of the best passage, and its match scores. Null texts,
    questions and answers are treated as empty, and an empty field has overlap 0. IDs may be null
    or repeated; identical items are deduplicated. Texts are never truncated, and other columns are
    ignored.

    Items are split into index shards of about `index_bytes`. Each shard scans the documents once.
    """
    items = items.select(
        "item_id", sanitize_text("question"), sanitize_text("answer")
    ).distinct()
    item_bytes = octet_length("question") + octet_length("answer") + 16
    items, total_bytes = checkpoint_with_total(items, item_bytes)
    n_shards = total_bytes // index_bytes + 1
    texts = documents.select("doc_id", _digest(), sanitize_text("text"))

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard
        )
        return store(
            map_blocks(
                texts,
                _ItemIndex(shard_items.toArrow(), thresholds).leaks,
                _LEAKS_SCHEMA,
            )
        )

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def flag_contaminated(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, question_overlap, answer_overlap) per row.

    The last three columns describe the best match from `find_leaks`, with ties broken by the
    smallest item_id; they are null, 0 and 0 for a clean row. If `items` is empty, every row is
    clean. If `documents` is empty, so is the result.
    """
    flagged = _verdicts(documents, items, thresholds).attach(
        documents.select("doc_id", _digest())
    )
    return flagged.select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        "n_items",
        "best.item_id",
        "best.question_overlap",
        "best.answer_overlap",
    ).fillna(0, ["n_items", "question_overlap", "answer_overlap"])


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return the documents with no match in `find_leaks`, preserving all columns."""
    keyed_docs = documents.select(_digest(), struct("*").alias("row"))
    return (
        _verdicts(documents, items, thresholds)
        .attach(keyed_docs)
        .filter("best IS NULL")
        .select("row.*")
    )


def _digest() -> Column:
    return sha2(coalesce("text", lit("")), 256).alias("digest")


def _verdicts(
    documents: DataFrame, items: DataFrame, thresholds: LeakThresholds
) -> LookupTable:
    """Aggregate leaks by text digest rather than by doc_id, which may be null or repeated."""
    shortfall = (2 - col("question_overlap") - col("answer_overlap")).alias("shortfall")
    match = struct(shortfall, "item_id", "question_overlap", "answer_overlap")
    leaks = find_leaks(documents, items, thresholds).groupBy("digest", "item_id")
    per_item = leaks.agg(F.min(match).alias("match"), count("*").alias("rows"))
    per_text = per_item.groupBy("digest").agg(
        count("*").alias("n_items"),
        F.min("match").alias("best"),
        F.max("rows").alias("rows"),
    )
    return LookupTable(per_text, "digest", "rows")


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


class _ItemIndex:
    """A BM25 index over one shard of items. Item i has fields 2i (question) and 2i + 1 (answer)."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds):
        self._rule = thresholds
        self._ids = items["item_id"].to_pylist()
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        self._words = _tokenize_normalized(
            pa.array([text for pair in qa_pairs for text in pair], "string")
        )

        # Short answers are too common to index, so they are only verified when the question is hit.
        lengths = self._words.lengths.reshape(-1, 2)
        effective_lengths = np.column_stack([lengths.sum(axis=1), lengths[:, 1]])
        n_terms = (
            np.maximum(lengths - _TERM_WORDS + 1, 0)
            * (effective_lengths >= thresholds.min_words)
        ).ravel()
        n_chunks = (n_terms + _ENTRY_TERMS - 1) // _ENTRY_TERMS
        self._field = offsets_to_row_indices(lengths_to_offsets(n_chunks))
        entry_lengths = (n_terms[self._field] + concat_ranges(0, n_chunks)) // n_chunks[
            self._field
        ]
        hashes = self._words.gram_hashes(_TERM_WORDS)[
            concat_ranges(self._words.offsets[:-1], n_terms)
        ]
        self._index = (
            Bm25Index(hashes, lengths_to_offsets(entry_lengths))
            if len(hashes)
            else None
        )

    def leaks(self, batch: pa.RecordBatch) -> list[dict]:
        words = _tokenize_normalized(batch["text"])
        best_matches: dict[tuple[int, int], tuple] = {}
        for row, first_word, item, score in (
            self._retrieve(words) if self._index else ()
        ):
            field_lengths = self._words.lengths[2 * item : 2 * item + 2]
            window = first_word + np.array(
                [-2 * field_lengths.sum(), 2 * (_ENTRY_TERMS + field_lengths.sum())]
            )
            start, end = words.offsets[row] + window.clip(0, words.lengths[row])
            covered = [
                self._covered(2 * item + part, words, start, end) for part in (0, 1)
            ]
            overlaps = covered / np.maximum(field_lengths, 1)
            if (
                overlaps.max() >= self._rule.min_overlap
                and sum(covered) >= self._rule.min_words
            ):
                match = (sum(covered), round(score, 9), -first_word, *overlaps)
                best_matches[row, item] = max(
                    best_matches.get((row, item), match), match
                )
        return [
            {
                "doc_id": batch["doc_id"][row].as_py(),
                "digest": batch["digest"][row].as_py(),
                "item_id": self._ids[item],
                "first_word": -neg_first_word,
                "score": score,
                "question_overlap": question_overlap,
                "answer_overlap": answer_overlap,
            }
            for (row, item), (
                _,
                score,
                neg_first_word,
                question_overlap,
                answer_overlap,
            ) in best_matches.items()
        ]

    def _retrieve(self, words: TokenizedTexts) -> list[tuple[int, int, int, float]]:
        """Return (row index, passage word offset, item index, score) for every BM25 hit."""
        term_ids = self._index.term_numbers(words.gram_hashes(_TERM_WORDS))
        positions = np.flatnonzero(term_ids >= 0)
        term_rows = np.searchsorted(words.offsets, positions, side="right") - 1
        in_bounds = positions + _TERM_WORDS <= words.offsets[term_rows + 1]
        positions = positions[in_bounds]
        term_rows = term_rows[in_bounds]

        # A passage's ID is its start offset. Each term is in two passages, except at a text's start.
        starts = positions - (positions - words.offsets[term_rows]) % _ENTRY_TERMS
        passages = np.concatenate(
            [starts, np.maximum(starts - _ENTRY_TERMS, words.offsets[term_rows])]
        )
        hits = self._index.search(
            passages, np.tile(term_ids[positions], 2), self._rule.min_score
        )
        hit_rows = (
            np.searchsorted(words.offsets, [hit[0] for hit in hits], side="right") - 1
        )
        return [
            (row, passage - words.offsets[row], self._field[entry] // 2, score)
            for row, (passage, entry, score) in zip(hit_rows, hits)
        ]

    def _covered(self, field: int, words: TokenizedTexts, start: int, end: int) -> int:
        """Count the field's words covered by n-grams that also occur between `start` and `end`."""
        field_start, field_end = self._words.offsets[field : field + 2]
        n = min(_OVERLAP_WORDS, field_end - field_start)
        if not n:
            return 0
        item_starts = np.arange(field_start, field_end - n + 1)
        doc_starts = np.arange(start, end - n + 1)
        is_shared = np.isin(
            self._words.span_hashes(item_starts, item_starts + n),
            words.span_hashes(doc_starts, doc_starts + n),
        )
        return np.count_nonzero(np.convolve(is_shared, np.ones(n)))

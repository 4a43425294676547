"""Remove long passages that also occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so shards are partitioned by
content. A window's anchor is the minimum hash of its word n-grams (winnowing; Schleimer et al.,
SIGMOD 2003), so identical windows have the same anchor. Text whose anchors occur in no other
document is not shuffled. The rest is sent to the shard of the anchor's leader (the first document
with that anchor), where it is indexed and then queried to compute its matching statistics.

Passages shared by too many documents are split across shards, with the leader replicated to each.
Windows that remain unmatched in those shards are compared in a second pass, which uses the hash of
the full window as the anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabinvoice.llm.fm_index import FmIndex
from cabinvoice.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets
from cabinvoice.llm.tasks import (
    BatchData,
    map_blocks,
    map_groups,
    map_texts,
    store,
    checkpoint_with_total,
)
from cabinvoice.llm.words import TokenizedTexts, find_word_bounds
from cabinvoice.operators.joins import LookupTable, salted_join

# Windows per passage. Short passages let the backward search vectorize over many texts at once.
_PASSAGE_WINDOWS = 256

# A long leader document is split into sections of this many words, each with its own block key.
_SECTION_WORDS = 16 * _PASSAGE_WINDOWS

# A run covers the windows starting at word positions `first` through `last`. `version`
# distinguishes different texts with the same doc_id.
_RUNS_SCHEMA = "doc_id long, version int, first int, last int, anchor long"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 50,
    anchor_words: int = 20,
    shard_words: int = 400_000,
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs under a smaller doc_id.

    Returns every row with its `text` deduplicated, plus `n_words` (before removal), `n_removed`
    and `removed`, the spans as (start, length) in words. These replace existing columns of the
    same names; other columns pass through. Words are split on ASCII whitespace and compared
    without normalization, always against the original input.

    Text with no duplicate window is unchanged, including null, empty and very long text. Duplicates
    within a document, or among rows with the same doc_id, are kept because neither is earlier. Rows
    with a null doc_id are unchanged and do not affect other rows. Empty input gives empty output.
    `anchor_words` and `shard_words` only tune performance and do not affect the result.
    """
    if min(window, anchor_words, shard_words) < 1:
        raise ValueError("Window, anchor and shard must each have at least one word")
    keys = col("doc_id").cast("long"), F.hash("text").alias("version")
    texts = documents.filter("doc_id IS NOT NULL").select(*keys, "text")
    runs = store(
        map_blocks(
            texts,
            partial(_compute_anchor_runs, window, min(anchor_words, window)),
            _RUNS_SCHEMA,
        )
    )
    results, num_unresolved = _find_duplicate_windows(texts, runs, window, shard_words)
    if num_unresolved:
        second_pass, _ = _find_duplicate_windows(
            texts, results.filter("anchor IS NOT NULL"), window, shard_words
        )
        results = results.union(second_pass)

    duplicate_runs = _collect_runs_by_document(
        results.filter("anchor IS NULL").drop("anchor")
    )
    rows = duplicate_runs.attach(documents.select(*keys, struct("*").alias("row")))
    version_runs = F.filter("runs", lambda run: run["version"] == col("version"))
    rows = rows.withColumn(
        "cut",
        map_texts(
            [col("row.text").cast("binary"), version_runs],
            partial(_remove_runs_from_texts, window),
            "text binary, n_words long, removed array<struct<start: long, length: long>>",
            pinned=True,
        ),
    )
    n_removed = aggregate(
        "cut.removed.length", lit(0).cast("long"), lambda acc, x: acc + x
    )
    output_row = (
        col("row")
        .withField("text", coalesce(col("cut.text").cast("string"), "row.text"))
        .withField("n_words", col("cut.n_words"))
        .withField("n_removed", n_removed)
        .withField("removed", col("cut.removed"))
    )
    return rows.select(output_row.alias("row")).select("row.*")


def _compute_anchor_runs(
    window: int, anchor_words: int, block: pa.RecordBatch
) -> BatchData:
    words = TokenizedTexts(block["text"])
    rows, positions = _windows(words.lengths, window)
    min_hashes = _sliding_minimum(
        words.gram_hashes(anchor_words), window - anchor_words + 1
    )
    anchors = min_hashes[words.offsets[rows] + positions]
    runs = run_offsets(rows, anchors, positions // _PASSAGE_WINDOWS)
    return _build_run_columns(block, rows, positions, runs[:-1], runs[1:] - 1) | {
        "anchor": anchors[runs[:-1]]
    }


def _windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word position of every window."""
    counts = np.maximum(lengths - window + 1, 0)
    return np.repeat(np.arange(len(lengths)), counts), concat_ranges(0, counts)


def _build_run_columns(
    block: pa.RecordBatch,
    rows: np.ndarray,
    positions: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> dict:
    keys = {name: block[name].take(rows[first]) for name in ("doc_id", "version")}
    return keys | {"first": positions[first], "last": positions[last]}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_duplicate_windows(
    texts: DataFrame, runs: DataFrame, window: int, shard_words: int
) -> tuple[DataFrame, int]:
    """Return runs of duplicate windows (null anchor) and unresolved windows (next-pass anchor).

    Also returns the number of unresolved windows.
    """
    word_count = col("last") - col("first") + window
    passages, total_words = checkpoint_with_total(
        _merge_candidate_runs(runs), word_count
    )
    num_parts = ceil(F.sum(word_count) / shard_words).alias("parts")
    block_sizes = passages.groupBy("block").agg(num_parts, count("*").alias("passages"))
    passages = LookupTable(block_sizes.filter("parts > 1"), "block", "passages").attach(
        passages
    )

    all_parts = sequence(lit(0), col("parts") - 1)
    hashed_part = array(pmod(xxhash64("doc_id", "first"), col("parts")))
    part = explode(when(col("leads"), all_parts).otherwise(hashed_part))
    num_shards = total_words // shard_words + 1
    shard = pmod(pmod("block", lit(num_shards)) + col("part"), lit(num_shards))
    assignments = passages.fillna({"parts": 1}).withColumn("part", part)
    assignments = assignments.withColumns({"shard": shard, "split": col("parts") > 1})
    assignments = assignments.select(
        "doc_id", "version", "first", "last", "shard", "leads", "split"
    )

    passage_texts = map_blocks(
        _collect_runs_by_document(assignments).attach(
            texts.withColumn("text", texts.text.cast("binary")), "inner"
        ),
        partial(_extract_passages, window),
        "shard long, doc_id long, version int, first int, leads boolean, split boolean, "
        "text binary",
    )
    results = map_groups(
        passage_texts,
        ["shard"],
        partial(_find_duplicates_in_shard, window),
        _RUNS_SCHEMA,
    )
    return checkpoint_with_total(results, col("anchor").isNotNull().cast("long"))


def _merge_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose anchor occurs in multiple documents, and merge them into passages by block."""
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("latest"),
        min_by(floor(col("first") / _SECTION_WORDS), "doc_id").alias("section"),
        count("*").alias("runs"),
    )
    shared_anchors = anchor_stats.filter("leader < latest").select(
        "anchor", "leader", "runs", xxhash64("leader", "section").alias("block")
    )
    candidates = salted_join(runs, store(shared_anchors), "anchor", "inner", "runs")
    is_leader = (col("doc_id") == col("leader")).alias("leads")
    passage_index = floor(col("first") / _PASSAGE_WINDOWS).alias("stretch")
    return candidates.groupBy(
        "doc_id", "version", "block", is_leader, passage_index
    ).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _collect_runs_by_document(runs: DataFrame) -> LookupTable:
    """Collect each document's runs into an array, whose size is bounded by the document length."""
    run = struct(*runs.drop("doc_id").columns)
    return LookupTable(
        runs.groupBy("doc_id").agg(collect_set(run).alias("runs")), "doc_id"
    )


def _extract_passages(window: int, block: pa.RecordBatch) -> list[dict]:
    passages = []
    distinct_rows = {
        (row["doc_id"], row["version"]): row for row in block.to_pylist() if row["text"]
    }
    for (doc_id, version), row in distinct_rows.items():
        starts, ends = find_word_bounds(row["text"])
        for run in row["runs"]:
            if run["version"] == version:
                text = row["text"][
                    starts[run["first"]] : ends[run["last"] + window - 1]
                ]
                passages.append(run | {"doc_id": doc_id, "text": text})
    return passages


def _find_duplicates_in_shard(window: int, shard: pa.RecordBatch) -> BatchData:
    shard = shard.sort_by("doc_id")
    words = TokenizedTexts(shard["text"].view(pa.string()))
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]

    def take_texts(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = words.lengths[indices]
        return (
            words.codes[concat_ranges(words.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
            doc_ranks[indices],
        )

    first_occurrences = np.unique(
        shard["text"].dictionary_encode().indices, return_index=True
    )[1]
    index = FmIndex(*take_texts(first_occurrences), len(words.vocabulary))
    # Skip leaders as queries: no earlier document has their anchors, so they cannot match here.
    query_rows = np.flatnonzero(~shard["leads"].to_numpy(zero_copy_only=False))
    symbols, offsets, query_doc_ranks = take_texts(query_rows)
    match_lengths = index.matching_statistics(symbols, offsets, query_doc_ranks)

    query_indices, positions = _windows(words.lengths[query_rows], window)
    rows = query_rows[query_indices]
    is_duplicate = match_lengths[offsets[query_indices] + positions] >= window
    boundaries = run_offsets(rows, is_duplicate)
    is_duplicate_run = is_duplicate[boundaries[:-1]]
    unresolved = np.flatnonzero(
        ~is_duplicate & shard["split"].to_numpy(zero_copy_only=False)[rows]
    )
    first = np.concatenate([boundaries[:-1][is_duplicate_run], unresolved])
    last = np.concatenate([boundaries[1:][is_duplicate_run] - 1, unresolved])
    starts = words.offsets[rows[unresolved]] + positions[unresolved]
    hashes = pa.array(words.span_hashes(starts, starts + window))
    anchors = pa.concat_arrays([pa.nulls(is_duplicate_run.sum(), pa.int64()), hashes])
    doc_positions = positions + shard["first"].to_numpy()[rows]
    return _build_run_columns(shard, rows, doc_positions, first, last) | {
        "anchor": anchors
    }


def _remove_runs_from_texts(window: int, texts: pa.Array, runs: pa.Array) -> list[dict]:
    return [
        _remove_runs_from_text(window, *row)
        for row in zip(texts.to_pylist(), runs.to_pylist())
    ]


def _remove_runs_from_text(
    window: int, text: bytes | None, runs: list[dict] | None
) -> dict:
    """Remove duplicate windows from a text. The returned `text` is None if nothing was removed."""
    starts, ends = find_word_bounds(text or b"")
    spans: list[list[int]] = []
    for start, end in sorted(
        (run["first"], run["last"] + window) for run in runs or ()
    ):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])

    segments, cursor = [], 0
    for start, end in spans:
        if end < len(starts):
            segments.append(text[cursor : starts[start]])
            cursor = starts[end]
        else:
            segments.append(text[cursor : ends[start - 1]] if start else b"")
            cursor = len(text)
    return {
        "text": b"".join([*segments, text[cursor:]]) if spans else None,
        "n_words": len(starts),
        "removed": [{"start": start, "length": end - start} for start, end in spans],
    }

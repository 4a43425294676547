"""Build word shingle sets and count the shingles that are unique to each document."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabinvoice.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
)
from cabinvoice.llm.tasks import BatchData, map_blocks, map_groups
from cabinvoice.llm.words import TokenizedTexts

_BUCKET_SHINGLES = 1_000_000


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (hashes, offsets) of each text's distinct shingles, sorted, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.clip(words.lengths, 1, width)
    counts = words.lengths - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = words.span_hashes(starts, starts + np.repeat(widths, counts))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_unique_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return (doc_id, n_unshared) for documents with shingles found in no other row of `texts`.

    Shingles are shuffled as arrays of 32-bit hashes per bucket, so collisions can cause a slight
    undercount, but never an overcount. They are deduplicated within each block to avoid hot keys.
    """
    num_buckets = total_shingles // _BUCKET_SHINGLES + 1
    bucketed = map_blocks(
        texts,
        partial(_partition_shingles, width, num_buckets),
        "bucket long, repeated boolean, keys array<int>, owners array<long>",
    )
    partial_counts = map_groups(
        bucketed,
        ["bucket"],
        partial(_count_unique_in_bucket, num_buckets),
        "part long, owners array<long>, counts array<int>",
    )
    return map_groups(
        partial_counts,
        ["part"],
        _sum_counts_by_document,
        "doc_id long, n_unshared long",
    )


def _partition_shingles(width: int, buckets: int, block: pa.RecordBatch) -> BatchData:
    hashes, offsets = build_shingle_sets(block["text"], width)
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    counts = np.zeros(len(hashes), np.int64)
    counts[order[runs[:-1]]] = np.diff(runs)

    # Emit two lists per bucket: shingles seen once in this block, and repeated ones. Both stay in
    # document order so that the doc ids compress well.
    distinct_indices = np.flatnonzero(counts)
    group_keys = 2 * ((hashes[distinct_indices] >> 32) % buckets) + (
        counts[distinct_indices] > 1
    )
    order, list_offsets = _argsort_with_offsets(group_keys, 2 * buckets)
    distinct_indices = distinct_indices[order]
    group_keys = group_keys[order[list_offsets[:-1]]]
    doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
    return {
        "bucket": group_keys // 2,
        "repeated": group_keys % 2 == 1,
        "keys": to_lists(hashes[distinct_indices].astype(np.int32), list_offsets),
        "owners": to_lists(doc_ids[distinct_indices], list_offsets),
    }


def _count_unique_in_bucket(parts: int, bucket: pa.RecordBatch) -> BatchData:
    keys = bucket["keys"].flatten().to_numpy()
    lengths = bucket["keys"].value_lengths().to_numpy()
    is_repeated = np.repeat(bucket["repeated"].to_numpy(zero_copy_only=False), lengths)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    singletons = order[runs[:-1][np.diff(runs) == 1]]
    singleton_doc_ids = (
        bucket["owners"].flatten().to_numpy()[singletons[~is_repeated[singletons]]]
    )
    doc_ids, counts = np.unique(singleton_doc_ids, return_counts=True)
    # Doc ids often share their trailing digits, so hash them before partitioning to avoid skew.
    partition_ids = (doc_ids * 0x2545F4914F6CDD1D >> 32) % parts
    order, list_offsets = _argsort_with_offsets(partition_ids, parts)
    return {
        "part": partition_ids[order[list_offsets[:-1]]],
        "owners": to_lists(doc_ids[order], list_offsets),
        "counts": to_lists(counts[order].astype(np.int32), list_offsets),
    }


def _sum_counts_by_document(part: pa.RecordBatch) -> BatchData:
    doc_ids, doc_indices = np.unique(
        part["owners"].flatten().to_numpy(), return_inverse=True
    )
    counts = np.bincount(doc_indices, part["counts"].flatten().to_numpy())
    return {"doc_id": doc_ids, "n_unshared": counts.astype(np.int64)}


def _argsort_with_offsets(
    keys: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of `keys` (all below `limit`) and the offsets of equal-key runs."""
    order = np.argsort(keys.astype(np.min_scalar_type(limit)), kind="stable")
    return order, run_offsets(keys[order])

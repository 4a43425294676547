"""Pack documents into training sequences with shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing
plan is built from the length histogram alone, so its size depends on the sequence length and not
on the corpus. Each chunk is assigned to a slot in the plan by its rank among equal-length chunks.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from cabinvoice.llm.ragged import lengths_to_offsets, concat_ranges, to_binaries
from cabinvoice.llm.subwords import SubwordEncoder
from cabinvoice.llm.tasks import BatchData, map_blocks, store, sanitize_text
from cabinvoice.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 1024

PackPattern = tuple[int, ...]

_BLOCK_BYTES = 4 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize (doc_id, text), append `end_id`, and split into chunks of up to `capacity` tokens.

    Returns (doc_id, start, length, doc_tokens, ids), with `ids` as little-endian unsigned 32-bit
    integers. Null or empty text yields one chunk containing only `end_id`. Each row is treated as
    a separate document, even if its doc_id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")
    return map_blocks(
        documents.select("doc_id", sanitize_text("text")),
        partial(_chunk_block, SubwordEncoder(tokenizer_path), capacity, end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
        _BLOCK_BYTES,
    )


def _chunk_block(
    encoder: SubwordEncoder, capacity: int, end_id: int, block: pa.RecordBatch
) -> BatchData:
    ids, offsets = encoder.encode(block["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
    token_counts = np.diff(offsets) + 1
    chunk_counts = (token_counts + capacity - 1) // capacity
    row_indices = np.repeat(np.arange(len(block)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * capacity
    lengths = np.minimum(token_counts[row_indices] - starts, capacity)
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_counts[row_indices],
        "ids": to_binaries(ids, lengths_to_offsets(lengths)),
    }


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk (doc_id, start, length) a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing `sequence_id` and
    `offset` columns are replaced; other columns pass through. Duplicate chunks are each assigned a
    position, and empty input gives empty output. Raises ValueError if a length is null or outside
    1 to `capacity`.
    """
    chunk_struct = struct("*").alias("piece")
    by_length = chunks.drop("sequence_id", "offset").select("length", chunk_struct)
    by_length = by_length.sortWithinPartitions("length", "piece.doc_id", "piece.start")
    position_columns = {
        "shard": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    chunks = store(by_length.withColumns(position_columns))
    runs = chunks.groupBy("length", "shard")
    runs = store(
        runs.agg(F.count("*").alias("count"), F.min("place").alias("first_place"))
    )
    histogram = dict(runs.groupBy("length").sum("count").limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")

    slots = _build_slots(chunks.sparkSession, shortest_pack_first(histogram, capacity))
    with_slots = _rank_within_length(chunks, runs).join(broadcast(slots), "length")
    return with_slots.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackPattern, int]]:
    """Return the packing plan as (pattern, pack count) pairs, at most two per distinct length.

    Lengths are processed in descending order and added to the shortest packs. If those have no
    room, new packs are opened with as many chunks of that length as fit.
    """
    packs: list[tuple[int, PackPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                pack_length, pattern, count = heapq.heappop(packs)
                if count > remaining:
                    heapq.heappush(packs, (pack_length, pattern, count - remaining))
                heapq.heappush(
                    packs,
                    (pack_length + length, (*pattern, length), min(count, remaining)),
                )
                remaining -= min(count, remaining)
            else:
                per_pack = min(capacity // length, remaining)
                heapq.heappush(
                    packs,
                    (per_pack * length, (length,) * per_pack, remaining // per_pack),
                )
                remaining %= per_pack
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _build_slots(spark: SparkSession, plan: list[tuple[PackPattern, int]]) -> DataFrame:
    """Build one row per pattern and distinct length, mapping a rank range to sequence positions."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            slots.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += repeats * length
        sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _rank_within_length(chunks: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among chunks of the same length, in partition order.

    Within a partition, equal-length chunks have consecutive `place` values, so ranking does not
    require shuffling the chunks, and common lengths cause no skew.
    """
    first_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shifts = runs.select(
        "length", "shard", (first_rank - col("first_place")).alias("shift")
    )
    with_shifts = chunks.join(broadcast_if_small(shifts), ["length", "shard"])
    return with_shifts.withColumn("rank", col("place") + col("shift"))


def sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble packed chunks into training rows: (sequence_id, ids padded to `capacity`, lengths).

    `lengths` lists the chunk lengths in order, for masking attention between documents.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    padded = rpad(concatenated, capacity * _TOKEN_ID_DTYPE.itemsize, padding)
    grouped = packed.groupBy("sequence_id").agg(chunks)
    return grouped.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )

"""Document scoring with language models trained on the corpus itself.

The main model is a causal self-attention network over subword ids (`attention`), trained on all
training documents. In each round, tasks start from the shared weights, train on a new shard of the
corpus, and have their weights averaged. A word unigram model with exact counts is the baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from cabinvoice.llm.attention import ModelConfig, AttentionModel
from cabinvoice.llm.ragged import (
    from_binaries,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binaries,
    to_lists,
)
from cabinvoice.llm.subwords import TiktokenEncoder
from cabinvoice.llm.tasks import (
    BatchData,
    iter_blocks,
    map_blocks,
    map_texts,
    store,
    sanitize_text,
)
from cabinvoice.llm.token_classes import (
    update_context_counts,
    cluster_tokens_by_context,
    init_context_counts,
)
from cabinvoice.llm.words import TokenizedTexts
from cabinvoice.operators.joins import salted_join

# Maximum length of a common word. With `common_words`, this bounds the data shipped to each task.
_COMMON_WORD_BYTES = 48

# Averaging many short runs trains worse than one long run, so each task gets roughly this many
# tokens or more.
_TOKENS_PER_TASK = 4_000_000

# Larger text blocks have a lower fraction of distinct words, which reduces the cost per word.
_TEXT_BLOCK_BYTES = 12 << 20
_ID_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: `epochs` passes over the training set, each split into `rounds` shards."""

    architecture: ModelConfig = ModelConfig()
    epochs: int = 1
    rounds: int = 3
    rate: float = 0.1


def score_documents(
    documents: DataFrame,
    held_out: Column,
    training: TrainingConfig = TrainingConfig(),
    tokenizer_path: str | None = None,
    common_words: int = 250_000,
) -> DataFrame:
    """Score every (doc_id, text) row, training on the rows where `held_out` is false or null.

    Tokens are a text's words, with A-Z lowercased, plus an end-of-sequence (EOS) token. Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (unigram
    log10 probability with add-0.5 smoothing), score (log10 probability under the attention model)
    and n_subwords.

    Null or empty texts contain only EOS, and long texts are not truncated. Each row is scored and
    trained on independently, even with a null or duplicate doc_id. With no training rows, all tokens
    are unknown and both models are uniform. Other columns are ignored, and empty input gives empty
    output. The weights, and therefore `score`, vary slightly with the input partitioning.

    At most `common_words` word counts are shipped to the tasks and the rest are joined; this does
    not affect the result. `tokenizer_path` is the path to the `tiktoken` subword vocabulary file.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = documents.select("doc_id", held_out, sanitize_text("text"))
    vocabulary = _count_words(texts.filter("NOT held_out"))
    common, distinct_words, train_words = _collect_common_words(
        vocabulary, common_words
    )

    encoder = TiktokenEncoder(tokenizer_path)
    encoded = map_blocks(
        texts,
        partial(_encode, encoder, common),
        "doc_id long, held_out boolean, n_words long, n_known long, evidence double, "
        "rare array<string>, ids binary",
        _TEXT_BLOCK_BYTES,
    )
    encoded = store(encoded.withColumn("row", monotonically_increasing_id()))
    examples = encoded.filter("NOT held_out").select("ids")
    counts = _count_token_ids(examples, encoder)
    model = _train(examples, counts, encoder, training)

    score = map_texts(
        [col("ids")],
        partial(_score_block, model, _token_id_dtype(encoder)),
        "score double, n_subwords long",
        _ID_BLOCK_BYTES,
    )
    scored = store(encoded.withColumn("model", score).drop("ids", "rare"))
    scored = scored.join(
        _compute_rare_word_evidence(encoded, vocabulary), "row", "left"
    )
    scored = scored.fillna(0, ["rare_known", "rare_evidence"])

    eos_count = int(counts[-1].sum())
    train_tokens = train_words + eos_count
    distinct_tokens = distinct_words + (eos_count > 0)
    unseen_log_prob = float(
        np.log10(0.5 / (train_tokens + 0.5 * (distinct_tokens + 1)))
    )
    n_tokens = col("n_words") + 1
    evidence = (
        col("evidence") + col("rare_evidence") + float(np.log10(2 * eos_count + 1))
    )
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + col("rare_known") + int(eos_count > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (n_tokens * unseen_log_prob + evidence).alias("base_score"),
        "model.*",
    )


def _tokenize_lowercase(block: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(block["text"]))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_block_words(block: pa.RecordBatch) -> BatchData:
        words = _tokenize_lowercase(block)
        return {"word": words.vocabulary, "count": np.bincount(words.codes)}

    counts = map_blocks(
        texts, count_block_words, "word string, count long", _TEXT_BLOCK_BYTES
    )
    return store(counts.groupBy("word").agg(F.sum("count").alias("count")))


def _collect_common_words(
    vocabulary: DataFrame, limit: int
) -> tuple[pa.Table, int, int]:
    """Return up to `limit` of the most frequent words, plus the distinct and total word counts."""
    bit_length = length(F.bin("count"))
    histogram = sorted(
        vocabulary.groupBy(bit_length).agg(count("*"), F.sum("count")).collect()
    )
    distinct_words = remaining = sum(n_words for _, n_words, _ in histogram)
    cutoff_bits = 0
    for n_bits, n_words, _ in histogram:
        if remaining > limit:
            cutoff_bits = n_bits
            remaining = remaining - n_words
    common = vocabulary.filter(
        (bit_length > cutoff_bits) & (octet_length("word") <= _COMMON_WORD_BYTES)
    )
    return (
        common.toArrow(),
        distinct_words,
        sum(occurrences for _, _, occurrences in histogram),
    )


def _token_id_dtype(encoder: TiktokenEncoder) -> np.dtype:
    """Return the smallest dtype that holds the tokenizer's ids plus the EOS id."""
    return np.min_scalar_type(encoder.size)


def _encode(
    encoder: TiktokenEncoder, common: pa.Table, block: pa.RecordBatch
) -> BatchData:
    """Encode texts as subword ids and compute the common words' contribution to the baseline.

    The evidence of a word with count c is log10(2c + 1), its log probability ratio to an unseen word.
    """
    words = _tokenize_lowercase(block)
    common_indices = pc.index_in(words.vocabulary, common["word"].combine_chunks())
    counts = common["count"].take(common_indices).fill_null(0).to_numpy()
    evidence = np.log10(2 * counts + 1).take(words.codes)
    evidence = np.bincount(offsets_to_row_indices(words.offsets), evidence, len(block))
    rare_positions = np.flatnonzero((counts == 0).take(words.codes))
    rare_offsets = np.searchsorted(rare_positions, words.offsets)

    space_prefixed = pc.binary_join_element_wise("", words.vocabulary, " ")
    ids, offsets = encoder.encode_words(space_prefixed, words.codes, words.offsets)
    ids = np.insert(ids.astype(_token_id_dtype(encoder)), offsets[1:], encoder.size)
    return {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_words": words.lengths,
        "n_known": words.lengths - np.diff(rare_offsets),
        "evidence": evidence,
        "rare": to_lists(
            words.vocabulary.take(words.codes[rare_positions]), rare_offsets
        ),
        "ids": to_binaries(ids, lengths_to_offsets(np.diff(offsets) + 1)),
    }


def _compute_rare_word_evidence(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    occurrences = encoded.select("row", explode("rare").alias("word"))
    in_vocabulary = salted_join(occurrences, vocabulary, "word", "inner")
    return in_vocabulary.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(2 * col("count") + 1)).alias("rare_evidence"),
    )


def _count_token_ids(examples: DataFrame, encoder: TiktokenEncoder) -> np.ndarray:
    """Count each token id per context. The table size is bounded by the tokenizer's vocabulary."""
    count_partition = partial(
        _count_partition_token_ids, encoder.size + 1, _token_id_dtype(encoder)
    )
    partial_counts = examples.mapInArrow(count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = init_context_counts(encoder.size + 1)
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())
    return counts


def _count_partition_token_ids(
    ids: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = init_context_counts(ids)
    for block in iter_blocks(batches, "ids", _ID_BLOCK_BYTES):
        update_context_counts(counts, from_binaries(block["ids"], id_type)[0])
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.take(cells)})


def _train(
    examples: DataFrame,
    counts: np.ndarray,
    encoder: TiktokenEncoder,
    config: TrainingConfig,
) -> AttentionModel:
    is_word_start = np.append(encoder.opens_word, True)
    token_classes = cluster_tokens_by_context(
        counts, is_word_start, config.architecture.classes
    )
    model = AttentionModel.untrained(
        counts.sum(axis=1), token_classes, config.architecture
    )
    examples = examples.coalesce(int(counts.sum()) // _TOKENS_PER_TASK + 1)
    shard = pmod(xxhash64("ids"), lit(config.rounds))
    for round_index in range(config.epochs * config.rounds):
        train_fn = partial(
            _train_partition, model, _token_id_dtype(encoder), config.rate
        )
        updates = examples.filter(shard == round_index % config.rounds).mapInArrow(
            train_fn, "sums binary"
        )
        # Use tree aggregation so that no single node receives the weights from every task.
        vectors = updates.rdd.map(lambda row: np.frombuffer(row.sums))
        sums = vectors.treeAggregate(np.zeros(1), np.add, np.add, depth=3)
        if sums[0]:
            model = model.with_state(sums[1:] / sums[0])
    return model


def _train_partition(
    model: AttentionModel,
    id_type: np.dtype,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on a partition and yield one vector, [n_tokens, *(n_tokens * state)], for averaging."""
    model = model.with_state(model.state())
    n_tokens = 0
    for block in iter_blocks(batches, "ids", _ID_BLOCK_BYTES):
        ids, offsets = from_binaries(block["ids"], id_type)
        model.learn(ids, offsets, rate)
        n_tokens += len(ids)
    if n_tokens:
        yield pa.record_batch(
            {"sums": [(n_tokens * np.append(1.0, model.state())).tobytes()]}
        )


def _score_block(
    model: AttentionModel, id_type: np.dtype, texts: pa.Array
) -> BatchData:
    ids, offsets = from_binaries(texts, id_type)
    return {
        "score": model.log10_probabilities(ids, offsets),
        "n_subwords": np.diff(offsets),
    }

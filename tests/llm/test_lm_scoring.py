import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cabinvoice.llm.attention import ModelConfig, AttentionModel
from cabinvoice.llm.lm_scoring import TrainingConfig, score_documents
from cabinvoice.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, rows

END_TOKEN_ID = 6


def compute_unigram_scores(records):
    """Return the expected unigram baseline columns for (doc_id, text, held_out) records."""
    tokenized_docs = [
        (*record[::2], [*split_words(ascii_lower(record[1])), None])
        for record in records
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            *(doc_id, held_out, len(tokens), sum(token in counts for token in tokens)),
            int(smoothed_total - 0.5 * (len(counts) + 1)),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]


def test_unigram_baseline_matches_reference(spark, tight_limits):
    records = [(seed, " ".join(generate_words(seed, 50))) for seed in range(60)]
    records += [(60, None), (61, ""), (62, "KA\tÉ é x"), (63, "unseen " * 50_000)]
    records += [
        (None, "x" * 500 + " ka"),
        (64, ("x" * 500 + " ") * 99),
        records[1],
        (1, "other"),
    ]
    held_out = col("doc_id") % 3 == 0
    actual = rows(
        score_documents(create_documents_df(spark, records), held_out, common_words=20)
    )
    expected = compute_unigram_scores(
        [(i, text, i is not None and i % 3 == 0) for i, text in records]
    )
    assert_rows_equal([row[:6] for row in actual], expected)
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_model_scores_training_word_order_higher(spark):
    words = "one two three four five six seven eight".split()
    records = [(doc_id, " ".join((words * 30)[doc_id % 8 :])) for doc_id in range(200)]
    records += [(200, " ".join(words * 5)), (201, " ".join(words[::-1] * 5))]
    docs_df = create_documents_df(spark, records)
    scored_df = score_documents(
        docs_df, col("doc_id") >= 200, TrainingConfig(epochs=2, rounds=1)
    )
    held_out_df = (
        scored_df.filter("held_out").orderBy("doc_id").select("base_score", "score")
    )
    (baseline, forward_score), (reversed_baseline, reversed_score) = rows(held_out_df)
    assert (
        baseline == pytest.approx(reversed_baseline)
        and reversed_score < baseline < baseline / 3 < forward_score
    )


def test_scores_are_uniform_without_training_data(spark):
    actual = rows(score_documents(create_documents_df(spark, [(1, "a b")]), lit(True)))
    assert actual == [
        (1, True, 3, 0, 0, 0.0, pytest.approx(-3 * math.log10(50_257)), 3)
    ]
    assert rows(score_documents(create_documents_df(spark, []), lit(False))) == []


def make_small_model(context, width=4):
    config = ModelConfig(context, width, hidden=2 * width, classes=16)
    return AttentionModel.untrained(
        np.full(END_TOKEN_ID + 1, 9), np.arange(END_TOKEN_ID + 1), config
    )


@pytest.fixture
def random_model():
    model = make_small_model(context=6)
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(0, 0.7, weight.shape) for name, weight in model.weights.items()
    }
    return model


def log_chances(model, context_ids):
    """Return the log probability of each token class given the context, without batching."""
    weights = model.weights
    embeddings = weights["embedding"][model.row_of[context_ids]]
    position_bias = weights["distance"][: len(embeddings)][::-1]
    attention = np.exp(embeddings @ (embeddings[-1] @ weights["query"]) + position_bias)
    hidden = (
        embeddings[-1] @ weights["own"]
        + attention / attention.sum() @ embeddings @ weights["value"]
    )
    logits = np.maximum(hidden, 0) @ weights["output"] + weights["bias"]
    return logits - np.log(np.exp(logits).sum())


def test_sliding_windows_score_each_token_once_from_left_context(random_model):
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(END_TOKEN_ID, size=length), END_TOKEN_ID]
        for length in (0, 1, 2, 3, 5, 6, 20)
    ]
    expected = [
        sum(
            log_chances(
                random_model, [END_TOKEN_ID, *text][max(i // 3 * 3 - 3, 0) : i + 1]
            )[class_id]
            for i, class_id in enumerate(random_model.class_of[text])
        )
        / math.log(10)
        + random_model.log10_in_class[text].sum()
        for text in texts
    ]
    offsets = lengths_to_offsets(list(map(len, texts)))
    actual = random_model.log10_probabilities(np.concatenate(texts), offsets)
    assert actual == pytest.approx(expected, rel=1e-5)


def test_gradients_match_finite_differences(random_model):
    ids = np.array([END_TOKEN_ID, 0, 3, 0, 5, 1])
    targets = np.array([0, 3, 2, 5, 1, -1])

    def compute_loss():
        return -sum(
            log_chances(random_model, ids[: i + 1])[targets[i]] for i in range(5)
        )

    embedding_rows, gradients = random_model.gradients(
        random_model.row_of[ids][None], targets[None]
    )
    rng = np.random.default_rng(2)
    for name, gradient in gradients.items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        random_model.weights[name][
            embedding_rows if name == "embedding" else ...
        ] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_attention_learns_dependencies_beyond_previous_token():
    model = make_small_model(context=8, width=16)
    rng = np.random.default_rng(0)
    # Each text alternates one token with 0, so that token is only predictable from two positions back.
    ids = np.concatenate(
        [
            [token_id, 0] * 15 + [END_TOKEN_ID]
            for token_id in rng.integers(1, END_TOKEN_ID, size=20_000)
        ]
    )
    offsets = np.arange(0, len(ids) + 1, 31)
    model.learn(ids, offsets, rate=0.1)
    assert model.log10_probabilities(ids, offsets).mean() > 15 * math.log10(1 / 5) / 2

from collections import Counter

import numpy as np

from cabinvoice.llm.token_classes import (
    NUM_CONTEXTS,
    update_context_counts,
    cluster_tokens_by_context,
    init_context_counts,
)


def test_context_counts_match_reference_regardless_of_batching():
    end_id = 60_000
    texts = [[5, 59_999, 5, end_id], [end_id], [NUM_CONTEXTS + 5, 59_999, end_id]]
    expected = Counter(
        (token_id, prev_id % NUM_CONTEXTS)
        for text in texts
        for prev_id, token_id in zip([end_id, *text], text)
    )
    for batches in (texts, [np.concatenate(texts)]):
        counts = init_context_counts(end_id + 1)
        for batch in batches:
            update_context_counts(counts, np.array(batch, np.uint16))
        assert {index: counts[index] for index in zip(*np.nonzero(counts))} == expected


def test_tokens_with_same_contexts_share_a_class():
    counts = init_context_counts(8)
    counts[[0, 2, 4, 6], :3] = np.array([[900], [50], [4], [1]])
    counts[[1, 3, 5], 3:6] = np.array([[40], [800], [3]])
    token_classes = cluster_tokens_by_context(counts, np.arange(8) < 3, classes=2)
    # Token 7 never occurs in the counts.
    assert (
        len(set(token_classes[[0, 2, 4, 6, 7]]))
        == len(set(token_classes[[1, 3, 5]]))
        == 1
    )
    assert set(token_classes) == {0, 1}


def test_assigns_every_token_a_class_when_counts_are_zero():
    token_classes = cluster_tokens_by_context(
        init_context_counts(100), np.arange(100) < 50, classes=4
    )
    assert set(token_classes) == {0, 1, 2, 3}

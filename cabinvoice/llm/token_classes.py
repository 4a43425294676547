"""Clustering of subword tokens by context distribution, for a class-factored softmax.

The gain of a model that predicts only a token's class is bounded by the mutual information between
context and class. Classes are chosen to preserve as much of it as possible, using k-means under the
Kullback-Leibler divergence (Dhillon, Mallela and Kumar, "A Divisive Information-Theoretic Feature
Clustering Algorithm for Text Classification", JMLR 2003).
"""

import numpy as np

# A token's context is the previous token ID modulo this prime, which bounds the count matrix size.
NUM_CONTEXTS = 61

_MAX_ITERATIONS = 30


def init_context_counts(vocab_size: int) -> np.ndarray:
    """Return a zeroed count matrix with one row per token ID and one column per context."""
    return np.zeros((vocab_size, NUM_CONTEXTS), np.int64)


def update_context_counts(counts: np.ndarray, token_ids: np.ndarray) -> None:
    """Add the (token, context) counts of complete texts to `counts` in place.

    Every text must end with the same token ID, which also serves as its first token's context.
    """
    np.add.at(
        counts.ravel(),
        token_ids.astype(np.intp) * NUM_CONTEXTS + np.roll(token_ids, 1) % NUM_CONTEXTS,
        1,
    )


def cluster_tokens_by_context(
    counts: np.ndarray, is_word_start: np.ndarray, classes: int
) -> np.ndarray:
    """Assign each token ID to one of at most `classes` classes, numbered consecutively from 0."""
    labels = _assign_frequency_classes(counts.sum(axis=1) + 0.1, is_word_start, classes)
    seen = counts.any(axis=1)
    if seen.any():
        clusters = _refine_classes(counts[seen].astype(float), labels[seen])
        # Assign unseen tokens to the class with the most members, which holds the rare tokens.
        labels[~seen], labels[seen] = np.bincount(clusters).argmax(), clusters
    return _renumber_classes(labels)


def _assign_frequency_classes(
    frequencies: np.ndarray, is_word_start: np.ndarray, classes: int
) -> np.ndarray:
    """Bin tokens into equal-frequency classes: half for word starts, half for continuations."""
    labels = np.zeros(len(frequencies), np.int64)
    for starts_word in (False, True):
        members = np.flatnonzero(is_word_start == starts_word)
        members = members[np.argsort(-frequencies[members], kind="stable")]
        cumulative_share = (
            np.cumsum(frequencies[members]) - frequencies[members]
        ) / frequencies[members].sum()
        labels[members] = (cumulative_share + starts_word) * (classes // 2)
    return labels


def _refine_classes(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Reassign each token to its maximum-likelihood class until convergence or the iteration cap."""
    prior = (counts.sum(axis=0) + 1) / (counts.sum() + NUM_CONTEXTS)
    for _ in range(_MAX_ITERATIONS):
        previous_labels = _renumber_classes(labels)
        class_counts = np.tile(prior, (previous_labels.max() + 1, 1))
        np.add.at(class_counts, previous_labels, counts)
        labels = (counts @ np.log(class_counts.T / class_counts.sum(axis=1))).argmax(
            axis=1
        )
        if np.array_equal(labels, previous_labels):
            break
    return labels


def _renumber_classes(labels: np.ndarray) -> np.ndarray:
    return np.unique(labels, return_inverse=True)[1].astype(np.int32)

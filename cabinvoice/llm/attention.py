"""A small causal self-attention language model over subword ids, in numpy.

One attention layer with a learned relative position bias feeds one hidden layer. The softmax is
class-factored (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the network predicts the
next token's class (`token_classes`), and the token's probability within that class comes from corpus
counts. The cost per token is therefore independent of the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabinvoice.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets

Arrays = dict[str, np.ndarray]

_BATCH_TOKENS = 2048

# Tokens per scoring batch, chosen to keep matrix products on the BLAS small-matrix fast path.
_SCORED_TOKENS = 1920

# Clipping logits keeps exp() within float32 range without having to subtract each row's maximum.
_MAX_LOGIT = np.float32(30)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    A token attends to at most `context` tokens, and during scoring to more than half that many.
    """

    context: int = 32
    width: int = 16
    hidden: int = 16
    classes: int = 32

    def __post_init__(self) -> None:
        if min(self.context, self.width, self.hidden, self.classes) < 2:
            raise ValueError(f"Every size must be 2 or more: {self}")


class _Activations(NamedTuple):
    """Forward pass outputs, laid out for numpy speed: `odds` (exp of logits) is (classes, tokens)."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass
class AttentionModel:
    """Model parameters and optimiser state.

    Texts are passed as (ids, offsets). Each ends with the end-of-text token (the last id), which
    also serves as its start token.

    `row_of` maps ids to embedding rows. Row 0 is padding, and row 1 is shared by all unseen ids.
    `squares` holds Adagrad's sums of squared gradients.
    """

    architecture: ModelConfig
    row_of: np.ndarray
    class_of: np.ndarray
    log10_in_class: np.ndarray
    weights: Arrays
    squares: Arrays

    @classmethod
    def untrained(
        cls, counts: np.ndarray, class_of: np.ndarray, architecture: ModelConfig
    ) -> "AttentionModel":
        """Initialise a model that predicts the smoothed unigram distribution in any context."""
        width = architecture.width
        hidden_size = architecture.hidden
        smoothed_counts = counts + 0.1
        class_counts = np.bincount(class_of, smoothed_counts)
        row_of = np.where(counts > 0, np.cumsum(counts > 0) + 1, 1).astype(np.int32)
        normal = np.random.default_rng(0).normal
        weights = {
            "embedding": normal(0, 0.3, (row_of.max() + 1, width)),
            "query": normal(0, 1 / width, (width, width)),
            "distance": -np.log1p(np.arange(architecture.context)),
            "own": normal(0, width**-0.5, (width, hidden_size)),
            "value": normal(0, width**-0.5, (width, hidden_size)),
            "output": np.zeros((hidden_size, len(class_counts))),
            "bias": np.log(class_counts / smoothed_counts.sum()),
        }
        weights = {name: array.astype(np.float32) for name, array in weights.items()}
        accumulators = {name: np.ones_like(array) for name, array in weights.items()}
        log10_in_class = np.log10(smoothed_counts / class_counts[class_of])
        return cls(
            architecture, row_of, class_of, log10_in_class, weights, accumulators
        )

    def state(self) -> np.ndarray:
        """Flatten the weights and Adagrad accumulators into one vector that can be averaged."""
        arrays = *self.weights.values(), *self.squares.values()
        return np.concatenate([array.ravel() for array in arrays], dtype=np.float64)

    def with_state(self, state: np.ndarray) -> "AttentionModel":
        split_indices = np.cumsum([array.size for array in self.weights.values()])[:-1]
        weights, accumulators = (
            {
                name: part.reshape(array.shape)
                for (name, array), part in zip(
                    self.weights.items(), np.split(half, split_indices)
                )
            }
            for half in np.split(state.astype(np.float32), 2)
        )
        return replace(self, weights=weights, squares=accumulators)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text.

        Windows overlap by half, and only the second half of each is scored.
        """
        stride = self.architecture.context // 2
        inputs, targets = self._windows(ids, offsets, stride)
        class_probs = np.empty(targets.shape, np.float32)
        for batch in _iter_batch_slices(len(inputs), _SCORED_TOKENS // stride):
            exp_logits = self._forward(inputs[batch], stride).odds
            target_exp_logits = exp_logits.take(_flat_target_indices(targets[batch]))
            class_probs[batch] = (target_exp_logits / exp_logits.sum(axis=0)).reshape(
                -1, stride
            )
        token_log_probs = np.log10(
            class_probs[targets >= 0]
        ) + self.log10_in_class.take(ids)
        return np.add.reduceat(token_log_probs, offsets[:-1])

    def learn(self, ids: np.ndarray, offsets: np.ndarray, rate: float) -> None:
        """Run one epoch of Adagrad over the texts' windows in shuffled order."""
        context = self.architecture.context
        inputs, targets = self._windows(ids, offsets, context)
        order = np.random.default_rng(0).permutation(len(inputs))
        for batch in _iter_batch_slices(len(inputs), _BATCH_TOKENS // context):
            batch_indices = order[batch]
            rows, gradients = self.gradients(
                inputs.take(batch_indices, 0), targets.take(batch_indices, 0)
            )
            for name, gradient in gradients.items():
                weights = self.weights[name]
                accumulator = self.squares[name]
                if name == "embedding":
                    gathered = weights.take(rows, 0), accumulator.take(rows, 0)
                    _apply_adagrad_update(*gathered, gradient, rate)
                    for table, updated_rows in zip((weights, accumulator), gathered):
                        _view_as_records(table)[rows] = _view_as_records(updated_rows)
                else:
                    _apply_adagrad_update(weights, accumulator, gradient, rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, Arrays]:
        """Return the embedding rows used and the gradients of cross-entropy summed over full windows."""
        weights, (num_windows, context) = self.weights, inputs.shape
        embedded, keys, queries, attention, attended, hidden, exp_logits = (
            self._forward(inputs, context)
        )
        token_embeddings = embedded.reshape(num_windows * context, -1)
        target_mask = targets.ravel() >= 0

        d_logits = np.multiply(
            exp_logits, target_mask / exp_logits.sum(axis=0), out=exp_logits
        )
        d_logits.ravel()[_flat_target_indices(targets)] -= target_mask
        transposed = {
            name: weights[name].T.copy() for name in ("output", "value", "own", "query")
        }
        d_hidden = d_logits.T @ transposed["output"]
        d_hidden *= hidden > 0
        d_attended = d_hidden @ transposed["value"]
        softmax_correction = _row_sums(d_attended * attended).reshape(
            num_windows, context, 1
        )
        d_attended = d_attended.reshape(embedded.shape)
        d_scores = d_attended @ keys
        d_scores -= softmax_correction
        d_scores *= attention
        d_queries = (d_scores @ embedded).reshape(token_embeddings.shape)
        d_embedded = d_hidden @ transposed["own"]
        d_embedded += d_queries @ transposed["query"]
        d_embedded += (attention.mT @ d_attended).reshape(token_embeddings.shape)
        d_embedded += (d_scores.mT @ queries).reshape(token_embeddings.shape)

        rows, d_embedding = _sum_by_row_index(inputs.ravel(), d_embedded)
        distances = np.maximum(_relative_positions(context, context), 0)
        return rows, {
            "embedding": d_embedding,
            "query": token_embeddings.T @ d_queries,
            "distance": np.bincount(distances.ravel(), d_scores.sum(axis=0).ravel()),
            "own": token_embeddings.T @ d_hidden,
            "value": attended.T @ d_hidden,
            "output": (d_logits @ hidden).T,
            "bias": _row_sums(d_logits),
        }

    def _forward(self, inputs: np.ndarray, stride: int) -> _Activations:
        """Compute masked attention and class scores for the last `stride` positions of each window."""
        weights, (num_windows, context) = self.weights, inputs.shape
        embedded = weights["embedding"].take(inputs, axis=0)
        token_embeddings = embedded[:, -stride:].reshape(num_windows * stride, -1)
        queries = (token_embeddings @ weights["query"]).reshape(num_windows, stride, -1)

        distances = _relative_positions(context, stride)
        # A contiguous copy is only worthwhile in training, where the keys are used twice.
        keys = embedded.mT.copy() if stride == context else embedded.mT
        attention = _clipped_exp(queries @ keys)
        attention *= np.exp(weights["distance"][distances]) * (distances >= 0)
        if stride < context:
            padded_windows = np.flatnonzero(inputs[:, 0] == 0)
            attention[padded_windows] *= inputs[padded_windows, None, :] > 0
        attention *= 1 / _row_sums(attention.reshape(-1, context)).reshape(
            num_windows, stride, 1
        )
        attended = (attention @ embedded).reshape(token_embeddings.shape)

        hidden = token_embeddings @ weights["own"]
        hidden += attended @ weights["value"]
        logits = weights["output"].T @ hidden.clip(0, np.inf, out=hidden).T
        logits += weights["bias"][:, None]
        exp_logits = _clipped_exp(logits)
        return _Activations(
            embedded, keys, queries, attention, attended, hidden, exp_logits
        )

    def _windows(
        self, ids: np.ndarray, offsets: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return input windows and the target classes of their last `stride` positions (-1: padding).

        Every text is padded on both sides, so no window spans two texts.
        """
        context = self.architecture.context
        lengths = np.diff(offsets)
        left_padding = context - stride
        window_counts = (lengths + stride - 1) // stride
        padded_offsets = lengths_to_offsets(left_padding + window_counts * stride)
        positions = concat_ranges(padded_offsets[:-1] + left_padding, lengths)
        inputs = np.zeros(padded_offsets[-1], np.int32)
        targets = np.full(padded_offsets[-1], -1, np.int32)
        inputs[positions] = self.row_of.take(np.roll(ids, 1))
        targets[positions] = self.class_of.take(ids)
        starts = (
            np.repeat(padded_offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        return (
            sliding_window_view(inputs, context)[starts],
            sliding_window_view(targets, stride)[starts + left_padding],
        )


def _iter_batch_slices(num_windows: int, batch_size: int) -> Iterator[slice]:
    batch_size = max(batch_size, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_windows, batch_size)
    )


def _relative_positions(context: int, stride: int) -> np.ndarray:
    """Return query position minus key position for the last `stride` queries of a window."""
    return np.arange(context - stride, context)[:, None] - np.arange(context)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, several times faster than `sum` on short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _sum_by_row_index(
    rows: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the sum of the vectors for each."""
    sorted_rows = np.sort(rows)
    unique_rows = sorted_rows[run_offsets(sorted_rows)[:-1]]
    shape = len(unique_rows), vectors.shape[1]
    flat_indices = np.empty((unique_rows[-1] + 1, shape[1]), np.intp)
    flat_indices[unique_rows] = np.arange(shape[0] * shape[1]).reshape(shape)
    sums = np.bincount(flat_indices.take(rows, axis=0).ravel(), vectors.ravel())
    return unique_rows, sums.reshape(shape).astype(vectors.dtype)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each token's target class in a flattened (classes, tokens) array."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _apply_adagrad_update(
    weights: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    accumulator += gradient * gradient
    weights -= rate * gradient / np.sqrt(accumulator)


def _view_as_records(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single record, so that it is copied in one operation."""
    return matrix.view(f"V{matrix.strides[0]}").ravel()

"""A multinomial mixture model over hashed words, for use on executors.

This module is pickled by value with the tasks that use it, so it imports nothing else from the
package.
"""

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMOOTHING = 0.01


@dataclass(frozen=True)
class Mixture:
    """Log probabilities per hash bucket (row) and topic (column), with a uniform topic prior.

    Texts are passed as Arrow lists of bucket indices.
    """

    log_chances: np.ndarray

    @classmethod
    def random(cls, num_buckets: int, num_topics: int, seed: int) -> "Mixture":
        """Initialise near-identical topics, so the fit is driven by the data, not the seed."""
        return cls(
            np.random.default_rng(seed)
            .normal(0, 0.1, (num_buckets, num_topics))
            .astype(np.float32)
        )

    @property
    def topics(self) -> int:
        return self.log_chances.shape[1]

    def memberships(self, texts: pa.ListArray) -> np.ndarray:
        """Return the posterior probability of each topic for each text."""
        log_likelihoods = np.zeros((len(texts), self.topics))
        np.add.at(
            log_likelihoods,
            _text_index_per_word(texts),
            self.log_chances[texts.flatten().to_numpy()],
        )
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def expected_counts(self, batches: Iterable[pa.ListArray]) -> np.ndarray:
        counts = np.zeros(self.log_chances.shape)
        for texts in batches:
            responsibilities = self.memberships(texts)[_text_index_per_word(texts)]
            np.add.at(counts, texts.flatten().to_numpy(), responsibilities)
        return counts

    def refitted(self, buckets: np.ndarray, counts: np.ndarray) -> "Mixture":
        """Return the mixture re-estimated from the expected counts of `buckets` (the M-step)."""
        log_probs = np.zeros_like(self.log_chances)
        smoothed_counts = counts + _SMOOTHING
        log_probs[buckets] = np.log(smoothed_counts / smoothed_counts.sum(axis=0))
        return Mixture(log_probs)


def _text_index_per_word(texts: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())

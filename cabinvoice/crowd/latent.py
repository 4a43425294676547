"""Joint estimation of true labels and per-annotator confusion matrices.

Fits the Dawid-Skene model (Applied Statistics, 1979) by expectation-maximisation. Each tweet's
posterior is computed with a window over its votes and partially aggregated per annotator in the
same task, so posteriors are never shuffled. Skewed tweets, which have too many votes for one task,
use partial aggregation instead of the window, as the per-annotator sums do.
"""

import math
from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    log,
    when,
)

from cabinvoice.crowd.votes import is_answer, get_latest_votes
from cabinvoice.functions.labels import LABELS
from cabinvoice.functions.numbers import total
from cabinvoice.operators.joins import LookupTable, RepeatedJoin
from cabinvoice.session import checkpoint, checkpoint_with_metrics
from cabinvoice.settings import ROWS_PER_SHARD

# Labels whose probabilities differ by no more than this are tied; ties are broken alphabetically.
_TIE_TOLERANCE = 1e-9


def infer_latent_labels(feedback: DataFrame, iterations: int = 10) -> DataFrame:
    """Return (tweet_id, votes, label, confidence), initializing EM from vote shares and ignoring trust."""
    vote_splits = _split_skewed_votes(
        get_latest_votes(feedback).select("tweet_id", "worker_id", "answer")
    )
    one_hot_columns = {label: is_answer(label).cast("double") for label in LABELS}
    scored_splits = [votes.withColumns(one_hot_columns) for votes in vote_splits]
    posterior_columns = {label: col(label) / col("votes") for label in LABELS}
    rate_columns = _log_confusion_rates()
    likelihood_columns = _log_likelihood_ratios()
    mass_metrics = {label: total(label) for label in LABELS}
    with ExitStack() as stack:
        worker_joins = [
            stack.enter_context(
                RepeatedJoin(votes, "worker_id", next_key, numbers_per_key=9)
            )
            for votes, next_key in zip(vote_splits, ("tweet_id", "worker_id"))
        ]
        for _ in range(iterations):
            rates, label_mass = checkpoint_with_metrics(
                _attach_posteriors_to_votes(posterior_columns, *scored_splits)
                .groupBy("worker_id")
                .agg(*rate_columns),
                **mass_metrics,
            )
            scored_splits = [
                worker_join.join_grouped(
                    rates.drop(*LABELS), other_key, "answer", *likelihood_columns
                )
                for worker_join, other_key in zip(
                    worker_joins, ("worker_id", "tweet_id")
                )
            ]
            posterior_columns = _softmax(label_mass)
        posteriors = reduce(
            DataFrame.union,
            [
                _compute_tweet_posteriors(posterior_columns, votes)
                for votes in scored_splits
            ],
        )
        confidence = greatest(*LABELS)
        label = coalesce(
            *[when(col(name) >= confidence - _TIE_TOLERANCE, name) for name in LABELS]
        )
        return checkpoint(
            posteriors.withColumns({"label": label, "confidence": confidence}).drop(
                *LABELS
            )
        )


def _split_skewed_votes(votes: DataFrame) -> list[DataFrame]:
    """Return the votes on tweets that fit in one task, followed by those on skewed tweets, if any."""
    votes, max_rows = checkpoint(votes), ROWS_PER_SHARD.get(votes.sparkSession)
    vote_counts = votes.groupBy("tweet_id").count()
    skewed_tweets = LookupTable(
        vote_counts.filter(col("count") > max_rows), "tweet_id", "count"
    )
    if skewed_tweets.table.isEmpty():
        return [votes]
    flagged_votes = skewed_tweets.attach(votes)
    is_unskewed = isnull("count")
    return [
        flagged_votes.filter(is_unskewed).drop("count"),
        checkpoint(flagged_votes.filter(~is_unskewed).drop("count")),
    ]


def _compute_tweet_posteriors(
    posterior_columns: Mapping[str, Column], votes: DataFrame
) -> DataFrame:
    """Return each tweet's vote count and `posterior_columns` evaluated on its per-label sums."""
    label_sums = [F.sum(label).alias(label) for label in LABELS]
    return (
        votes.groupBy("tweet_id")
        .agg(count("*").alias("votes"), *label_sums)
        .withColumns(posterior_columns)
    )


def _attach_posteriors_to_votes(
    posterior_columns: Mapping[str, Column],
    unskewed_votes: DataFrame,
    skewed_votes: DataFrame | None = None,
) -> DataFrame:
    """Add the tweet's vote count and posteriors (see `_compute_tweet_posteriors`) to every vote."""
    tweet_window = Window.partitionBy("tweet_id")
    label_sums = [F.sum(label).over(tweet_window).alias(label) for label in LABELS]
    vote_count = count("*").over(tweet_window).alias("votes")
    votes = unskewed_votes.select(
        "tweet_id", "worker_id", "answer", vote_count, *label_sums
    ).withColumns(posterior_columns)
    if skewed_votes is None:
        return votes
    skewed_posteriors = broadcast(
        _compute_tweet_posteriors(posterior_columns, skewed_votes)
    )
    return votes.unionByName(
        skewed_votes.drop(*LABELS).join(skewed_posteriors, "tweet_id")
    )


def _rate_column_name(true_label: str, answer: str) -> str:
    return f"{answer}_given_{true_label}"


def _safe_log(value: float) -> float:
    return math.log(value) if value else -math.inf


def _log_confusion_rates() -> list[Column]:
    """Build per-annotator aggregates for the log confusion matrix and partial label masses.

    Each vote contributes an equal share of its tweet's posterior, so the total label masses, which
    serve as the class priors, need no separate pass.
    """

    def expected_count(true_label: str, answer: str) -> Column:
        return F.sum(when(is_answer(answer), col(true_label)).otherwise(0.0))

    def log_rate(true_label: str, answer: str) -> Column:
        row_total = sum(expected_count(true_label, label) for label in LABELS)
        rate = (1 + expected_count(true_label, answer)) / (len(LABELS) + row_total)
        return log(rate).alias(_rate_column_name(true_label, answer))

    return [
        log_rate(true_label, answer) for true_label in LABELS for answer in LABELS
    ] + [
        F.sum(col(true_label) / col("votes")).alias(true_label) for true_label in LABELS
    ]


def _log_likelihood_ratios() -> list[Column]:
    """Build each vote's log likelihood under every true label, relative to the first label.

    Only the differences matter, and the resulting all-zero column adds negligible shuffle cost.
    """

    def log_likelihood(true_label: str) -> Column:
        rates = [
            when(is_answer(answer), col(_rate_column_name(true_label, answer)))
            for answer in LABELS
        ]
        return coalesce(*rates)

    return [
        (log_likelihood(true_label) - log_likelihood(LABELS[0])).alias(true_label)
        for true_label in LABELS
    ]


def _softmax(label_mass: Mapping[str, float]) -> dict[str, Column]:
    """Convert log odds and priors to probabilities, subtracting the max logit to avoid underflow."""
    logits = {label: col(label) + _safe_log(label_mass[label]) for label in LABELS}
    max_logit = greatest(*logits.values())
    odds = {label: exp(logits[label] - max_logit) for label in LABELS}
    normalizer = sum(odds.values())
    return {label: odds[label] / normalizer for label in LABELS}

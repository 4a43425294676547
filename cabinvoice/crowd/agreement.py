"""Chance-corrected inter-annotator agreement metrics."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from cabinvoice.crowd.covotes import PAIR_KEYS, build_vote_pairs
from cabinvoice.crowd.votes import is_answer, get_latest_votes, get_non_test_votes
from cabinvoice.functions.labels import LABELS
from cabinvoice.session import checkpoint


def agreement_by_airline(feedback: DataFrame) -> DataFrame:
    """Compute Krippendorff's alpha per airline over tweets with at least two votes.

    Disagreeing vote pairs are counted from label totals, so the pairs are never materialized.
    """

    def count_disagreeing_pairs(counts: list[Column]) -> Column:
        return sum(
            count_a.cast("double") * count_b
            for count_a, count_b in permutations(counts, 2)
        )

    tweet_counts = (
        get_latest_votes(feedback, "airline")
        .groupBy("airline", "tweet_id")
        .agg(
            F.count("*").alias("votes"),
            *[count_if(is_answer(label)).alias(label) for label in LABELS],
        )
        .filter(col("votes") > 1)
    )
    observed = F.sum(
        count_disagreeing_pairs([col(label) for label in LABELS]) / (col("votes") - 1)
    )
    expected = count_disagreeing_pairs([F.sum(label) for label in LABELS])
    return tweet_counts.groupBy("airline").agg(
        F.count("*").alias("tweets"),
        F.sum("votes").alias("votes"),
        F.round(1 - try_divide((F.sum("votes") - 1) * observed, expected), 9).alias(
            "alpha"
        ),
    )


def agreement_by_pair(feedback: DataFrame) -> DataFrame:
    """Compute Cohen's kappa for each pair of annotators who voted on the same non-test tweet.

    Test tweets are excluded because every annotator sees them. The result has one row per pair,
    so it grows quadratically with the voters per tweet; `annotator_rings` finds suspicious pairs
    without that cost.
    """
    votes = checkpoint(get_non_test_votes(feedback))

    def to_double(count: Column) -> Column:
        return count.cast("double")

    shared = F.count("*")
    agreeing = count_if(col("answer_a") == col("answer_b"))
    chance_term = sum(
        to_double(count_if(is_answer(label, "answer_a")))
        * count_if(is_answer(label, "answer_b"))
        for label in LABELS
    )
    kappa = try_divide(
        to_double(shared) * agreeing - chance_term,
        to_double(shared) * shared - chance_term,
    )
    return (
        build_vote_pairs(votes)
        .groupBy(*PAIR_KEYS)
        .agg(shared.alias("shared"), agreeing.alias("agreeing"), kappa.alias("kappa"))
    )

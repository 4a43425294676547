"""Trust-weighted consensus labels for tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cabinvoice.crowd.votes import is_answer, get_latest_votes
from cabinvoice.functions.labels import LABELS, NEGATIVE
from cabinvoice.functions.numbers import total
from cabinvoice.sentiment.classifier import Classifier

TALLY_COLUMNS = [
    f"{label}_{measure}" for label in LABELS for measure in ("votes", "weight")
]


def tally(votes: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Sum votes and weight per tweet and label. Tallies are additive; a `sign` of -1 retracts a vote."""
    increments = {"votes": lit(sign), "weight": col("weight") * sign}
    return votes.groupBy("tweet_id").agg(
        *[
            total(when(is_answer(label), increment)).alias(f"{label}_{measure}")
            for label in LABELS
            for measure, increment in increments.items()
        ]
    )


def add_consensus_columns(tallies: DataFrame) -> DataFrame:
    """Add the votes, label and confidence columns.

    The label with the highest weight wins. Ties are broken by vote count, then alphabetically.
    """
    sort_keys = [
        struct(
            (-col(f"{label}_weight")).alias("minus_weight"),
            (-col(f"{label}_votes")).alias("minus_votes"),
            lit(label).alias("label"),
        )
        for label in LABELS
    ]
    weights = [col(f"{label}_weight") for label in LABELS]
    return tallies.withColumns(
        {
            "votes": sum(col(f"{label}_votes") for label in LABELS),
            "label": least(*sort_keys)["label"],
            "confidence": try_divide(greatest(*weights), sum(weights)),
        }
    )


def tweet_consensus(feedback: DataFrame) -> DataFrame:
    """Return (tweet_id, votes, label, confidence); confidence is the label's share of total weight."""
    return add_consensus_columns(tally(get_latest_votes(feedback))).drop(*TALLY_COLUMNS)


def classifier_vs_crowd(feedback: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute the agreement rate between the classifier and the crowd consensus per airline.

    Each tweet's text and airline are taken from its earliest judgement.
    """
    tweets = (
        feedback.filter(col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(min_by(struct("airline", "text"), "judgement_id").alias("first"))
        .select("tweet_id", "first.*")
    )
    return (
        classifier.score(tweets)
        .join(tweet_consensus(feedback), "tweet_id")
        .groupBy("airline")
        .agg(
            count("*").alias("tweets"),
            count_if(col("label") == col("sentiment")).alias("agreeing"),
            count_if(col("label") == NEGATIVE).alias("crowd_negative"),
            count_if(col("sentiment") == NEGATIVE).alias("classifier_negative"),
        )
        .withColumn("agreement", col("agreeing") / col("tweets"))
    )

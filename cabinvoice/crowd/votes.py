"""Deduplication of judgements into votes: each annotator's latest valid answer per tweet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from cabinvoice.functions.labels import LABELS, is_label, label_to_sign
from cabinvoice.functions.numbers import to_millionths


def get_latest_votes(feedback: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid vote per tweet and annotator.

    The columns are (tweet_id, worker_id, judgement_id, answer, weight) plus any `extra_columns`.
    `answer` is the label's index in LABELS. `weight` is the trust score in millionths, or 0 if
    trust is null or outside [0, 1]. Duplicate rows do not affect the result.
    """
    valid_judgements = feedback.dropna(subset=["tweet_id", "worker_id"]).filter(
        is_label("airline_sentiment")
    )
    trust = col("trust")
    return (
        valid_judgements.withColumn(
            "answer", label_to_sign(col("airline_sentiment")) + 1
        )
        .groupBy("tweet_id", "worker_id")
        .agg(
            F.max("judgement_id").alias("judgement_id"),
            *[
                max_by(name, "judgement_id").alias(name)
                for name in ("answer", "trust", *extra_columns)
            ],
        )
        .withColumn(
            "weight", when(trust.between(0, 1), to_millionths(trust)).otherwise(0)
        )
        .drop("trust")
    )


def is_answer(label: str, column: str = "answer") -> Column:
    return col(column) == LABELS.index(label)


def get_non_test_votes(feedback: DataFrame) -> DataFrame:
    """(tweet_id, worker_id, answer) for the votes that are known not to be on a test tweet."""
    votes = get_latest_votes(feedback, "golden").filter(~col("golden"))
    return votes.select("tweet_id", "worker_id", "answer")

"""The three sentiment labels. Matching is exact: 'Negative' and 'negative ' are invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)


def is_label(column: str) -> Column:
    return col(column).isin(*LABELS)


def is_complaint() -> Column:
    """Check whether the annotator labelled the tweet as negative."""
    return col("airline_sentiment") == NEGATIVE


def score_to_label(score: Column) -> Column:
    return when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def label_to_sign(label: Column) -> Column:
    """Map negative, neutral and positive to -1, 0 and 1, and any other value to null."""
    return (
        when(label == NEGATIVE, -1).when(label == NEUTRAL, 0).when(label == POSITIVE, 1)
    )


def match_flag(predicted: Column, actual: Column) -> Column:
    """Return 1 if the labels are equal, else 0. Nulls never match, even each other."""
    return when(predicted == actual, 1).otherwise(0).cast("long")

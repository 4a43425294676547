"""Annotator accuracy and trust score calibration, measured on gold-labelled test tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from cabinvoice.functions.labels import is_label
from cabinvoice.functions.numbers import is_finite

NUM_TRUST_BUCKETS = 10


def is_test() -> Column:
    return col("golden") & is_label("sentiment_gold")


def _is_correct() -> Column:
    return col("airline_sentiment") == col("sentiment_gold")


def annotator_accuracy(feedback: DataFrame) -> DataFrame:
    """Return each annotator's accuracy on test tweets and their latest finite trust score."""
    judgements = (
        feedback.filter(col("worker_id").isNotNull())
        .withColumns({"is_test": is_test(), "passed": is_test() & _is_correct()})
        .select("judgement_id", "worker_id", "trust", "is_test", "passed")
        .distinct()
    )
    id_if_finite_trust = when(is_finite(col("trust")), col("judgement_id"))
    return judgements.groupBy("worker_id").agg(
        count("*").alias("judgements"),
        count_if("is_test").alias("tests"),
        count_if("passed").alias("correct"),
        try_divide(count_if("passed"), count_if("is_test")).alias("accuracy"),
        max_by("trust", id_if_finite_trust).alias("latest_trust"),
    )


def trust_calibration(feedback: DataFrame) -> DataFrame:
    """Compare mean trust with observed test accuracy per channel and trust bucket of width 0.1."""
    trust_bucket = least(
        floor(col("trust") * NUM_TRUST_BUCKETS), lit(NUM_TRUST_BUCKETS - 1)
    ).cast("int")
    return (
        feedback.filter(is_test() & col("trust").between(0, 1))
        .select("judgement_id", "channel", "trust", _is_correct().alias("passed"))
        .distinct()
        .groupBy("channel", trust_bucket.alias("trust_band"))
        .agg(
            count("*").alias("tests"),
            count_if("passed").alias("correct"),
            (count_if("passed") / count("*")).alias("accuracy"),
            avg("trust").alias("mean_trust"),
        )
    )

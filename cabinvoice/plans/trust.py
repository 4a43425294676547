"""Reports on annotator trust scores. NaN and infinite scores are treated as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    greatest,
    sqrt,
    try_divide,
    when,
)

from cabinvoice.functions.numbers import finite_or_null, is_finite, round_half_up, total
from cabinvoice.operators.joins import LookupTable
from cabinvoice.operators.quantiles import Histogram

# Prevents floating-point error from flagging a value on a Tukey fence as an outlier.
_FENCE_TOLERANCE = 1e-9


def filter_rated_rows(feedback: DataFrame) -> DataFrame:
    """Keep rows with a non-null channel and a finite trust score."""
    return feedback.filter(col("channel").isNotNull() & is_finite(col("trust")))


def trust_by_channel(feedback: DataFrame) -> DataFrame:
    """Compute the mean and exact median trust per channel, rounded to two decimals."""
    summary = Histogram(filter_rated_rows(feedback), "channel", "trust").summary(
        {"median": 0.5}
    )
    return summary.select(
        "channel",
        round_half_up(col("mean")).alias("mean_trust_score"),
        round_half_up(col("median")).alias("median_trust_score"),
    ).orderBy("channel")


def most_trusted_first() -> list[Column]:
    """Return the `trust_by_airline` sort order, rounding means to nine decimals for stability."""
    return [F.round("avg_trust", 9).desc_nulls_first(), asc_nulls_last("airline")]


def trust_by_airline(feedback: DataFrame) -> DataFrame:
    """Compute the mean trust per airline. Airlines with no trust scores get a null avg_trust."""
    means = feedback.groupBy("airline").agg(
        avg(finite_or_null(col("trust"))).alias("avg_trust")
    )
    return means.orderBy(most_trusted_first())


def channel_trust_spread(feedback: DataFrame) -> DataFrame:
    """Compute exact quartiles, standard deviation and the Tukey outlier count per channel."""
    histogram = Histogram(filter_rated_rows(feedback), "channel", "trust")
    summary = LookupTable(histogram.summary({"q1": 0.25, "q3": 0.75}), "channel")
    value, count, q1, q3 = map(col, ("value", "count", "q1", "q3"))
    is_outlier = greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + _FENCE_TOLERANCE
    variance = try_divide(F.sum((value - col("mean")) ** 2 * count), F.sum(count) - 1)
    return (
        summary.attach(histogram.counts)
        .groupBy("channel")
        .agg(
            F.sum(count).alias("judgements"),
            F.max(q1).alias("q1"),
            F.max(q3).alias("q3"),
            F.round(sqrt(variance), 9).alias("stddev"),
            total(when(is_outlier, count)).alias("outliers"),
        )
    )

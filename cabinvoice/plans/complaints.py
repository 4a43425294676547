"""Complaint reports by airline, country and reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    trim,
    try_divide,
    when,
)

from cabinvoice.functions.delays import contains_keywords
from cabinvoice.functions.labels import (
    LABELS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    is_complaint,
)
from cabinvoice.operators.joins import null_safe_join
from cabinvoice.operators.paging import add_row_numbers
from cabinvoice.operators.ranking import (
    order_by_count_desc,
    rank_top_k,
    add_percentage_of_total,
    most_frequent_item,
)
from cabinvoice.operators.sizing import estimate_num_tasks
from cabinvoice.session import checkpoint

# Placeholder values the labelling platform writes when an annotator's country is unknown.
COUNTRY_PLACEHOLDERS = ("unknown", "country")

# Default value for a missing top complaint reason.
NO_REASON = "N/A"


def has_country() -> Column:
    return ~col("country").isin(*COUNTRY_PLACEHOLDERS)


def count_reasons(feedback: DataFrame) -> DataFrame:
    """Count complaints per airline and reason in a batch or streaming DataFrame."""
    return (
        feedback.filter(is_complaint() & col("negativereason").isNotNull())
        .groupBy("airline", "negativereason")
        .agg(count("*").alias("reason_count"))
    )


def top_negative_reasons(feedback: DataFrame, k: int = 5) -> DataFrame:
    """Return each airline's k most frequent complaint reasons, including ties."""
    top_reasons = rank_top_k(count_reasons(feedback), ["airline"], "reason_count", k)
    return top_reasons.orderBy(
        asc_nulls_last("airline"), "rank", "negativereason"
    ).drop("rank")


def reason_distribution(feedback: DataFrame) -> DataFrame:
    """Count rows per non-null reason, regardless of sentiment."""
    counts = (
        feedback.filter(col("negativereason").isNotNull())
        .groupBy("negativereason")
        .count()
    )
    return counts.orderBy(order_by_count_desc("count", "negativereason"))


def negatives_by_airline(feedback: DataFrame) -> DataFrame:
    """Return (airline, airline_sentiment, count) for complaints, sorted by count descending."""
    counts = (
        feedback.filter(is_complaint()).groupBy("airline", "airline_sentiment").count()
    )
    return counts.orderBy(order_by_count_desc("count", "airline"))


def sentiment_matrix(
    feedback: DataFrame, sentiments: Sequence[str] = LABELS
) -> DataFrame:
    """Pivot counts to one row per airline and one column per sentiment, with 0 for empty cells."""
    counts = [
        count_if(col("airline_sentiment") == name).alias(name) for name in sentiments
    ]
    return feedback.groupBy("airline").agg(*counts)


def sentiment_distribution(
    feedback: DataFrame, sentiments: Sequence[str] = (NEGATIVE,)
) -> DataFrame:
    """Return the bar chart's matrix for the selected sentiments, with each airline's position.

    The negative and neutral series are always present; other sentiments are added when selected.
    """
    series = list(dict.fromkeys([NEGATIVE, NEUTRAL, *sentiments]))
    matrix = sentiment_matrix(
        feedback.filter(col("airline_sentiment").isin(*sentiments)), series
    )
    return add_row_numbers(matrix, order_by_count_desc(NEGATIVE, "airline")).rows


def top_complaint_countries(feedback: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k raw country values by complaint count, including nulls and placeholders."""
    return (
        feedback.filter(is_complaint())
        .groupBy("country")
        .agg(count("*").alias("complaints_count"))
        .orderBy(order_by_count_desc("complaints_count", "country"))
        .limit(k)
    )


def country_complaints(feedback: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Return the complaint count, percentage of total and top reason for each known country.

    By default, a whitespace-padded country keeps its own row, displayed trimmed and with the top
    reason of the unpadded value. `normalize_keys` trims before grouping, which merges the variants.
    """
    complaints = feedback.filter(is_complaint())
    if normalize_keys:
        complaints = complaints.withColumn("country", trim("country"))
    country_stats = checkpoint(
        complaints.filter(col("country") != "unknown")
        .groupBy("country", "negativereason")
        .count()
        .groupBy("country")
        .agg(
            F.sum("count").alias("complaint_count"),
            most_frequent_item("negativereason", "count").alias("top_complaint_reason"),
        )
    )
    return (
        add_percentage_of_total(country_stats.filter(has_country()), "complaint_count")
        .select(
            trim("country").alias("country"), "complaint_count", "percentage_of_total"
        )
        .join(
            country_stats.select("country", "top_complaint_reason"), "country", "left"
        )
        .fillna({"top_complaint_reason": NO_REASON})
        .orderBy(order_by_count_desc("complaint_count", "country"))
    )


def complaint_cube(feedback: DataFrame) -> DataFrame:
    """Count complaints and distinct tweets for every grouping set of airline, country and reason.

    The by_* flags distinguish subtotals from null values. `DataFrame.cube` would shuffle each tweet
    once per grouping set, so the pre-aggregated rows are partitioned by tweet_id and expanded
    locally. Each partition grows eightfold, so the partition count scales with the input size.
    """
    flags = {
        "by_airline": "airline",
        "by_country": "country",
        "by_reason": "negativereason",
    }
    complaints = feedback.filter(is_complaint())
    counts = complaints.groupBy(*flags.values(), "tweet_id").count()
    counts = counts.repartition(estimate_num_tasks(complaints), "tweet_id")
    for flag, column in flags.items():
        counts = counts.withColumn(flag, explode(lit([True, False])))
        counts = counts.withColumn(column, when(col(flag), col(column)))
    return counts.groupBy(*flags, *flags.values()).agg(
        F.sum("count").alias("complaints"), count_distinct("tweet_id").alias("tweets")
    )


def airline_scorecard(feedback: DataFrame) -> DataFrame:
    """Summarize volume, sentiment, delay mentions and the top complaint reason per airline."""
    reason_counts = feedback.groupBy("airline", "negativereason").agg(
        count("*").alias("judgements"),
        *[count_if(col("airline_sentiment") == label).alias(label) for label in LABELS],
        count_if(contains_keywords(col("text"))).alias("delay_mentions"),
    )
    is_complaint_reason = col("negativereason").isNotNull() & (col(NEGATIVE) > 0)
    net_sentiment = try_divide(
        F.sum(POSITIVE) - F.sum(NEGATIVE), sum(map(F.sum, LABELS))
    )
    metrics = reason_counts.groupBy("airline").agg(
        *[F.sum(name).alias(name) for name in ("judgements", *LABELS)],
        net_sentiment.alias("net_sentiment"),
        F.sum("delay_mentions").alias("delay_mentions"),
        most_frequent_item("negativereason", NEGATIVE, among=is_complaint_reason).alias(
            "top_reason"
        ),
    )
    tweet_counts = feedback.groupBy("airline").agg(
        count_distinct("tweet_id").alias("tweets")
    )
    return null_safe_join(metrics, tweet_counts, ["airline"]).select(
        "airline",
        "judgements",
        "tweets",
        *LABELS,
        "net_sentiment",
        "delay_mentions",
        "top_reason",
    )

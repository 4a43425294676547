"""Complaint trends by the UTC day on which each tweet was posted."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    unix_date,
)

from cabinvoice.functions.labels import is_complaint
from cabinvoice.functions.times import utc_day
from cabinvoice.operators.ranking import most_frequent_item
from cabinvoice.session import checkpoint_with_metrics

DAYS_PER_WEEK = 7


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Build a per-airline window over calendar-day offsets. Partitions have at most one row per day."""
    return (
        Window.partitionBy("airline")
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def daily_sentiment_trend(feedback: DataFrame) -> DataFrame:
    """Compute each airline's daily and rolling 7-day negative share, excluding golden test rows."""
    window_7d = _day_range_window(1 - DAYS_PER_WEEK, 0)
    return (
        feedback.filter(
            col("tweet_created").isNotNull() & ~col("golden").eqNullSafe(True)
        )
        .groupBy("airline", utc_day(col("tweet_created")).alias("day"))
        .agg(
            count("*").alias("judgements"), count_if(is_complaint()).alias("negatives")
        )
        .withColumns(
            {
                "negative_share": col("negatives") / col("judgements"),
                "negative_share_7d": F.sum("negatives").over(window_7d)
                / F.sum("judgements").over(window_7d),
            }
        )
    )


def complaint_spikes(
    feedback: DataFrame, min_tweets: int = 5, factor: float = 2
) -> DataFrame:
    """Find days when an airline's complaint tweets exceed `factor` times the prior 7-day mean.

    The first week of data has no complete baseline and is excluded.
    """
    has_keys = ~(isnull("airline") | isnull("tweet_id") | isnull("tweet_created"))
    # Count each tweet under its own reason and under a null reason that holds the daily total.
    null_reason = lit(None).cast("string")
    reasons = explode(array_distinct(array(null_reason, "negativereason"))).alias(
        "reason"
    )
    daily_counts, metrics = checkpoint_with_metrics(
        feedback.filter(is_complaint() & has_keys)
        .select(
            "airline", utc_day(col("tweet_created")).alias("day"), "tweet_id", reasons
        )
        .groupBy("airline", "day", "reason")
        .agg(count_distinct("tweet_id").alias("tweets"))
        .groupBy("airline", "day")
        .agg(
            F.max("tweets").alias("complaints"),
            most_frequent_item(
                "reason", "tweets", among=col("reason").isNotNull()
            ).alias("top_reason"),
        ),
        first_day=F.min(unix_date("day")),
    )
    prior_week_total = coalesce(
        F.sum("complaints").over(_day_range_window(-DAYS_PER_WEEK, -1)), lit(0)
    )
    return (
        daily_counts.withColumn("baseline", prior_week_total / DAYS_PER_WEEK)
        .filter(unix_date("day") >= lit(metrics["first_day"]) + DAYS_PER_WEEK)
        .filter(col("complaints") >= min_tweets)
        .filter(col("complaints") > factor * col("baseline"))
        .select("airline", "day", "complaints", "baseline", "top_reason")
    )

"""Sessionization: grouping each key's events into sessions separated by an inactivity gap.

A span is a row (key, session_start, session_end, events). Merging spans built at different times
gives the same sessions as their raw events would, so late-arriving events need no special handling.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from cabinvoice.functions.times import to_microseconds, period_index


def aggregate_event_spans(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and tumbling window of length `gap`.

    A key's events in one window always belong to the same session. Even a hot key produces at
    most one row per window.
    """
    return (
        events_df.groupBy(key, period_index(col(time_col), gap).alias("_period"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("events"),
        )
        .drop("_period")
    )


def merge_spans(spans_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart."""
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(previous_max_end)
    return (
        spans_df.withColumn("_opens", idle_micros > to_microseconds(gap))
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )

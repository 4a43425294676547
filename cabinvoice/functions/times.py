"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_index(timestamp, timedelta(hours=1)) * 3600)

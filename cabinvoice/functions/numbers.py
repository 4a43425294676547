"""Ratio and decimal rounding helpers that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, lit, try_divide, when

MILLION = 1_000_000


def is_finite(value: Column) -> Column:
    """Check finiteness with a range filter that can be pushed down to the scan.

    Spark orders NaN above infinity, so the filter also rejects NaN.
    """
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def to_millionths(value: Column) -> Column:
    """Round half up to six decimal places and scale to an integer so that sums are exact."""
    return (value.cast("decimal(18,6)") * MILLION).cast("long")


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round ties away from zero, after removing floating-point noise beyond ten places."""
    return F.round(F.round(value, 10), scale)


def round_half_even(value: Column, scale: int = 2) -> Column:
    """Round ties to even, after removing floating-point noise beyond ten places."""
    return bround(F.round(value, 10), scale)


def exact_percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0.

    The result is a decimal with enough precision to distinguish ties.
    """
    return try_divide(
        (numerator * 100).cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )


def format_percent(percentage: Column) -> Column:
    """Format a percentage as a string such as '57.50%', rounding ties to even."""
    return concat(bround(percentage, 2).cast("decimal(20,2)").cast("string"), lit("%"))

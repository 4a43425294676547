"""Splitting a backlog into batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKLOG_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = BACKLOG_BATCHES
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` consecutive, equal-width ranges of `order_col`.

    `order_col` must be a non-null integer. The split is deterministic, so an interrupted run can
    resume by batch number.
    """
    if num_batches < 1:
        raise ValueError(f"Need at least one batch, not {num_batches}")
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return [df]
    width = (high - low) // num_batches + 1
    starts = range(low, high + 1, width)
    return [
        df.filter(order_col.between(start, min(start + width - 1, high)))
        for start in starts
    ]

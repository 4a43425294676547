"""Data-driven sizing that keeps tasks and broadcasts bounded as tables grow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, log1p

from cabinvoice.operators.joins import estimate_row_bytes
from cabinvoice.session import checkpoint
from cabinvoice.settings import BROADCAST_BYTES, ROWS_PER_SHARD


def estimate_num_tasks(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate the task count for `df` if each row grows by `expansion_factor` in memory.

    AQE sizes tasks by compressed shuffle bytes, which are a poor proxy for memory usage.
    """
    spark = df.sparkSession
    num_shards = df.count() * expansion_factor // ROWS_PER_SHARD.get(spark)
    return max(spark.sparkContext.defaultParallelism, num_shards)


def split_hot_rows(
    df: DataFrame, frequency: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the highest-`frequency` rows that fit in a broadcast and the remainder.

    The hot rows carry a broadcast hint. The remainder is None if all rows fit.
    """
    bucket = floor(4 * log1p(frequency))
    bucketed_df = checkpoint(
        df.withColumns({"_grade": bucket, "_bytes": estimate_row_bytes(df)})
    )
    remaining_bytes = BROADCAST_BYTES.get(df.sparkSession)
    for bucket_id, bucket_bytes in sorted(
        bucketed_df.groupBy("_grade").sum("_bytes").collect(), reverse=True
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            is_hot = col("_grade") > bucket_id
            hot_df, cold_df = (
                bucketed_df.filter(condition).select(df.columns)
                for condition in (is_hot, ~is_hot)
            )
            return broadcast(hot_df), cold_df
    return broadcast(bucketed_df.select(df.columns)), None

"""Exact per-group quantiles that scale to groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    percentile,
    spark_partition_id,
    when,
)

from cabinvoice.operators.joins import null_safe_join
from cabinvoice.session import checkpoint, checkpoint_with_metrics
from cabinvoice.settings import ROWS_PER_SHARD


class Histogram:
    """Per-group value counts, computed in a single pass over the rows.

    `counts` has the columns (group, value, count). Null values are excluded.
    """

    def __init__(self, rows: DataFrame, group_col: str, value: str):
        non_null_df = rows.filter(col(value).isNotNull())
        counts_df = non_null_df.groupBy(group_col, col(value).alias("value")).count()
        self._group = group_col
        self.counts, metrics = checkpoint_with_metrics(counts_df, size=count("*"))
        self._fits_a_task = metrics["size"] <= ROWS_PER_SHARD.get(rows.sparkSession)

    @staticmethod
    def mean() -> Column:
        return F.sum(col("value") * col("count")) / F.sum("count")

    def summary(self, quantiles: Mapping[str, float]) -> DataFrame:
        """Return each group's `size`, `mean` and named quantiles, using linear interpolation."""
        base_aggs = [F.sum("count").alias("size"), self.mean().alias("mean")]
        grouped = self.counts.groupBy(self._group)
        if self._fits_a_task:
            quantile_aggs = [
                percentile("value", fraction, col("count")).alias(name)
                for name, fraction in quantiles.items()
            ]
            return grouped.agg(*base_aggs, *quantile_aggs)
        return null_safe_join(
            grouped.agg(*base_aggs), self._sliced_quantiles(quantiles), [self._group]
        )

    def _sliced_quantiles(self, quantiles: Mapping[str, float]) -> DataFrame:
        """Range-partition the values into slices and rank only those containing a target rank."""
        group_col = self._group
        ranks = {
            name: (col("size") - 1) * fraction for name, fraction in quantiles.items()
        }

        def contains_rank(start_col: str, length_col: str, rank: Column) -> Column:
            return (col(start_col) <= rank) & (rank < col(start_col) + col(length_col))

        def value_at(rank: Column) -> Column:
            return F.max(when(contains_rank("first", "count", rank), col("value")))

        def interpolate(rank: Column) -> Column:
            low = value_at(floor(rank))
            high = value_at(ceil(rank))
            return low + (high - low) * F.max(rank - floor(rank))

        partitioned_df = checkpoint(
            self.counts.repartitionByRange(group_col, "value").withColumn(
                "slice", spark_partition_id()
            )
        )
        group_window = Window.partitionBy(group_col)
        target_ranks = [
            round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)
        ]
        target_slices_df = (
            partitioned_df.groupBy(group_col, "slice")
            .agg(F.sum("count").alias("length"))
            .withColumn("size", F.sum("length").over(group_window))
            .withColumn(
                "start",
                F.sum("length").over(group_window.orderBy("slice")) - col("length"),
            )
            .filter(
                exists(
                    array(*target_ranks),
                    lambda rank: contains_rank("start", "length", rank),
                )
            )
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy(group_col, "slice").orderBy("value")
        )
        return (
            null_safe_join(partitioned_df, target_slices_df, [group_col, "slice"])
            .withColumn("first", col("start") + cumulative_count - col("count"))
            .groupBy(group_col)
            .agg(*[interpolate(rank).alias(name) for name, rank in ranks.items()])
        )

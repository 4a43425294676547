"""Sorting, ranking and percentage helpers for grouped counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, struct, when

from cabinvoice.functions.numbers import exact_percentage


def order_by_count_desc(count_col: str, *tie_breakers: str) -> list[Column]:
    """Return the report sort order: count descending, then tie-breakers ascending, nulls last."""
    return [desc(count_col), *map(asc_nulls_last, tie_breakers)]


def rank_top_k(
    counts_df: DataFrame, group_cols: Sequence[str], count_col: str, k: int
) -> DataFrame:
    """Add a per-group `rank` by descending count and keep ranks up to k, including ties."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(count_col)))
    # Filter before casting so Spark can push the per-group limit below the shuffle.
    top_k_df = counts_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.withColumn("rank", col("rank").cast("long"))


def most_frequent_item(
    item_col: str, count_col: str, among: Column | None = None
) -> Column:
    """Return an aggregate for the item with the highest count, optionally filtered by `among`.

    Null items are eligible but lose ties; other ties go to the smallest item.
    """
    sort_key = struct(
        -col(count_col), col(item_col).isNull(), col(item_col).alias("item")
    )
    return F.min(sort_key if among is None else when(among, sort_key))["item"]


def add_percentage_of_total(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Add `total`, the sum of `count_col` over all rows, and each row's `percentage_of_total`.

    The total is computed with a scalar subquery to avoid a single-partition window.
    """
    percentage = exact_percentage(col(count_col), col("total"))
    return counts_df.withColumn(
        "total", counts_df.agg(F.sum(count_col)).scalar()
    ).withColumn("percentage_of_total", F.round(percentage, 2).cast("double"))

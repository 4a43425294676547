"""Global row numbering and pagination without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from cabinvoice.session import checkpoint
from cabinvoice.settings import ROWS_PER_SHARD

PAGE_SIZE = 20

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Add a consecutive, 1-based row number as `position`.

    Rows are range-partitioned, sorted and checkpointed with their partition-local offsets. Only
    one count per partition is collected to convert those offsets into global row numbers.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    counts_by_partition = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = [
        counts_by_partition.get(i, 0)
        for i in range(max(counts_by_partition, default=0) + 1)
    ]
    partition_starts = from_json(
        lit(str(list(accumulate(partition_sizes, initial=1)))), "array<bigint>"
    )
    position = partition_starts[partition_id] + col("_id").bitwiseAND(
        (1 << _ROW_OFFSET_BITS) - 1
    )
    return NumberedRows(
        sorted_df.withColumn("position", position).drop("_id"), sum(partition_sizes)
    )


def get_page_number(position: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the page number for a row position, or the page count when given a row count."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one row, not {page_size}")
    return call_function("div", position + (page_size - 1), lit(page_size))


def count_pages(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return a single row with `total_pages`, which is 0 for empty input."""
    return df.agg(get_page_number(count("*"), page_size).alias("total_pages"))


def paginate(
    df: DataFrame, key: str, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of rows ordered by a unique key. Pages past the end are empty."""
    if page < 1 or page_size < 1:
        raise ValueError(f"Page and page size count from 1, not {page} and {page_size}")
    offset = (page - 1) * page_size
    if offset <= ROWS_PER_SHARD.get(df.sparkSession):
        return df.orderBy(key).offset(offset).limit(page_size)
    # OFFSET pulls all preceding rows into one task, so use row numbers for deep pagination.
    numbered_keys_df = add_row_numbers(df.select(key), [key]).rows
    page_keys_df = numbered_keys_df.filter(
        col("position").between(offset + 1, offset + page_size)
    )
    return df.join(page_keys_df.limit(page_size), key, "left_semi").orderBy(key)

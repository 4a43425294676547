"""Split large CSV files at record boundaries so that one file can be parsed in parallel.

A line break inside quotes does not end a record, and a byte range alone does not show whether it
starts inside quotes. Each range is therefore probed under both assumptions, a window function over
the probes determines which one holds, and each range is then read from its first record. This is
the two-pass method described by Ge et al., "Speculative Distributed CSV Data Parsing for Big Data
Analytics" (SIGMOD 2019).
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinvoice.functions.encodings import choose_encoding, flag_if_compressed
from cabinvoice.sources import file_tasks

_BYTES_PER_TASK = 64 << 20

_FILE_SCHEMA = "file_id long, file_name string"
_PROBE_SCHEMA = f"""{_FILE_SCHEMA}, path string, length long, start long, first_bytes binary, is_utf8 boolean,
    start_if_outside long, start_if_inside long, open_if_outside boolean, open_if_inside boolean"""
_SPLIT_SCHEMA = f"{_FILE_SCHEMA}, start long, encoding string, content binary"


def estimate_tasks_for_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of tasks to use for `total_bytes` of CSV data."""
    return max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK)


def split_large_files(
    files_df: DataFrame, split_bytes: int, total_bytes: int
) -> DataFrame:
    """Read the listed files (file_id, file_name, path, length) as splits of about `split_bytes`."""
    num_tasks = estimate_tasks_for_bytes(files_df.sparkSession, total_bytes)

    def map_ranges(ranges_df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        return ranges_df.repartition(num_tasks).mapInArrow(
            partial(func, to_arrow_schema(schema)), schema
        )

    start_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    ranges_df = files_df.withColumn("start", explode(start_offsets))
    ranges_df = ranges_df.withColumn("end", col("start") + split_bytes)
    probes_df = map_ranges(ranges_df, file_tasks.probe_ranges, _PROBE_SCHEMA)
    return map_ranges(
        _align_ranges_to_records(probes_df), file_tasks.read_pieces, _SPLIT_SCHEMA
    )


def _align_ranges_to_records(probes_df: DataFrame) -> DataFrame:
    """Move each range's start to its first record, and its end to the next range's first record.

    A range that ends in the same quote state under both assumptions is a sync point: the state
    after it is known. Any other range preserves or flips the state, so the state is the parity of
    the flips since the last sync point.
    """
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    is_sync_point = col("open_if_outside") == col("open_if_inside")
    since_sync_window = Window.partitionBy("path", "stretch").orderBy("start")
    starts_in_quotes = lag("ends_inside", default=False).over(ordered_window)
    record_start = when(starts_in_quotes, col("start_if_inside")).otherwise(
        col("start_if_outside")
    )
    encoding = choose_encoding(
        col("first_bytes"), bool_and("is_utf8").over(file_window)
    )
    return (
        probes_df.withColumn(
            "encoding", flag_if_compressed(col("first_bytes"), encoding)
        )
        .withColumn("stretch", count_if(is_sync_point).over(ordered_window))
        .withColumn(
            "ends_inside", count_if("open_if_outside").over(since_sync_window) % 2 == 1
        )
        .select(
            "file_id",
            "file_name",
            "path",
            "length",
            "encoding",
            record_start.alias("start"),
        )
        .where(col("start").isNotNull())
        .withColumn("end", coalesce(lead("start").over(ordered_window), "length"))
        .where(col("start") < col("end"))
    )

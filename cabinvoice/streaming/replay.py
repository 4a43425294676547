"""Read Parquet files as a stream, either as they arrive or replayed from a table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cabinvoice.operators.batches import BACKLOG_BATCHES
from cabinvoice.session import new_work_folder
from cabinvoice.sources import folders

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Lower bound on rows per file when splitting a batch so that it uses every core.
_MIN_ROWS_PER_FILE = 25_000


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that does not skip old files.

    By default, Spark ignores files more than a week older than the newest one.
    """
    # By default, Spark lists a batch with one task per file, which takes longer than reading it.
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in `folder`."""
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(folder)


def replay(
    table: DataFrame, source_path: str | None = None, num_batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Replay a table as a stream of roughly `num_batches` micro-batches, for backfills.

    `source_path` optionally points to a Parquet folder containing exactly these rows. If it has at
    least one file per batch, it is streamed in place. Otherwise the table is first copied into
    enough files.
    """
    spark = table.sparkSession
    in_place = (
        source_path and folders.count_data_files(spark, source_path) >= num_batches
    )
    folder = source_path if in_place else _write_batch_files(table, num_batches)
    num_files = folders.count_data_files(spark, folder)
    # Split the files evenly, capping the batch size so that the last batch gets at least one.
    files_per_batch = min(
        math.ceil(num_files / num_batches), (num_files - 1) // max(1, num_batches - 1)
    )
    return read_parquet_stream(spark, folder, table.schema, max(1, files_per_batch))


def _write_batch_files(table: DataFrame, num_batches: int) -> str:
    spark = table.sparkSession
    folder = new_work_folder(spark, "replay")
    rows_per_batch = math.ceil(table.count() / num_batches)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    table.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder

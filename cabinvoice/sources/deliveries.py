"""Read CSV deliveries from a directory or an archive table as splits ready for parsing.

A split is a row (file_id, file_name, start, encoding, content). Its content is a self-contained
CSV file: either a whole delivery, or a large file's header followed by a range of records
beginning at byte offset `start`.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from cabinvoice.functions.encodings import (
    COMPRESSED,
    detect_encoding,
    normalize_encoding_name,
    flag_if_compressed,
)
from cabinvoice.functions.numbers import total
from cabinvoice.session import new_work_folder
from cabinvoice.settings import CSV_PIECE_BYTES
from cabinvoice.sources import file_tasks, folders
from cabinvoice.sources.large_files import split_large_files, estimate_tasks_for_bytes

log = logging.getLogger(__name__)


def extract_archive(archive: DataFrame, output_dir: str | None = None) -> str:
    """Extract an archive table's files to a directory (a new one by default); return its path."""
    spark = archive.sparkSession
    output_dir = output_dir or new_work_folder(spark, "deliveries")
    folders.mkdirs(spark, output_dir)
    output_uri = folders.resolved(spark, output_dir)
    if not file_tasks.can_open(output_uri):
        raise ValueError(
            f"Cannot unpack into {output_uri}, because pyarrow cannot open it"
        )
    files = archive.select("file_id", "file_name", "content")
    written_files = files.mapInArrow(
        partial(file_tasks.write_files, output_uri), "file_id long"
    )
    written_files.write.format("noop").mode("append").save()
    return output_dir


def scan_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return one row per non-empty file under `path`, with null content where `is_large` is true.

    Large files are read in byte ranges by pyarrow. If pyarrow cannot open the path, no file is
    flagged as large and each is read in full by a single task.
    """
    files = _read_binary_files(reader, path)
    spark = files.sparkSession
    is_large = col("length") > CSV_PIECE_BYTES.get(spark)
    if not file_tasks.can_open(folders.qualify_path(spark, path)):
        log.info(
            "Only Spark can open %s, so large files there are not cut into pieces", path
        )
        is_large = lit(False)
    all_files = files.filter(~is_large).unionByName(
        files.filter(is_large).drop("content"), allowMissingColumns=True
    )
    return all_files.select(
        *_file_identity_columns(),
        "path",
        "length",
        is_large.alias("is_large"),
        "content",
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_id, file_name) for the zero-byte files under `path`, which yield no splits."""
    files = _read_binary_files(spark.read, path)
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    normalized_path = regexp_replace(decoded_path, "^([^:]+):///", "$1:/").alias("path")
    listed_files = folders.list_input_files(files).select(normalized_path)
    return listed_files.join(files.select("path"), "path", "anti").select(
        *_file_identity_columns()
    )


def split_files(files: DataFrame) -> DataFrame:
    """Convert the files listed by `scan_files` into splits.

    Spark packs only a few dozen files into a task, however small they are, and each task would
    write its own tiny output file. Small files that total no more than one split are therefore
    coalesced without a shuffle. Larger loads are repartitioned by path: Spark scans files in size
    order, so coalescing adjacent partitions would skew all the largest files into one task.
    """
    spark = files.sparkSession
    is_large = col("is_large")
    byte_totals = [
        total(when(condition, col("length"))) for condition in (~is_large, is_large)
    ]
    small_bytes, large_bytes = files.agg(*byte_totals).first()
    small_files = files.filter(~is_large)
    num_partitions = estimate_tasks_for_bytes(spark, small_bytes)
    should_coalesce = small_bytes <= CSV_PIECE_BYTES.get(spark)
    splits = _to_whole_file_splits(
        small_files.coalesce(num_partitions)
        if should_coalesce
        else small_files.repartition(num_partitions, "path")
    )
    if large_bytes:
        large_files = files.filter(is_large).drop("content")
        return splits.unionByName(
            split_large_files(large_files, CSV_PIECE_BYTES.get(spark), large_bytes)
        )
    return splits


def read_folder_splits(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read all files under `path` as splits, using detected encodings unless one is specified."""
    text_encoding = (
        lit(normalize_encoding_name(encoding)) if encoding else col("encoding")
    )
    resolved_encoding = when(col("encoding") == COMPRESSED, COMPRESSED).otherwise(
        text_encoding
    )
    return split_files(scan_files(spark.read, path)).withColumn(
        "encoding", resolved_encoding
    )


def read_archive_splits(archive: DataFrame) -> DataFrame:
    """Read an archive table's files, including empty ones, as splits in a single scan.

    Each file is stored as a single value, so it is always read by one task. To parse a very large
    file in parallel, use `extract_archive` followed by `read_folder_splits`.
    """
    return _to_whole_file_splits(archive)


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.format("binaryFile").option("recursiveFileLookup", True).load(path)


def _file_identity_columns() -> list[Column]:
    """Return file_id and file_name. The ID is parsed from ID__NAME, or else hashed from the path."""
    file_name = substring_index("path", "/", -1)
    parsed_id = regexp_extract(file_name, r"^(-?\d+)__", 1).try_cast("long")
    return [
        coalesce(parsed_id, xxhash64("path")).alias("file_id"),
        file_name.alias("file_name"),
    ]


def _to_whole_file_splits(files: DataFrame) -> DataFrame:
    content = col("content")
    return files.select(
        "file_id",
        "file_name",
        lit(0).cast("long").alias("start"),
        flag_if_compressed(content, detect_encoding(content)).alias("encoding"),
        content,
    )

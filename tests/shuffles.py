"""Measure a job's shuffles from the shuffle files it writes in a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(_get_new_shuffle_file_sizes(spark, action, "data"))


def measure_max_shuffle_partitions(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the highest partition count of any shuffle the action triggers.

    An index file holds one 8-byte offset per partition, plus the end offset.
    """
    return max(_get_new_shuffle_file_sizes(spark, action, "index")) // 8 - 1


def _get_new_shuffle_file_sizes(
    spark: SparkSession, action: Callable[[], object], extension: str
) -> list[int]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))
    pattern = f"*/shuffle_*.{extension}"
    existing_files = {
        file for local_dir in local_dirs for file in local_dir.glob(pattern)
    }
    action()
    sizes = []
    for file in {
        file for local_dir in local_dirs for file in local_dir.glob(pattern)
    } - existing_files:
        # Spark deletes the files of completed shuffles in the background.
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
    return sizes

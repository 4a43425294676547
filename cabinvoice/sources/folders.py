"""Directory operations on the Hadoop file system configured for the Spark session.

This module never deletes data. A replaced folder is moved to PATH.previous for a retention policy
to clean up, so neither a failed job nor a mistyped path can cause data loss.
"""

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_FILES_PER_THREAD, _MAX_THREADS = 16, 32


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _glob(spark: SparkSession, pattern: str) -> list:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath() for status in file_system.globStatus(hadoop_path) or []]


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers do not treat the path as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with the scheme and authority that Spark would use."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolved(spark: SparkSession, path: str) -> str:
    """Return the fully qualified location of an existing path, resolving any mount points."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return qualify_path(spark, file_system.resolvePath(hadoop_path).toString())


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder with at least one non-hidden entry."""
    file_system, hadoop_path = _resolve_path(spark, path)
    visible_glob = _get_hadoop_path_class(spark)(f"{literal(path)}/[^_.]*")
    return (
        file_system.isFile(hadoop_path)
        or len(file_system.globStatus(visible_glob) or []) > 0
    )


def mkdirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def iter_completed_subdirs(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield completed subfolder names in descending order, checking _SUCCESS markers lazily."""
    (file_system, pattern), path_cls = _resolve_path(
        spark, f"{literal(folder)}/*"
    ), _get_hadoop_path_class(spark)
    for status in reversed(file_system.globStatus(pattern) or []):
        subfolder = status.getPath()
        if status.isDirectory() and file_system.exists(
            path_cls(subfolder, _SUCCESS_MARKER)
        ):
            yield subfolder.getName()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    partition_paths = _glob(spark, f"{literal(folder)}/{column}=*")
    return [path.getName().partition("=")[2] for path in partition_paths]


def count_data_files(spark: SparkSession, folder: str) -> int:
    file_system, pattern = _resolve_path(spark, f"{literal(folder)}/part-*")
    return len(file_system.globStatus(pattern))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, including empty files that the scan skips."""
    spark = df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    paths = to_scala_seq(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def move_data_files(spark: SparkSession, folder: str, new_folder: str) -> None:
    """Move a Spark job's data files to another folder, leaving the marker files in place."""
    (file_system, target_dir), path_cls = _resolve_path(
        spark, new_folder
    ), _get_hadoop_path_class(spark)

    def move_file(file) -> None:
        if not file_system.rename(file, path_cls(target_dir, file.getName())):
            raise OSError(f"Could not move {file} to {new_folder}")

    files = _glob(spark, f"{literal(folder)}/part-*")
    with ThreadPoolExecutor(
        min(len(files) // _FILES_PER_THREAD + 1, _MAX_THREADS)
    ) as pool:
        list(pool.map(move_file, files))


def move_to_backup(spark: SparkSession, folder: str) -> None:
    """Move the folder, if it exists, to a timestamped backup under PATH.previous."""
    if exists(spark, folder):
        backup_dir = f"{folder.rstrip('/')}.previous"
        mkdirs(spark, backup_dir)
        rename(spark, folder, f"{backup_dir}/{time.time_ns()}")


def write_and_swap(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Create or replace the folder using `write`. Existing data stays readable until the swap."""
    if not exists(spark, folder):
        write(folder)
        return
    staging_dir = f"{folder.rstrip('/')}.next-{uuid.uuid4().hex}"
    write(staging_dir)
    move_to_backup(spark, folder)
    rename(spark, staging_dir, folder)


def write_if_incomplete(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a Parquet folder unless it is already complete. A partial write is redone."""
    if not has_success_marker(rows.sparkSession, folder):
        move_to_backup(rows.sparkSession, folder)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(folder)

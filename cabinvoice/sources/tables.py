"""Table abstractions that jobs use to create, append to, overwrite and read stored data."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabinvoice.session import new_work_folder
from cabinvoice.sources import folders

_LOADS_DIR = "_loads"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. The limit lets Spark see it is empty without running a task."""
    return spark.createDataFrame([], schema).limit(0)


class Table(Protocol):
    """The interface for a job's target: a Parquet folder, catalog table or database table."""

    def create_if_absent(self, schema: StructType) -> None:
        """Create the table with the given schema if it does not exist."""

    def append(self, df: DataFrame) -> None:
        """Append the rows. Not idempotent: appending them again creates duplicates."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's schema and contents with `df`."""

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""


@dataclass(frozen=True)
class ParquetTable:
    """An unpartitioned folder of Parquet files. Passing `schema` skips schema inference."""

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def create_if_absent(self, schema: StructType) -> None:
        if not folders.has_data(self.spark, self.path):
            self.append(create_empty_df(self.spark, schema))

    def append(self, df: DataFrame) -> None:
        self.append_once(df, uuid.uuid4().hex)

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append idempotently. Retrying a `load_id` completes the load without duplicating rows.

        Files are written to a staging folder hidden from readers, then moved into the table.
        """
        staging_dir = f"{self.path}/{_LOADS_DIR}/{load_id}"
        folders.write_if_incomplete(df, staging_dir)
        folders.move_data_files(self.spark, staging_dir, self.path)

    def replace(self, df: DataFrame) -> None:
        folders.write_and_swap(self.spark, self.path, df.write.parquet)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with `transform` applied to it, losing no data if interrupted.

        The result is staged next to the table and swapped in when complete; a later call
        finishes an interrupted swap. No other job may write to the table in the meantime.
        """
        path = self.path.rstrip("/")
        staging_dir = f"{path}.next"
        if not folders.has_success_marker(self.spark, staging_dir):
            folders.write_if_incomplete(transform(self.read()), staging_dir)
        if folders.exists(self.spark, f"{path}/{_LOADS_DIR}"):
            folders.rename(
                self.spark, f"{path}/{_LOADS_DIR}", f"{staging_dir}/{_LOADS_DIR}"
            )
        folders.move_to_backup(self.spark, path)
        folders.rename(self.spark, staging_dir, path)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(folders.literal(self.path))


def create_temp_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> ParquetTable:
    """Return a new, empty table in the cluster's shared work folder."""
    return ParquetTable(spark, new_work_folder(spark, name), schema)


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the session's catalog, stored at `location` or in the warehouse."""

    spark: SparkSession
    name: str
    location: str | None = None

    def create_if_absent(self, schema: StructType) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(self.name, self.location, "parquet", schema)

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _save(self, df: DataFrame, mode: str) -> None:
        options = {"path": self.location} if self.location else {}
        df.write.saveAsTable(self.name, format="parquet", mode=mode, **options)

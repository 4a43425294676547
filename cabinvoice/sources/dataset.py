"""Access to the input tables, stored in one directory as NAME.parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabinvoice import schemas
from cabinvoice.sources.addresses import read_with_schema, resolve_table

# Spark config keys with this prefix override the address of an input table.
TABLE_CONF_PREFIX = "spark.cabinvoice.table."


@dataclass(frozen=True)
class Dataset:
    """The input tables, each stored as a single Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def feedback(self) -> DataFrame:
        return self._read("feedback", schemas.FEEDBACK_SCHEMA)

    def feedback_files(self) -> DataFrame:
        return repartition_if_small(
            self._read("feedback_files", schemas.DELIVERIES_SCHEMA), "file_id"
        )

    def gold(self) -> DataFrame:
        return repartition_if_small(self._read("gold", schemas.GOLD_SCHEMA), "row_id")

    def gold_files(self) -> DataFrame:
        return self._read("gold_files", schemas.DELIVERIES_SCHEMA)

    def gold_updates(self) -> DataFrame:
        return self._read("gold_updates", schemas.GOLD_UPDATES_SCHEMA)

    def senses(self) -> DataFrame:
        return self._read("senses", schemas.SENSES_SCHEMA)

    def irregular(self) -> DataFrame:
        return self._read("irregular", schemas.IRREGULAR_FORMS_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored_at(self, name: str) -> str | None:
        """Return the table's Parquet path, or None if its address is overridden in the config."""
        return (
            None
            if self.spark.conf.get(TABLE_CONF_PREFIX + name, None)
            else self.path(name)
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if address := self.spark.conf.get(TABLE_CONF_PREFIX + name, None):
            return read_with_schema(resolve_table(self.spark, address), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores to parallelize expensive per-row processing.

    A table that already has enough partitions to keep the cluster busy is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )

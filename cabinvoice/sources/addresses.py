"""Resolve table addresses: a Parquet path, catalog:NAME or database:NAME."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cabinvoice.sources.jdbc import JdbcTable, get_connection_options
from cabinvoice.sources.tables import CatalogTable, ParquetTable, Table


def resolve_table(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Table:
    """Return the table at `address`. JDBC `options` default to the configured connection."""
    scheme, _, name = address.partition(":")
    if scheme == "catalog":
        return CatalogTable(spark, name)
    if scheme == "database":
        return JdbcTable(spark, name, options or get_connection_options(spark))
    return ParquetTable(spark, address)


def read_with_schema(table: Table, schema: StructType) -> DataFrame:
    """Read a table and conform it to `schema`, filling missing columns with null."""
    df = table.read()
    existing_columns = {name.lower() for name in df.columns}
    columns = {
        name: col(name) if name in existing_columns else lit(None)
        for name in schema.names
    }
    return df.select(
        [columns[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )

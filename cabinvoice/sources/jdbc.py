"""Read and write relational database tables over JDBC."""

import math
import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from cabinvoice.session import is_local_mode, new_work_folder
from cabinvoice.sources.tables import create_empty_df

# Spark config keys with this prefix are JDBC connection options (url, user, password, etc.).
OPTION_PREFIX = "spark.cabinvoice.jdbc."

# Derby rejects NaN and infinity, so the three most extreme finite doubles are used as sentinels.
_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
_SENTINEL_VALUES = [
    math.nextafter(sys.float_info.max, 0),
    sys.float_info.max,
    -sys.float_info.max,
]


def get_connection_options(
    spark: SparkSession, or_embedded: bool = False
) -> dict[str, str]:
    """Return the configured JDBC options, or fall back to a new embedded database if allowed."""
    options = {
        key.removeprefix(OPTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(OPTION_PREFIX)
    }
    if "url" in options:
        return options
    if not or_embedded:
        raise RuntimeError(f"Set {OPTION_PREFIX}url to name the database")
    folder_uri = urlsplit(new_work_folder(spark, "database"))
    if not is_local_mode(spark) or folder_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {OPTION_PREFIX}url: an embedded database needs one process and a local disk"
        )
    Path(folder_uri.path).mkdir(parents=True)
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{folder_uri.path}/derby.log")
    return {"url": f"jdbc:derby:{folder_uri.path}/data;create=true"}


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed through Spark's JDBC data source.

    Write tasks commit independently, so a task retried after its commit would duplicate rows.
    Writes therefore go to a staging table, are validated by row count, and are published in one
    transaction. With an integer `partition_column`, `readers` tasks read its ranges in parallel.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)
    partition_column: str | None = None
    readers: int = 8
    attempts: int = 3

    def create_if_absent(self, schema: StructType) -> None:
        self._write(create_empty_df(self.spark, schema), self.name, "ignore")

    def append(self, df: DataFrame) -> None:
        with self._staged(df) as staging_table:
            if self._exists(self.name):
                columns = ", ".join(map(self._quoted, df.columns))
                insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                self._transact(insert_sql)
            else:
                self._transact(self._promotion(staging_table))

    def replace(self, df: DataFrame) -> None:
        with self._staged(df) as staging_table:
            drop_statements = (
                [f"DROP TABLE {self.name}"] if self._exists(self.name) else []
            )
            self._transact(*drop_statements, self._promotion(staging_table))

    def read(self) -> DataFrame:
        df = self._load(dbtable=self.name, **self._ranges())
        return (
            _replace_doubles(df, _SENTINEL_VALUES, _NON_FINITE_VALUES)
            if self._is_derby
            else df
        )

    def _ranges(self) -> dict:
        if not self.partition_column:
            return {}
        column = self._quoted(self.partition_column)
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.name}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        return {
            "partitionColumn": self.partition_column,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
            "numPartitions": self.readers,
        }

    @property
    def _is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        expected_count = df.count()
        try:
            for _ in range(self.attempts):
                self._write(df, staging_table, "overwrite")
                if (
                    self._load(
                        query=f"SELECT COUNT(*) AS n FROM {staging_table}"
                    ).first()[0]
                    == expected_count
                ):
                    break
            else:
                raise RuntimeError(
                    f"Could not stage exactly {expected_count} rows for {self.name}"
                )
            yield staging_table
        finally:
            if self._exists(staging_table):
                self._transact(f"DROP TABLE {staging_table}")

    def _promotion(self, staging_table: str) -> str:
        template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        return template.format(staging_table, self.name.rpartition(".")[2])

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        if self._is_derby:
            df = _replace_doubles(
                _reject_sentinel_values(df), _NON_FINITE_VALUES, _SENTINEL_VALUES
            )
        options = {
            "batchsize": 10_000,
            "numPartitions": 32,
            **self.options,
            "dbtable": table,
        }
        df.write.format("jdbc").options(**options).mode(mode).save()

    def _load(self, **source) -> DataFrame:
        # Disable predicate pushdown for Derby: it stores strings as CLOBs, which it cannot compare.
        options = {
            "fetchsize": 10_000,
            "pushDownPredicate": not self._is_derby,
            **self.options,
        }
        return self.spark.read.format("jdbc").options(**(options | source)).load()

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        return dialect.quoteIdentifier(column)

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
            return True

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        java_sql = self.spark._jvm.java.sql
        connection = java_sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _reject_sentinel_values(df: DataFrame) -> DataFrame:
    """Fail on values that collide with a sentinel and would be read back as NaN or infinity."""
    for name in (name for name, dtype in df.dtypes if dtype == "double"):
        error = raise_error(
            f"Derby cannot hold the most extreme doubles, which {name} has"
        )
        value = col(name)
        df = df.withColumn(
            name, when(value.isin(_SENTINEL_VALUES), error).otherwise(value)
        )
    return df


def _replace_doubles(
    df: DataFrame, old_values: list[float], new_values: list[float]
) -> DataFrame:
    return df.replace(
        old_values,
        new_values,
        subset=[name for name, dtype in df.dtypes if dtype == "double"],
    )

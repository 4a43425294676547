"""Helpers for building test tables and comparing results."""

import contextlib
import io
import itertools
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinvoice import schemas, settings

TABLE_SCHEMAS = {
    "feedback": schemas.FEEDBACK_SCHEMA,
    "feedback_files": schemas.DELIVERIES_SCHEMA,
    "gold": schemas.GOLD_SCHEMA,
    "gold_files": schemas.DELIVERIES_SCHEMA,
    "gold_updates": schemas.GOLD_UPDATES_SCHEMA,
    "senses": schemas.SENSES_SCHEMA,
    "irregular": schemas.IRREGULAR_FORMS_SCHEMA,
}

# Low thresholds that force small test tables through the code paths for very large tables.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES.key: 0,
    settings.ROWS_PER_SHARD.key: 10,
    settings.PANEL_VOTERS.key: 3,
    settings.CSV_PIECE_BYTES.key: 1500,
    settings.ROWS_PER_PART.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextlib.contextmanager
def configured(spark: SparkSession, changes: dict) -> Iterator[None]:
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(key)


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def create_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(create_arrow_table(schema, row_dicts), schema)


def assign_judgement_ids(records: Iterable[dict]) -> list[dict]:
    """Assign sequential judgement IDs to feedback records, preserving any existing IDs."""
    return [
        {"judgement_id": index} | record
        for index, record in enumerate(records, start=1)
    ]


def create_feedback_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_df(spark, schemas.FEEDBACK_SCHEMA, assign_judgement_ids(records))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_records(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def database(data_dir: str | Path, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`, or its override."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS.keys() - overrides.keys():
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def rows(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect a result as tuples, preserving row order and converting timestamps to UTC."""
    if isinstance(result, DataFrame):
        raw_rows = zip(*[column.to_pylist() for column in result.toArrow().columns])
    else:
        raw_rows = result.fetchall()
    return [
        tuple(
            cell.astimezone(UTC) if isinstance(cell, datetime) else cell for cell in row
        )
        for row in raw_rows
    ]


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that two results contain the same rows, including duplicates.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    actual = actual if isinstance(actual, list) else rows(actual)
    expected = expected if isinstance(expected, list) else rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [cell for cell in row if not isinstance(cell, float)]
    return repr(non_floats), repr(
        [round(cell, 6) + 0.0 for cell in row if isinstance(cell, float)]
    )


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-12)
    return found == wanted


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression on each input in order. Inputs are in the `value` column."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [result for _, result in sorted(rows(df.select("place", expression)))]


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_at_call(monkeypatch, target, name: str, call: int) -> None:
    """Patch a function so that the given call (1-based) raises Stopped instead of running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped(f"stopped in {name}")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)

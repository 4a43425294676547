"""Read CSV files with mixed encodings and column orders as one table, and write CSV output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from cabinvoice.sources import folders
from cabinvoice.sources.csv_audit import find_common_type, infer_schemas
from cabinvoice.sources.csv_records import (
    CsvLayout,
    normalize_headers,
    parse_records,
    refuse_any_repeat,
    report_problems,
)
from cabinvoice.sources.deliveries import list_empty_files, read_folder_splits
from cabinvoice.sources.tables import Table

# More distinct column names than this suggests headerless files that do not form a single table.
_MAX_COLUMNS = 1000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str | None = None,
    problems: Table | None = None,
) -> DataFrame:
    """Read the CSV files under `path`, using trimmed, lowercased headers as column names.

    The schema is inferred and encodings are detected unless specified. Missing-value markers
    become null. Records with more cells than the header are rejected, as are files that are empty,
    compressed or have duplicate column names. Rejection counts are logged and, if a `problems`
    table is given, written to it per file.
    """
    splits = read_folder_splits(spark, path, encoding)
    layout = CsvLayout(
        schema or _infer_merged_schema(splits), normalize_headers, refuse_any_repeat
    )
    parsed = parse_records(splits, layout).staged()
    rejections = report_problems(parsed, list_empty_files(spark, path))
    if problems is not None:
        problems.replace(rejections)
    return parsed.accepted()


def overwrite_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with UTF-8 CSV files, preserving string values exactly."""
    writer = df.write.options(
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    folders.write_and_swap(df.sparkSession, output_dir, writer.csv)


def _infer_merged_schema(splits: DataFrame) -> StructType:
    """Merge the inferred schemas of all files, using the narrowest common type per column."""
    common_type = find_common_type(col("inferred_type"))
    columns = (
        infer_schemas(splits)
        .groupBy("column_name")
        .agg(F.min("position").alias("position"), common_type.alias("kind"))
        .fillna({"kind": "string"})
        .orderBy("position", "column_name")
        .take(_MAX_COLUMNS + 1)
    )
    if not 0 < len(columns) <= _MAX_COLUMNS:
        raise ValueError(
            f"Expected from 1 to {_MAX_COLUMNS} different headers; pass a schema"
        )
    return StructType(
        [StructField(row.column_name, DataType.fromDDL(row.kind)) for row in columns]
    )

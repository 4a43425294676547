"""Profile CSV deliveries and infer their schemas before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    when,
)

from cabinvoice.functions.cells import null_if_missing, parse_cell
from cabinvoice.sources.csv_records import (
    FEEDBACK_EXPORT_LAYOUT,
    CsvLayout,
    explode_records,
    normalize_headers,
    missing_header_reason,
    with_header,
)


def profile_files(
    splits: DataFrame, layout: CsvLayout = FEEDBACK_EXPORT_LAYOUT
) -> DataFrame:
    """Return each file's encoding, validation status and column, row and malformed row counts."""
    rejection_reason = layout.refusal(layout.names(col("header")))
    file_columns = ["file_id", "file_name", "encoding"]
    files = with_header(splits).select(
        *file_columns,
        "_text",
        coalesce(missing_header_reason(), rejection_reason, lit("ok")).alias("status"),
        coalesce(array_size("header"), lit(0)).cast("long").alias("column_count"),
    )
    cell_count = array_size("cells")
    return (
        explode_records(files)
        .groupBy(*file_columns, "status", "column_count")
        .agg(
            count_if(col("record") > 0).alias("row_count"),
            count_if(cell_count < col("column_count")).alias("short_records"),
            count_if(cell_count > col("column_count")).alias("wide_records"),
        )
    )


def infer_schemas(splits: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type and null count of each column in each file.

    Records with more cells than the header are ignored. All-null columns have a null type.
    """
    files = with_header(splits).select(
        "file_id", "_text", normalize_headers(col("header")).alias("names")
    )
    # Keep the header record, with null values, so that header-only files still report columns.
    is_data = col("record") > 0
    # For a plain explode Spark would infer a filter on `names` that decodes every file again.
    columns = posexplode_outer("names").alias("at", "column_name")
    cell_types = (
        explode_records(files)
        .filter(array_size("cells") <= array_size("names"))
        .select("file_id", "record", "cells", columns)
        .withColumn("cell", when(is_data, null_if_missing(get("cells", col("at")))))
        .groupBy(
            "file_id", "at", "column_name", _infer_cell_type(col("cell")).alias("kind")
        )
        .agg(count_if(is_data & isnull("cell")).alias("nulls"))
    )
    position = (col("at") + 1).cast("long").alias("position")
    return cell_types.groupBy("file_id", position, "column_name").agg(
        find_common_type(col("kind")).alias("inferred_type"),
        F.sum("nulls").alias("null_count"),
    )


def find_common_type(type_name: Column) -> Column:
    """Aggregate type names to their narrowest common type, or null if there are none."""
    return (
        when(F.min(type_name).eqNullSafe(F.max(type_name)), F.min(type_name))
        .when(bool_and(type_name.isin("bigint", "double")), "double")
        .otherwise("string")
    )


def _infer_cell_type(cell: Column) -> Column:
    def parses_as(type_name: str) -> Column:
        return parse_cell(cell, type_name).isNotNull()

    # Signs, the decimal point and digits sort before ':', so most text skips the regex match.
    may_be_number = cell < ":"
    return (
        when(may_be_number & parses_as("bigint"), "bigint")
        .when(may_be_number & parses_as("double"), "double")
        .when((octet_length(cell) <= len("false")) & parses_as("boolean"), "boolean")
        .when(cell.isNotNull(), "string")
    )


def count_header_variants(
    splits: DataFrame, layout: CsvLayout = FEEDBACK_EXPORT_LAYOUT
) -> DataFrame:
    """Count the files using each header variant, as (header, column_name, is_loaded, files)."""
    header_mapping = arrays_zip(
        "header", layout.names(col("header")).alias("column_name")
    )
    return (
        with_header(splits)
        .select("file_id", inline(header_mapping))
        .withColumn("is_loaded", col("column_name").isin(layout.schema.names))
        .groupBy("header", "column_name", "is_loaded")
        .agg(count_distinct("file_id").alias("files"))
    )

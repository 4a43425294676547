"""Parse CSV file splits, each with its own header and encoding."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    create_map,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from cabinvoice import schemas
from cabinvoice.functions.cells import (
    extract_header,
    null_if_missing,
    parse_cell,
    split_cells,
    split_records,
)
from cabinvoice.functions.encodings import COMPRESSED, decode
from cabinvoice.functions.text import strip_lower
from cabinvoice.session import checkpoint_with_metrics, new_work_folder

log = logging.getLogger(__name__)

# Maps the labelling platform's header names to feedback table columns.
FEEDBACK_HEADER_ALIASES = {
    "_golden": "golden",
    "_channel": "channel",
    "_trust": "trust",
    "_country": "country",
    "airline_sentiment_gold": "sentiment_gold",
}

# Identify a record's source. Sorting by these columns restores the record order within a file.
LINEAGE_COLUMNS = ("file_id", "file_name", "start", "record")

HEADER_COLLISION = "header_collision"
MISSING_COLUMN = "missing_column"
WIDE_RECORD = "wide_record"
EMPTY_FILE = "empty"


def normalize_headers(
    header: Column, aliases: Mapping[str, str] | None = None
) -> Column:
    """Trim and lowercase each header name, then map aliases to their canonical names."""
    names = transform(header, strip_lower)
    if not aliases:
        return names
    alias_map = create_map(*[lit(name) for pair in aliases.items() for name in pair])
    return transform(
        names, lambda name: coalesce(try_element_at(alias_map, name), name)
    )


@dataclass(frozen=True)
class CsvLayout:
    """The mapping from a CSV delivery format to a table schema.

    `names` maps a file's header to column names. `refusal` validates those names and returns a
    rejection reason, or null if the file is accepted.
    """

    schema: StructType
    names: Callable[[Column], Column]
    refusal: Callable[[Column], Column]


def refuse_any_repeat(names: Column) -> Column:
    return when(size(array_distinct(names)) < size(names), HEADER_COLLISION)


def require_columns_once(required: Sequence[str]) -> Callable[[Column], Column]:
    """Return a validator that rejects missing or duplicate required columns and ignores others."""

    def validate_header(names: Column) -> Column:
        matched_names = F.filter(names, lambda name: name.isin(*required))
        has_missing_columns = size(array_distinct(matched_names)) < len(required)
        return when(has_missing_columns, MISSING_COLUMN).otherwise(
            refuse_any_repeat(matched_names)
        )

    return validate_header


FEEDBACK_EXPORT_LAYOUT = CsvLayout(
    schema=schemas.FEEDBACK_SCHEMA,
    names=lambda header: normalize_headers(header, FEEDBACK_HEADER_ALIASES),
    refusal=refuse_any_repeat,
)
LABELLED_TWEETS_LAYOUT = CsvLayout(
    schema=StructType(
        [schemas.GOLD_SCHEMA["text"], schemas.GOLD_SCHEMA["airline_sentiment_gold"]]
    ),
    names=lambda header: header,
    refusal=require_columns_once(["text", "airline_sentiment_gold"]),
)


def with_header(splits: DataFrame) -> DataFrame:
    """Decode each split into `_text` and add its first record as `header` (null if empty)."""
    return (
        splits.withColumn("_text", decode(col("content"), col("encoding")))
        .withColumn("header", extract_header(col("_text")))
        .withColumn("header", split_cells(col("header")))
        .drop("content")
    )


def missing_header_reason() -> Column:
    """Return the reason a file has no header, or null if it has one. Use after `with_header`."""
    return when(col("encoding") == COMPRESSED, COMPRESSED).when(
        isnull("header"), EMPTY_FILE
    )


def explode_records(decoded_splits: DataFrame) -> DataFrame:
    """Explode splits into one row per record, with its raw `cells` and its `record` index.

    The index restarts in each split, with the header at 0. An empty file yields one row in which
    both columns are null.
    """
    records = transform(split_records(col("_text")), split_cells)
    return decoded_splits.select(
        "*", posexplode_outer(records).alias("record", "cells")
    ).drop("_text")


def scan_records(splits: DataFrame) -> DataFrame:
    """Return (file_id, header, cells) for each data record with no more cells than its header.

    Cells are padded with nulls to the header's length, and missing-value markers become null.
    """
    cells = transform("header", lambda _, index: null_if_missing(get("cells", index)))
    return (
        explode_records(with_header(splits))
        .filter((col("record") > 0) & (size("cells") <= size("header")))
        .select("file_id", "header", cells.alias("cells"))
    )


@dataclass(frozen=True)
class ParsedRecords:
    """Parsed records with their lineage columns, rejection reason (`problem`) and typed values.

    Value columns are named by position, because a header could collide with a metadata column
    such as 'file_id'.
    """

    records: DataFrame
    names: Sequence[str]

    def staged(self) -> "ParsedRecords":
        """Stage the records in the shared directory, partitioned by `rejected`, to parse once."""
        spark = self.records.sparkSession
        staging_dir = new_work_folder(spark, "load")
        self.records.write.partitionBy("rejected").parquet(staging_dir)
        return ParsedRecords(
            spark.read.schema(self.records.schema).parquet(staging_dir), self.names
        )

    def accepted(self, *lineage_columns: str) -> DataFrame:
        """Return valid records with the requested LINEAGE_COLUMNS, then the layout's columns."""
        is_valid = (col("record") > 0) & ~col("rejected")
        value_columns = [
            col(f"_{index}").alias(name) for index, name in enumerate(self.names)
        ]
        return self.records.filter(is_valid).select(*lineage_columns, *value_columns)

    def problems(self) -> DataFrame:
        """Count rejected records by file and reason, as (file_id, file_name, problem, records)."""
        return (
            self.records.filter("rejected")
            .groupBy("file_id", "file_name", "problem")
            .agg(count_if(col("record") > 0).alias("records"))
        )


def report_problems(
    parsed: ParsedRecords, empty_files: DataFrame | None = None
) -> DataFrame:
    """Log the rejected file and record counts, and return `problems` plus any `empty_files`."""
    problems = parsed.problems()
    is_wide = col("problem") == WIDE_RECORD
    if empty_files is not None:
        problems = problems.union(empty_files.select("*", lit(EMPTY_FILE), lit(0)))
    problems, metrics = checkpoint_with_metrics(
        problems,
        files=count_if(~is_wide),
        records=F.sum(when(is_wide, col("records")).otherwise(0)),
    )
    if any(metrics.values()):
        log.warning(
            "Refused %(files)d files and left out %(records)d over-wide records",
            metrics,
        )
    return problems


def parse_records(splits: DataFrame, layout: CsvLayout) -> ParsedRecords:
    """Parse splits into the layout's schema, matching columns by header name.

    Unknown columns are dropped. Missing columns and cells that fail to parse become null.
    """
    target_names = lit(layout.schema.names)
    source_indices = transform(
        target_names, lambda name: array_position("names", name).cast("int") - 1
    )
    files = (
        with_header(splits)
        .withColumn("names", layout.names(col("header")))
        .select(
            "file_id",
            "file_name",
            "start",
            "_text",
            size("names").alias("width"),
            source_indices.alias("places"),
            coalesce(missing_header_reason(), layout.refusal(col("names"))).alias(
                "refusal"
            ),
        )
    )
    wide_record_reason = when(size("cells") > col("width"), WIDE_RECORD)
    aligned_records = explode_records(files).select(
        *LINEAGE_COLUMNS,
        coalesce("refusal", wide_record_reason).alias("problem"),
        transform("places", lambda index: null_if_missing(get("cells", index))).alias(
            "cells"
        ),
    )
    typed_columns = [
        parse_cell(col("cells")[index], field.dataType.simpleString()).alias(
            f"_{index}"
        )
        for index, field in enumerate(layout.schema)
    ]
    is_rejected = col("problem").isNotNull().alias("rejected")
    return ParsedRecords(
        aligned_records.select(
            *LINEAGE_COLUMNS, "problem", *typed_columns, is_rejected
        ),
        layout.schema.names,
    )

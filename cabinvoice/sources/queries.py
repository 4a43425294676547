"""Queries that read the source files and write the tables of a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabinvoice import schemas
from cabinvoice.functions import encodings
from cabinvoice.functions.records import to_json_record
from cabinvoice.operators.batches import split_into_batches
from cabinvoice.session import new_work_folder
from cabinvoice.sources import csv_audit, csv_records
from cabinvoice.sources.csv_tables import read_csv
from cabinvoice.sources.dataset import Dataset
from cabinvoice.sources.deliveries import (
    read_archive_splits,
    read_folder_splits,
    extract_archive,
)
from cabinvoice.sources.tables import CatalogTable, create_temp_table


def detect_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the character encoding of each export file."""
    encoding = encodings.detect_encoding(col("content")).alias("encoding")
    return (
        Dataset(spark, data_dir)
        .feedback_files()
        .select("file_id", "file_name", encoding)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled CSV files into one DataFrame, matching columns by header name."""
    schema = StructType(
        [field for field in schemas.GOLD_SCHEMA if field.name != "row_id"]
    )
    return read_csv(
        spark, extract_archive(Dataset(spark, data_dir).gold_files()), schema
    )


def csv_scan_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export records into cells, decoding each file with its own encoding."""
    splits_df = read_folder_splits(
        spark, extract_archive(Dataset(spark, data_dir).feedback_files())
    )
    return csv_records.scan_records(splits_df).drop("header")


def csv_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, column count and structural errors of each export file."""
    splits_df = read_archive_splits(Dataset(spark, data_dir).feedback_files())
    return csv_audit.profile_files(splits_df).drop("file_name", "encoding")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column names and types to detect schema drift between deliveries."""
    return csv_audit.infer_schemas(
        read_archive_splits(Dataset(spark, data_dir).feedback_files())
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header variant in the exports with the normalized column that it maps to."""
    return csv_audit.count_header_variants(
        read_archive_splits(Dataset(spark, data_dir).feedback_files())
    )


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the experts' updates into a catalog table in batches, creating the table if needed."""
    table = CatalogTable(
        spark, _make_unique_name("gold_updates"), new_work_folder(spark, "gold_updates")
    )
    for batch_df in split_into_batches(
        Dataset(spark, data_dir).gold_updates(), col("update_id")
    ):
        table.create_if_absent(schemas.GOLD_UPDATES_SCHEMA)
        table.append(batch_df)
    return table.read()


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feedback to a Parquet table in batches."""
    table = create_temp_table(spark, "feedback", schemas.FEEDBACK_SCHEMA)
    for batch_df in split_into_batches(
        Dataset(spark, data_dir).feedback(), col("judgement_id")
    ):
        table.append(batch_df)
    return table.read()


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet table with the labelled tweets."""
    table = create_temp_table(spark, "labelled_tweets")
    table.replace(Dataset(spark, data_dir).gold())
    return table.read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feedback as an external catalog table and read it by name."""
    table = CatalogTable(
        spark, _make_unique_name("feedback"), Dataset(spark, data_dir).path("feedback")
    )
    table.create_if_absent(schemas.FEEDBACK_SCHEMA)
    return table.read()


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each judgement's answer as a JSON object, keeping null fields."""
    record = to_json_record(
        "worker_id", "airline", "country", "airline_sentiment", "negativereason"
    )
    return (
        Dataset(spark, data_dir)
        .feedback()
        .select("judgement_id", record.alias("record"))
    )


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"

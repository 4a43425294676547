"""Ingest CSV exports of judgements into the feedback table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinvoice import schemas
from cabinvoice.operators.arrivals import deduplicate_new_rows
from cabinvoice.session import checkpoint
from cabinvoice.sources.csv_records import (
    FEEDBACK_EXPORT_LAYOUT,
    LINEAGE_COLUMNS,
    parse_records,
    report_problems,
)
from cabinvoice.sources.deliveries import read_folder_splits
from cabinvoice.sources.tables import Table


def ingest_feedback(
    spark: SparkSession, path: str, target: Table, encoding: str | None = None
) -> DataFrame:
    """Append all exports under `path` to the target table, creating it if needed.

    Not idempotent: reloading files duplicates their rows. Use `merge_new_judgements` to avoid this.
    Returns rejected files and records with too many cells as (file_id, file_name, problem, records).
    """
    parsed = parse_records(
        read_folder_splits(spark, path, encoding), FEEDBACK_EXPORT_LAYOUT
    ).staged()
    target.create_if_absent(schemas.FEEDBACK_SCHEMA)
    target.append(parsed.accepted())
    return report_problems(parsed)


def merge_new_judgements(
    spark: SparkSession,
    path: str,
    target: Table,
    unidentified: Table,
    encoding: str | None = None,
) -> DataFrame:
    """Insert judgements under `path` that are not in the target, and return them with file_id.

    Records are deduplicated by ID, keeping the first one in the file with the lowest file_id.
    Records without an ID go to `unidentified`, where they are matched on source file and values,
    preserving duplicates within a file. Both writes skip existing rows, so the job is idempotent
    and can be interrupted and rerun at any point.
    """
    parsed = parse_records(
        read_folder_splits(spark, path, encoding), FEEDBACK_EXPORT_LAYOUT
    ).staged()
    target.create_if_absent(schemas.FEEDBACK_SCHEMA)
    records_df = parsed.accepted(*LINEAGE_COLUMNS)
    has_id = col("judgement_id").isNotNull()
    new_df = deduplicate_new_rows(
        records_df.filter(has_id), target.read(), "judgement_id", LINEAGE_COLUMNS
    )
    inserts_df = checkpoint(new_df.select(*schemas.FEEDBACK_SCHEMA.names, "file_id"))
    target.append(inserts_df.drop("file_id"))

    missing_id_df = parsed.accepted("file_id", "file_name").filter(~has_id)
    unidentified.create_if_absent(missing_id_df.schema)
    unidentified.append(
        missing_id_df.exceptAll(unidentified.read().select(missing_id_df.columns))
    )
    report_problems(parsed)
    return inserts_df

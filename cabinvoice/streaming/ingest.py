"""Exactly-once streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabinvoice import schemas
from cabinvoice.sources.csv_records import (
    FEEDBACK_EXPORT_LAYOUT,
    parse_records,
    report_problems,
)
from cabinvoice.sources.deliveries import split_files, scan_files
from cabinvoice.sources.tables import ParquetTable
from cabinvoice.streaming.job import StreamJob
from cabinvoice.streaming.replay import create_file_stream_reader

_LOADED_SCHEMA = StructType(
    [schemas.DELIVERIES_SCHEMA["file_id"], *schemas.FEEDBACK_SCHEMA]
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FileIngest(StreamJob):
    """Append valid records to FOLDER/feedback and report rejected input in FOLDER/load_problems."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = ParquetTable(spark, f"{folder}/feedback", _LOADED_SCHEMA)
        self.table.create_if_absent(_LOADED_SCHEMA)
        self.problems = ParquetTable(spark, f"{folder}/load_problems")

    def watch(self, exports: str, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream of new files under `exports`. Files must be written atomically."""
        return scan_files(
            create_file_stream_reader(self.spark, _BINARY_FILE_SCHEMA, files_per_batch),
            exports,
        )

    def store(self, batch: DataFrame, number: int) -> None:
        parsed = parse_records(split_files(batch), FEEDBACK_EXPORT_LAYOUT).staged()
        self.table.append_once(parsed.accepted("file_id"), f"batch-{number}")
        self.problems.append_once(report_problems(parsed), f"batch-{number}")

    def read(self) -> DataFrame:
        return self.table.read()

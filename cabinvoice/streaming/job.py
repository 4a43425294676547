"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabinvoice.session import overridden


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under one folder.

    Spark may replay a micro-batch after a restart, so `store` must be idempotent: it keys its
    writes by batch number and reads its tables as they were before that batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def settings(self) -> Mapping[str, Any]:
        """Return the Spark config overrides that apply to this stream only."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, using its own state store."""
        return stream_df

    @abstractmethod
    def store(self, batch: DataFrame, number: int) -> None:
        """Write one micro-batch to the output tables. Batches are numbered from 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or availableNow if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(lambda batch, batch_id: self.store(batch, batch_id + 1))
            .trigger(**trigger)
        )
        # A streaming query clones the session at startup, so the overrides are only needed here.
        with overridden(self.spark, self.settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

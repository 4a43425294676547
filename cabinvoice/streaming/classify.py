"""Classify judged tweets as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabinvoice.functions.labels import match_flag
from cabinvoice.operators.arrivals import deduplicate_new_rows
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import checkpoint
from cabinvoice.sources.tables import ParquetTable
from cabinvoice.streaming.job import StreamJob

_SCORED_SCHEMA = """judgement_id long, tweet_id long, airline string, score double, sentiment string,
    agrees long"""


class FeedbackClassificationJob(StreamJob):
    """Appends each judgement exactly once to FOLDER/scored, with its tweet's predicted sentiment.

    Rows are deduplicated against the output table, which avoids unbounded streaming state.
    """

    columns = ("judgement_id", "tweet_id", "airline", "airline_sentiment", "text")

    def __init__(self, spark: SparkSession, folder: str, classifier: Classifier):
        super().__init__(spark, folder)
        self._classifier = classifier
        self._scored = ParquetTable(
            spark, f"{folder}/scored", StructType.fromDDL(_SCORED_SCHEMA)
        )
        self._scored.create_if_absent(self._scored.schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_new_rows(batch_df, self._scored.read(), "judgement_id")
        scored_df = self._classifier.classify(checkpoint(new_df)).withColumn(
            "agrees", match_flag(col("sentiment"), col("airline_sentiment"))
        )
        self._scored.append_once(
            scored_df.select(*self._scored.schema.names), f"batch-{batch_id}"
        )

    def read(self) -> DataFrame:
        return self._scored.read()

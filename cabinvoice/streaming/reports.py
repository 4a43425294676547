"""Streaming versions of the delay and complaint reports."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from cabinvoice.functions.delays import contains_keywords
from cabinvoice.functions.times import utc_hour
from cabinvoice.operators.ranking import rank_top_k
from cabinvoice.plans.complaints import count_reasons
from cabinvoice.session import checkpoint
from cabinvoice.settings import STATE_PARTITIONS
from cabinvoice.sources.keyed_table import KeyedTable
from cabinvoice.sources.tables import ParquetTable
from cabinvoice.streaming.job import StreamJob

_HOURLY_SCHEMA = (
    "hour_start timestamp, airline string, judgements long, delay_mentions long"
)
_RANKING_SCHEMA = "airline string, negativereason string, reason_count long, rank long"


class _CountingJob(StreamJob):
    """Base class for streaming counts.

    Rows are partially aggregated before the shuffle, so state stays small at any input rate.
    """

    def settings(self) -> Mapping[str, Any]:
        # Every state partition writes files in each batch, and with a cluster's usual shuffle
        # partition count most partitions would be empty.
        return {"spark.sql.shuffle.partitions": STATE_PARTITIONS.get(self.spark)}


class HourlyDelays(_CountingJob):
    """Count judgements and delay mentions per UTC hour and airline.

    Late-arriving rows update the counts for their event-time hour.
    """

    columns = ("judged_at", "airline", "text")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(_HOURLY_SCHEMA)
        self._hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["hour_start", "airline"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(col("judged_at").isNotNull())
            .groupBy(utc_hour(col("judged_at")).alias("hour_start"), "airline")
            .agg(
                count("*").alias("judgements"),
                count_if(contains_keywords(col("text"))).alias("delay_mentions"),
            )
        )

    def store(self, batch: DataFrame, number: int) -> None:
        # Materialize the batch: Spark commits its aggregation state only when the batch is
        # computed, and a replayed upsert would skip that.
        self._hours.upsert(checkpoint(batch), number)

    def read(self) -> DataFrame:
        return self._hours.read()


class TopReasons(_CountingJob):
    """Overwrite FOLDER/ranking with each airline's top `k` complaint reasons after every batch.

    The streaming state holds counts for all reasons, so one that leaves the top `k` can re-enter.
    """

    columns = ("airline", "airline_sentiment", "negativereason")
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, k: int = 5):
        super().__init__(spark, folder)
        self._k = k
        self._ranking = ParquetTable(
            spark, f"{folder}/ranking", StructType.fromDDL(_RANKING_SCHEMA)
        )
        self._ranking.create_if_absent(self._ranking.schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_reasons(stream_df)

    def store(self, batch: DataFrame, number: int) -> None:
        self._ranking.replace(rank_top_k(batch, ["airline"], "reason_count", self._k))

    def read(self) -> DataFrame:
        return self._ranking.read()

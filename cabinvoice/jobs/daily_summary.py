"""A per-day, per-airline summary, updated incrementally without rescanning earlier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.types import StructType

from cabinvoice.functions.delays import contains_keywords
from cabinvoice.functions.labels import is_complaint
from cabinvoice.functions.numbers import finite_or_null
from cabinvoice.functions.times import utc_day
from cabinvoice.sources.keyed_table import KeyedTable

_SUMMARY_SCHEMA = """day date, airline string, judgements long, negatives long, delay_mentions long,
    trust_sum double, trust_count long"""


def summarise(feedback: DataFrame) -> DataFrame:
    """Aggregate feedback into additive metrics by UTC judgement date and airline."""
    trust = finite_or_null(col("trust"))
    return feedback.groupBy(utc_day(col("judged_at")).alias("day"), "airline").agg(
        count("*").alias("judgements"),
        count_if(is_complaint()).alias("negatives"),
        count_if(contains_keywords(col("text"))).alias("delay_mentions"),
        F.sum(trust).alias("trust_sum"),
        count(trust).alias("trust_count"),
    )


class DailySummary:
    """The summary table stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(_SUMMARY_SCHEMA), ["day", "airline"]
        )

    def initialize(self, feedback: DataFrame) -> None:
        """Backfill the summary from historical feedback, unless already initialized."""
        self._table.initialize(summarise(feedback))

    def add(self, feedback: DataFrame, batch: int) -> None:
        """Merge new rows into the summary. Batch IDs increase from 1; replays are ignored."""
        if not self._table.has_version(batch):
            self._table.upsert(self._table.plus(summarise(feedback), batch), batch)

    def read(self) -> DataFrame:
        summary_df = self._table.read().withColumn(
            "avg_trust", try_divide("trust_sum", "trust_count")
        )
        return summary_df.drop("trust_sum", "trust_count")

"""Track classifier accuracy as experts insert, update and delete labelled tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide
from pyspark.sql.types import StructType

from cabinvoice.jobs.live_results import LiveResults, filter_active_results
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import checkpoint
from cabinvoice.sources.keyed_table import DELETED_COLUMN, KeyedTable
from cabinvoice.streaming.job import StreamJob

_LABEL_COLUMN = "airline_sentiment_gold"
_METRICS_SCHEMA = f"{_LABEL_COLUMN} string, row_count long, correct long"


class RunningAccuracy(StreamJob):
    """Maintains FOLDER/results and updates the metrics in FOLDER/figures from changed rows only."""

    def __init__(self, spark: SparkSession, folder: str, classifier: Classifier):
        super().__init__(spark, folder)
        self._results = LiveResults(spark, f"{folder}/results", classifier)
        self._figures = KeyedTable(
            spark,
            f"{folder}/figures",
            StructType.fromDDL(_METRICS_SCHEMA),
            [_LABEL_COLUMN],
        )

    def initialize(self, gold_df: DataFrame) -> None:
        """Score the initial labelled tweets, unless the tables are already initialized."""
        self._results.initialize(gold_df)
        self._figures.initialize(_count(self._results.table.read(before=1), sign=1))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = checkpoint(self._results.changes(batch_df, batch_id))
        self._results.table.upsert(changes_df, batch_id)

        previous_df = changes_df.filter(col("previous").isNotNull()).select(
            "previous.*"
        )
        deltas_df = _count(changes_df, sign=1).union(_count(previous_df, sign=-1))
        metrics_df = self._figures.plus(deltas_df, batch_id)
        self._figures.upsert(
            metrics_df.withColumn(DELETED_COLUMN, col("row_count") == 0), batch_id
        )

    def read(self) -> DataFrame:
        return self._figures.read().withColumn(
            "accuracy", try_divide("correct", "row_count")
        )


def _count(results_df: DataFrame, sign: int) -> DataFrame:
    return (
        filter_active_results(results_df)
        .groupBy(_LABEL_COLUMN)
        .agg(
            (count("*") * sign).alias("row_count"),
            (F.sum("accuracy_score") * sign).alias("correct"),
        )
    )

"""A results table kept in sync with inserts, updates and deletes of expert labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from cabinvoice import schemas
from cabinvoice.jobs.scoring import sentiment_results
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import checkpoint
from cabinvoice.sources.keyed_table import KeyedTable

# Each row records the last update applied to it. Withdrawn rows are kept as tombstones so that
# an older, late-arriving update cannot restore them.
_VERSION_COLUMNS = ("updated_at", "update_id", "withdrawn")
_STORED_SCHEMA = StructType(
    [
        *schemas.SENTIMENT_RESULTS_SCHEMA,
        *(schemas.GOLD_UPDATES_SCHEMA[name] for name in _VERSION_COLUMNS),
    ]
)


class LiveResults:
    """The results table at `path`. Conflicts resolve by latest updated_at, then highest update_id."""

    def __init__(self, spark: SparkSession, path: str, classifier: Classifier):
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ["row_id"])
        self._classifier = classifier

    def initialize(self, gold: DataFrame) -> None:
        """Score and store all labelled tweets, unless the table is already initialized."""
        null_version_cols = {
            name: lit(None).cast(_STORED_SCHEMA[name].dataType)
            for name in _VERSION_COLUMNS
        }
        self.table.initialize(
            sentiment_results(gold, self._classifier).withColumns(null_version_cols)
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, ignoring any that are stale or already applied."""
        version = (self.table.version() or 0) + 1
        self.table.upsert(self.changes(updates, version), version)

    def changes(self, updates: DataFrame, version: int) -> DataFrame:
        """Return the rows changed by a batch, rescored, with the replaced row in `previous`.

        Changes are computed against the table snapshot before `version`, so replaying a batch
        returns the same rows.
        """
        latest_update = F.max(
            struct(*_VERSION_COLUMNS, "text", "airline_sentiment_gold")
        ).alias("update")
        latest_df = checkpoint(
            updates.groupBy("row_id").agg(latest_update).select("row_id", "update.*")
        )
        stored_df = self.table.read(before=version, matching=latest_df.select("row_id"))
        is_newer = col("previous.update_id").isNull() | (
            struct("updated_at", "update_id")
            > struct("previous.updated_at", "previous.update_id")
        )
        previous_df = stored_df.select(
            "row_id", struct(*stored_df.columns).alias("previous")
        )
        changed_df = checkpoint(
            latest_df.join(previous_df, "row_id", "left").filter(is_newer)
        )
        return sentiment_results(
            changed_df, self._classifier, *_VERSION_COLUMNS, "previous"
        )

    def read(self) -> DataFrame:
        return filter_active_results(self.table.read())


def filter_active_results(stored_df: DataFrame) -> DataFrame:
    """Filter out withdrawn rows and select the result columns."""
    return stored_df.filter(~col("withdrawn").eqNullSafe(True)).select(
        *schemas.SENTIMENT_RESULTS_SCHEMA.names
    )

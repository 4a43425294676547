"""Streaming sessionization of annotator activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, try_divide, unix_micros
from pyspark.sql.types import StructType

from cabinvoice import schemas
from cabinvoice.functions.numbers import MILLION
from cabinvoice.functions.times import to_microseconds
from cabinvoice.operators.arrivals import deduplicate_new_rows
from cabinvoice.operators.sessions import merge_spans, aggregate_event_spans
from cabinvoice.session import checkpoint
from cabinvoice.sources.keyed_table import DELETED_COLUMN, KeyedTable
from cabinvoice.sources.tables import ParquetTable
from cabinvoice.streaming.job import StreamJob

_SESSION_KEY_COLUMNS = ["worker_id", "session_start"]
_SESSIONS_SCHEMA = (
    "worker_id long, session_start timestamp, session_end timestamp, events long"
)
_JUDGEMENT_ID_SCHEMA = StructType([schemas.FEEDBACK_SCHEMA["judgement_id"]])


class AnnotatorSessions(StreamJob):
    """Maintain annotator sessions in FOLDER/sessions. Inactivity longer than `gap` ends a session.

    A late-arriving judgement may extend a session or merge two; the result replaces the originals.
    FOLDER/counted stores the IDs of processed judgements so that duplicates are never counted.
    """

    columns = ("judgement_id", "worker_id", "judged_at")

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        schema = StructType.fromDDL(_SESSIONS_SCHEMA)
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            schema,
            _SESSION_KEY_COLUMNS,
            spread_by=["worker_id"],
        )
        self._counted = ParquetTable(spark, f"{folder}/counted", _JUDGEMENT_ID_SCHEMA)
        self._counted.create_if_absent(_JUDGEMENT_ID_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.columns).dropna()

    def store(self, batch: DataFrame, number: int) -> None:
        new_df = checkpoint(
            deduplicate_new_rows(batch, self._counted.read(), "judgement_id")
        )
        spans_df = aggregate_event_spans(new_df, "worker_id", "judged_at", self._gap)
        # Write sessions first: if a replayed batch's IDs are already recorded, so are its sessions.
        self._sessions.upsert(self._changes(spans_df, number), number)
        self._counted.append_once(new_df.select("judgement_id"), f"batch-{number}")

    def _changes(self, spans_df: DataFrame, number: int) -> DataFrame:
        merge_cutoff = unix_micros(F.min("session_start")) - to_microseconds(self._gap)
        active_workers_df = checkpoint(
            spans_df.groupBy("worker_id").agg(merge_cutoff.alias("reach"))
        )
        existing_df = self._sessions.read(
            before=number, matching=active_workers_df.select("worker_id")
        )
        is_merge_candidate = unix_micros("session_end") >= col("reach")
        existing_df = checkpoint(
            existing_df.join(active_workers_df, "worker_id")
            .filter(is_merge_candidate)
            .drop("reach")
        )
        merged_df = merge_spans(
            existing_df.unionByName(spans_df), "worker_id", self._gap
        )
        # Sessions only grow, so one with the same start and event count is unchanged.
        return (
            merged_df.join(
                existing_df.select(
                    *_SESSION_KEY_COLUMNS, col("events").alias("events_before")
                ),
                _SESSION_KEY_COLUMNS,
                "full",
            )
            .filter(~col("events").eqNullSafe(col("events_before")))
            .withColumn(DELETED_COLUMN, isnull("events"))
        )

    def read(self) -> DataFrame:
        duration_seconds = (
            unix_micros("session_end") - unix_micros("session_start")
        ) / MILLION
        sessions_df = self._sessions.read().withColumnRenamed("events", "judgements")
        return sessions_df.withColumn(
            "mean_gap_seconds", try_divide(duration_seconds, col("judgements") - 1)
        )

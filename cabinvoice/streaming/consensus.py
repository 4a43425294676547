"""Incrementally update the crowd consensus label of each tweet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct
from pyspark.sql.types import StructType

from cabinvoice.crowd.consensus import TALLY_COLUMNS, tally, add_consensus_columns
from cabinvoice.crowd.votes import get_latest_votes
from cabinvoice.session import checkpoint
from cabinvoice.sources.keyed_table import KeyedTable
from cabinvoice.streaming.job import StreamJob

_VOTE_KEY_COLUMNS = ["tweet_id", "worker_id"]
_VOTES_SCHEMA = (
    "tweet_id long, worker_id long, judgement_id long, answer int, weight long"
)
_VERDICTS_SCHEMA = ", ".join(
    ["tweet_id long, votes long, label string, confidence double"]
    + [f"{name} long" for name in TALLY_COLUMNS]
)


class LiveConsensus(StreamJob):
    """Maintains the FOLDER/votes and FOLDER/verdicts tables.

    Each consensus label is stored with its vote totals. A batch adds its votes to the totals and
    retracts the votes they supersede, so a tweet's full vote history is never re-aggregated.
    """

    columns = ("judgement_id", "tweet_id", "worker_id", "airline_sentiment", "trust")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._votes = KeyedTable(
            spark,
            f"{folder}/votes",
            StructType.fromDDL(_VOTES_SCHEMA),
            _VOTE_KEY_COLUMNS,
        )
        self._verdicts = KeyedTable(
            spark,
            f"{folder}/verdicts",
            StructType.fromDDL(_VERDICTS_SCHEMA),
            ["tweet_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(get_latest_votes(batch_df))
        existing_df = self._votes.read(
            before=batch_id, matching=incoming_df.select(*_VOTE_KEY_COLUMNS)
        )
        previous_df = existing_df.select(
            *_VOTE_KEY_COLUMNS, struct(*existing_df.columns).alias("previous")
        )
        is_newer = isnull("previous") | (
            col("judgement_id") > col("previous.judgement_id")
        )
        new_votes_df = checkpoint(
            incoming_df.join(previous_df, _VOTE_KEY_COLUMNS, "left").filter(is_newer)
        )
        self._votes.upsert(new_votes_df, batch_id)

        signed_votes = array(
            struct("answer", "weight", lit(1).alias("sign")),
            struct("previous.answer", "previous.weight", lit(-1).alias("sign")),
        )
        deltas_df = tally(
            new_votes_df.select("tweet_id", inline(signed_votes)), col("sign")
        )
        self._verdicts.upsert(
            add_consensus_columns(self._verdicts.plus(deltas_df, batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().drop(*TALLY_COLUMNS)

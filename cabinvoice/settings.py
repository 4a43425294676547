"""Performance tuning settings. None of them drops rows, and only TOPIC_BUCKETS affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Tables larger than this use a salted shuffle join instead of a broadcast join.
BROADCAST_BYTES = IntSetting("spark.cabinvoice.broadcastBytes", 32 * 1024 * 1024)

# Keys with more rows than this are sharded across multiple tasks.
ROWS_PER_SHARD = IntSetting("spark.cabinvoice.rowsPerShard", 200_000)

# Tweets with more voters than this are hot keys, whose voters are compared in blocks (panels).
PANEL_VOTERS = IntSetting("spark.cabinvoice.panelVoters", 200)

# CSV files larger than this are split at record boundaries and parsed in parallel.
CSV_PIECE_BYTES = IntSetting("spark.cabinvoice.csvPieceBytes", 8 * 1024 * 1024)

# Target number of rows per partition of a keyed table.
ROWS_PER_PART = IntSetting("spark.cabinvoice.rowsPerPart", 1_000_000)

# Number of feature hashing buckets for the topic model.
TOPIC_BUCKETS = IntSetting("spark.cabinvoice.topicBuckets", 1 << 16)

# Number of state partitions for streaming counts. An existing checkpoint keeps its initial value.
STATE_PARTITIONS = IntSetting("spark.cabinvoice.statePartitions", 4)

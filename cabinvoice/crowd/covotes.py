"""Skew-aware self-join that pairs annotators who voted on the same tweet.

Most tweets have only a few voters. The voters of a skewed tweet are hashed into buckets (the
`panels` column holds the bucket count), and each pair of buckets gets its own join key, so no
single task processes all of that tweet's pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from cabinvoice.operators.joins import LookupTable
from cabinvoice.settings import PANEL_VOTERS

PAIR_KEYS = ["worker_a", "worker_b"]


def find_skewed_tweets(votes: DataFrame) -> LookupTable:
    """Return a (tweet_id, panels) lookup of tweets whose voters need more than one bucket."""
    num_buckets = ceil(count("*") / PANEL_VOTERS.get(votes.sparkSession)).cast("int")
    skewed_tweets = (
        votes.groupBy("tweet_id")
        .agg(num_buckets.alias("panels"))
        .filter(col("panels") > 1)
    )
    return LookupTable(skewed_tweets, "tweet_id")


def build_vote_pairs(votes: DataFrame) -> DataFrame:
    """Return (tweet_id, worker_a, answer_a, worker_b, answer_b) with worker_a < worker_b."""
    skewed_tweets = find_skewed_tweets(votes)
    if skewed_tweets.table.isEmpty():
        return build_unskewed_vote_pairs(votes)
    num_buckets = coalesce("panels", lit(1))
    salted_votes = skewed_tweets.attach(votes).select(
        "tweet_id",
        "worker_id",
        "answer",
        pmod(F.hash("worker_id"), num_buckets),
        explode(sequence(lit(0), num_buckets - 1)),
    )
    left = salted_votes.toDF("tweet_id", "worker_a", "answer_a", "panel_a", "panel_b")
    right = salted_votes.toDF("tweet_id", "worker_b", "answer_b", "panel_b", "panel_a")
    # Set the partition count explicitly: AQE would size partitions by the small join input
    # rather than the large output.
    num_partitions = int(votes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["tweet_id", "panel_a", "panel_b"]
    return _join_vote_pairs(
        left.repartition(num_partitions, *join_keys),
        right.repartition(num_partitions, *join_keys),
        join_keys,
    )


def build_unskewed_vote_pairs(votes: DataFrame) -> DataFrame:
    """Like `build_vote_pairs`, without salting, for tweets known to fit in one bucket."""
    answers = votes.select("tweet_id", "worker_id", "answer")
    left, right = (
        answers.toDF("tweet_id", f"worker_{side}", f"answer_{side}") for side in "ab"
    )
    return _join_vote_pairs(left, right, ["tweet_id"])


def _join_vote_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(col("worker_a") < col("worker_b"))
        .select("tweet_id", "worker_a", "answer_a", "worker_b", "answer_b")
    )

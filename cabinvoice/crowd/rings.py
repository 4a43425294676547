"""Detection of collusion rings: groups of annotators whose near-identical answers suggest copying."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabinvoice.crowd.covotes import (
    PAIR_KEYS,
    build_vote_pairs,
    find_skewed_tweets,
    build_unskewed_vote_pairs,
)
from cabinvoice.crowd.votes import get_non_test_votes
from cabinvoice.operators.components import connected_components
from cabinvoice.operators.joins import LookupTable, salted_join
from cabinvoice.session import checkpoint
from cabinvoice.settings import PANEL_VOTERS

# Blocks with at most this many annotators are paired directly rather than split further.
_SMALL_BLOCK_SIZE = 16


def annotator_rings(
    feedback: DataFrame, min_shared: int = 20, min_percent: int = 95
) -> DataFrame:
    """Return (worker_id, ring_id, ring_size, links) for every annotator linked to another.

    Two annotators are linked if they share at least `min_shared` non-test tweets and agree on at
    least `min_percent` percent of them. A ring is a connected component of the link graph,
    identified by its smallest worker_id.
    """
    links = checkpoint(
        find_linked_pairs(
            checkpoint(get_non_test_votes(feedback)), min_shared, min_percent
        )
    )
    members = connected_components(links, *PAIR_KEYS).toDF("worker_id", "ring_id")
    ring_sizes = LookupTable(
        members.groupBy("ring_id").agg(count("*").alias("ring_size")), "ring_id"
    )
    degrees = (
        links.select(explode(array(*PAIR_KEYS)).alias("worker_id"))
        .groupBy("worker_id")
        .agg(count("*").alias("links"))
    )
    return ring_sizes.attach(members.join(degrees, "worker_id")).select(
        "worker_id", "ring_id", "ring_size", "links"
    )


def find_linked_pairs(votes: DataFrame, min_shared: int, min_percent: int) -> DataFrame:
    """Return the exact set of linked (worker_a, worker_b) pairs.

    All voters on an unskewed tweet are paired. On skewed tweets, only those pairs and the
    candidates from `find_skewed_candidate_pairs` are compared.
    """
    if min_shared < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "A link needs at least one shared tweet and 1 to 100 percent agreement"
        )
    eligible_workers = (
        votes.groupBy("worker_id").count().filter(col("count") >= min_shared)
    )
    votes = (
        LookupTable(eligible_workers, "worker_id", "count")
        .attach(votes, "inner")
        .drop("count")
    )
    skewed_tweets = find_skewed_tweets(votes)
    flagged_votes = skewed_tweets.attach(votes)
    vote_pairs = build_unskewed_vote_pairs(flagged_votes.filter(col("panels").isNull()))
    if not skewed_tweets.table.isEmpty():
        skewed_votes = checkpoint(flagged_votes.filter(col("panels").isNotNull()))
        skewed_candidates = find_skewed_candidate_pairs(
            skewed_votes, (min_shared * min_percent + 99) // 100
        )
        candidates = vote_pairs.select(*PAIR_KEYS).union(skewed_candidates).distinct()
        vote_pairs = vote_pairs.unionByName(
            _find_shared_tweets(candidates, skewed_votes)
        )
    shared = count("*")
    agreeing = count_if(col("answer_a") == col("answer_b"))
    is_link = (shared >= min_shared) & (agreeing * 100 >= shared * min_percent)
    return (
        vote_pairs.groupBy(*PAIR_KEYS)
        .agg(is_link.alias("is_link"))
        .filter("is_link")
        .select(*PAIR_KEYS)
    )


def find_skewed_candidate_pairs(skewed_votes: DataFrame, min_matches: int) -> DataFrame:
    """Return a superset of the pairs with at least `min_matches` matching votes on skewed tweets.

    Uses iterative prefix filtering. With all votes in one global order, a pair's first match must
    occur early enough to leave room for the remaining matches, so annotators are blocked on each
    vote in that prefix. Large blocks are split on the next matching vote as long as that does not
    increase the number of pairs.
    """
    worker_window = Window.partitionBy("worker_id").orderBy(desc("panels"), "tweet_id")
    vote_hash = xxhash64("tweet_id", "answer").alias("vote")
    remaining_votes = row_number().over(worker_window).alias("left")
    votes = checkpoint(skewed_votes.select("worker_id", remaining_votes, vote_hash))
    members = votes.filter(col("left") >= min_matches).withColumnRenamed(
        "vote", "block"
    )

    finalized_blocks = []
    for matches_needed in range(min_matches - 1, 0, -1):
        large_block_sizes = (
            members.groupBy("block").count().filter(col("count") > _SMALL_BLOCK_SIZE)
        )
        large_blocks = LookupTable(large_block_sizes, "block", "count")
        if large_blocks.table.isEmpty():
            break
        next_position = explode(sequence(lit(matches_needed), col("left") - 1))
        next_votes = large_blocks.attach(members, "inner").withColumn(
            "left", next_position
        )
        next_votes = checkpoint(next_votes.join(votes, ["worker_id", "left"]))
        sub_block_sizes = next_votes.groupBy("block", "count", "vote").agg(
            count("*").alias("size")
        )
        split_costs = sub_block_sizes.groupBy("block", "count").agg(
            F.sum(F.pow("size", 2)).alias("cost")
        )
        blocks_to_split = LookupTable(
            split_costs.filter(col("cost") <= F.pow("count", 2)), "block", "count"
        )
        finalized_blocks.append(
            blocks_to_split.attach(members)
            .filter(isnull("cost"))
            .select("block", "worker_id")
        )
        sub_block_key = xxhash64("block", "vote").alias("block")
        members = checkpoint(
            blocks_to_split.attach(next_votes, "inner").select(
                "worker_id", "left", sub_block_key
            )
        )

    blocks = reduce(
        DataFrame.union, finalized_blocks, members.select("block", "worker_id")
    )
    blocks_as_votes = checkpoint(
        blocks.toDF("tweet_id", "worker_id").withColumn("answer", lit(0))
    )
    return build_vote_pairs(blocks_as_votes).select(*PAIR_KEYS)


def _find_shared_tweets(pairs: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the tweets each pair has in common, probing from the annotator with fewer votes.

    `answer_a` and `answer_b` may be swapped relative to the workers. Long vote lists are hashed
    into buckets, and a salted join spreads buckets with many pairs across tasks.
    """
    vote_counts = votes.groupBy("worker_id").count()
    for worker_key in PAIR_KEYS:
        pairs = LookupTable(
            vote_counts.toDF(worker_key, f"{worker_key}_votes"), worker_key
        ).attach(pairs, "inner")
    a_has_fewer_votes = col("worker_a_votes") <= col("worker_b_votes")
    worker_a, worker_b = map(col, PAIR_KEYS)
    bucket_size = PANEL_VOTERS.get(votes.sparkSession)
    num_buckets = ceil(least("worker_a_votes", "worker_b_votes") / bucket_size)
    probe_worker = when(a_has_fewer_votes, worker_a).otherwise(worker_b).alias("walker")
    bucketed_pairs = pairs.withColumn(
        "stretch", explode(sequence(lit(0), num_buckets - 1))
    ).select(
        *PAIR_KEYS,
        struct(probe_worker, "stretch").alias("walk"),
        when(a_has_fewer_votes, worker_b).otherwise(worker_a).alias("partner"),
    )
    bucket = pmod(xxhash64("tweet_id"), ceil(col("count") / bucket_size)).alias(
        "stretch"
    )
    join_key = struct(col("worker_id").alias("walker"), bucket).alias("walk")
    votes_with_counts = LookupTable(vote_counts, "worker_id", "count").attach(votes)
    probe_votes = votes_with_counts.select(
        join_key, "tweet_id", col("answer").alias("answer_a")
    )
    partner_votes = votes.select("worker_id", "tweet_id", "answer").toDF(
        "partner", "tweet_id", "answer_b"
    )
    pairs_with_votes = salted_join(
        checkpoint(bucketed_pairs), probe_votes, "walk", "inner"
    )
    return pairs_with_votes.join(partner_votes, ["partner", "tweet_id"]).drop(
        "walk", "partner"
    )

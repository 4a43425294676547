"""Test the per-iteration cost of latent label inference. All votes are synthetic."""

import random

from cabinvoice import settings
from cabinvoice.crowd.latent import infer_latent_labels
from cabinvoice.functions.labels import LABELS
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_rows_equal, configured, create_feedback_df, rows


def create_random_votes_df(spark, voters_per_tweet):
    rng = random.Random(0)
    records = [
        {
            "tweet_id": tweet_id,
            "worker_id": worker_id,
            "airline_sentiment": rng.choice(LABELS),
        }
        for tweet_id, voter_count in enumerate(voters_per_tweet)
        for worker_id in rng.sample(range(20), voter_count)
    ]
    return create_feedback_df(spark, records)


def test_additional_iterations_do_not_shuffle_per_tweet_data(spark):
    feedback_df = create_random_votes_df(spark, [3] * 10_000)
    limits = {
        settings.BROADCAST_BYTES.key: 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, limits):
        assert (
            measure_shuffle_bytes(spark, lambda: infer_latent_labels(feedback_df))
            < 200 * 10_000
        )


def test_sharded_aggregation_preserves_labels_for_skewed_tweets(spark):
    feedback_df = create_random_votes_df(spark, [20, 15] + [3] * 50)
    unsharded_rows = rows(infer_latent_labels(feedback_df, iterations=2))
    with configured(spark, {settings.ROWS_PER_SHARD.key: 10}):
        assert_rows_equal(
            infer_latent_labels(feedback_df, iterations=2), unsharded_rows
        )

"""Test the crowd annotation analyses on synthetic votes."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit

from cabinvoice import settings
from cabinvoice.crowd import consensus, latent, rings
from tests.support import assert_rows_equal, create_feedback_df, create_df, rows

VOTES_SCHEMA = "tweet_id long, worker_id long, answer int"


def create_judgements_df(spark, judgements):
    columns = ("tweet_id", "worker_id", "airline_sentiment", "trust")
    return create_feedback_df(
        spark, [dict(zip(columns, judgement)) for judgement in judgements]
    )


def test_consensus_ranks_labels_by_weight_then_vote_count_then_alphabetically(spark):
    judgements = [
        *[(1, 1, "negative", 0.9), (1, 1, "positive", 0.6), (1, 1, "unsure", 1.0)],
        *[(1, 2, "neutral", 0.2), (1, 3, "neutral", 0.2)],
        *[(2, 1, "negative", 0.3), (2, 2, "positive", 0.1), (2, 3, "positive", 0.2)],
        *[(3, 1, "positive", None), (3, 2, "neutral", 1.5)],
    ]
    assert_rows_equal(
        consensus.tweet_consensus(create_judgements_df(spark, judgements)),
        [(1, 3, "positive", 0.6), (2, 3, "positive", 0.5), (3, 2, "neutral", None)],
    )


def test_confidence_stays_in_range_with_thousands_of_votes(spark):
    labels = ["negative", "neutral", "positive", "positive"]
    feedback_df = create_judgements_df(
        spark, [(1, worker_id, labels[worker_id % 4]) for worker_id in range(4000)]
    )
    [(_, vote_count, label, confidence)] = rows(
        latent.infer_latent_labels(feedback_df, iterations=2)
    )
    assert (vote_count, label) == (4000, "positive")
    assert 1 / 3 <= confidence <= 1


def test_linked_pairs_are_exact_across_skewed_and_regular_tweets(spark, configure):
    configure(settings.PANEL_VOTERS.key, 6)
    rng = random.Random(11)
    answers_by_tweet = [
        {
            worker_id: int(rng.random() < 0.15)
            for worker_id in rng.sample(range(40), voter_count)
        }
        for voter_count in [40, 38, 30, 25, 20, 15, 12, 10, 8] + [4] * 40
    ]
    agreement_counts = defaultdict(Counter)
    for answers in answers_by_tweet:
        for worker_a, worker_b in combinations(sorted(answers), 2):
            agreement_counts[worker_a, worker_b][
                answers[worker_a] == answers[worker_b]
            ] += 1
    expected = [
        pair
        for pair, n in agreement_counts.items()
        if n.total() >= 5 and n[True] >= 4 * n[False]
    ]
    votes = [
        (tweet_id, *vote)
        for tweet_id, answers in enumerate(answers_by_tweet)
        for vote in answers.items()
    ]
    assert len(expected) > 50
    assert_rows_equal(
        rings.find_linked_pairs(create_df(spark, VOTES_SCHEMA, votes), 5, 80), expected
    )


def test_linked_pairs_avoid_full_self_join_on_skewed_tweet(spark):
    """Generating every pair of these 100,000 voters would produce five billion rows."""
    skewed_df = spark.range(100_000).select(lit(0).cast("long"), "id", lit(1))
    colluding_votes = [
        (tweet_id, worker_id, 1) for tweet_id in range(1, 20) for worker_id in (7, 8)
    ]
    assert rows(
        rings.find_linked_pairs(
            create_df(spark, VOTES_SCHEMA, colluding_votes).union(skewed_df), 20, 95
        )
    ) == [(7, 8)]


def test_random_answers_produce_few_candidate_pairs(spark):
    answers = np.random.default_rng(0).integers(3, size=(2000, 20))
    answers[1:4] = answers[0]
    answers[2, 0], answers[3, 19] = (answers[0, [0, 19]] + 1) % 3
    votes = [
        (tweet_id, worker_id, int(answer))
        for (worker_id, tweet_id), answer in np.ndenumerate(answers)
    ]
    votes = create_df(spark, VOTES_SCHEMA, votes)
    candidates_df = rings.find_skewed_candidate_pairs(
        votes.withColumn("panels", lit(10)), 19
    )
    assert candidates_df.count() < 0.05 * 1_999_000
    assert_rows_equal(
        rings.find_linked_pairs(votes, 20, 95), [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3)]
    )

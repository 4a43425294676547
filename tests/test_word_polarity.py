"""Tests for fitting word polarities when most words are rare. All tweets are synthetic."""

from cabinvoice import schemas, settings
from cabinvoice.learning import word_polarity
from tests.support import assert_rows_equal, configured, create_df, get_physical_plan


def test_rare_words_do_not_cause_tweet_shuffle_per_iteration(spark, monkeypatch):
    labelled_words = [("roomy", "positive"), ("cramped", "negative")] * 490
    tweets = [
        (n, f"{word} seat{n}", label) for n, (word, label) in enumerate(labelled_words)
    ]
    original_products = word_polarity._products
    plans = []

    def capture_products_plan(occurrences, words):
        plans.append(
            get_physical_plan(result_df := original_products(occurrences, words))
        )
        return result_df

    monkeypatch.setattr(word_polarity, "_products", capture_products_plan)
    with configured(spark, {settings.BROADCAST_BYTES.key: 1000}):
        polarity_df = word_polarity.learn_word_polarity(
            create_df(spark, schemas.GOLD_SCHEMA, tweets)
        )
    assert plans and not any("_shard" in plan for plan in plans)
    assert_rows_equal(
        polarity_df, [("roomy", 490, 0.98, 0.0), ("cramped", 490, -0.98, 0.0)]
    )

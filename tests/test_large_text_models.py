"""Test text models whose vocabulary is too large to broadcast. All tweets are synthetic."""

from cabinvoice import settings
from cabinvoice.learning import text_model
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_rows_equal, configured, create_feedback_df, rows

TEXTS = [
    " ".join(f"w{n * 7 % 11 + offset}" for offset in range(80)) + f" r{n}"
    for n in range(2000)
]


def assert_scores_with_bounded_shuffle(spark, model):
    tweets_df = create_feedback_df(
        spark, [{"text": text} for text in [*TEXTS, None, "new"]]
    ).select("text")
    predictions = []
    with configured(spark, {settings.BROADCAST_BYTES.key: 200_000}):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            shuffle_bytes = measure_shuffle_bytes(
                spark, lambda: predictions.extend(rows(model.predict(tweets_df)))
            )
    assert shuffle_bytes < 1200 * len(TEXTS)
    assert_rows_equal(model.predict(tweets_df), predictions)


def test_reason_model_does_not_shuffle_common_terms(spark):
    records = [
        {
            "airline_sentiment": "negative",
            "negativereason": f"reason {n % 20}",
            "text": text,
        }
        for n, text in enumerate(TEXTS)
    ]
    assert_scores_with_bounded_shuffle(
        spark, text_model.train_reasons(create_feedback_df(spark, records))
    )


def test_reloaded_sentiment_model_does_not_shuffle_common_terms(spark, tmp_path):
    labels = ("negative", "neutral", "positive")
    model_path = str(tmp_path / "model")
    records = [
        {"airline_sentiment": labels[n % 3], "text": text}
        for n, text in enumerate(TEXTS)
    ]
    text_model.train_sentiment(create_feedback_df(spark, records)).save(model_path)
    assert_scores_with_bounded_shuffle(
        spark, text_model.TextModel.load(spark, model_path)
    )


def test_shuffle_per_tweet_stays_bounded_when_predictions_exceed_broadcast_limit(
    spark, configure
):
    examples = [("lovely crew", "positive"), ("awful crew", "negative")]
    feedback_df = create_feedback_df(
        spark, [{"text": t, "airline_sentiment": s} for t, s in examples]
    )
    model = text_model.train_sentiment(feedback_df)
    configure(settings.BROADCAST_BYTES.key, 1_000_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def measure_bytes_per_tweet(tweet_count):
        text_expr = "concat(if(id % 2 = 0, 'lovely ', 'awful '), id) AS text"
        tweets_df = spark.range(tweet_count).selectExpr("id", text_expr)
        predictions = []
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: predictions.extend(rows(model.predict(tweets_df)))
        )
        expected = [(n, examples[n % 2][1]) for n in range(tweet_count)]
        assert sorted((n, predicted) for n, _, predicted, _ in predictions) == expected
        return shuffle_bytes / tweet_count

    assert measure_bytes_per_tweet(5_000) < 100
    assert measure_bytes_per_tweet(50_000) < 100

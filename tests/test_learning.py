"""Tests for the ML models on small or degenerate inputs. All tweets are synthetic."""

import pytest

from cabinvoice import schemas
from cabinvoice.learning import segments, text_model, topics, word_polarity
from cabinvoice.sentiment.classifier import Classifier
from tests.support import assert_rows_equal, create_feedback_df, create_df, rows


def test_predictions_match_after_save_and_load(spark, tmp_path):
    examples = [
        ("lovely crew", "positive"),
        ("awful crew", "negative"),
        ("😡", "negative"),
    ]
    feedback_df = create_feedback_df(
        spark, [{"text": t, "airline_sentiment": s} for t, s in examples]
    )
    tweets_df = create_df(
        spark, "text string", [("so LOVELY",), ("awful 😡",), ("",), (None,)]
    )
    model = text_model.train_sentiment(feedback_df)
    model.save(str(tmp_path / "model"))
    predictions = rows(model.predict(tweets_df))
    assert [row[1] for row in predictions[:2]] == ["positive", "negative"]
    loaded_model = text_model.TextModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(loaded_model.predict(tweets_df), predictions)


def test_train_reasons_raises_without_examples(spark):
    with pytest.raises(ValueError, match="no examples"):
        text_model.train_reasons(
            create_feedback_df(spark, [{"airline_sentiment": "negative"}])
        )


def test_empty_training_set_gives_uniform_sentiment_probabilities(spark):
    model = text_model.train_sentiment(create_feedback_df(spark, []))
    predictions_df = model.predict(
        create_df(spark, "text string", [("lovely",), (None,)])
    )
    assert_rows_equal(
        predictions_df, [("lovely", "neutral", 1 / 3), (None, "neutral", 1 / 3)]
    )


def test_reason_model_supports_high_cardinality_labels(spark):
    records = [
        {
            "airline_sentiment": "negative",
            "negativereason": f"reason {n}",
            "text": f"my fault{n}",
        }
        for n in range(150)
    ]
    feedback_df = create_feedback_df(spark, records * 3)
    model = text_model.train_reasons(feedback_df)
    assert text_model.evaluate(model, feedback_df, "negativereason")[1] == 1


def test_classifier_predicts_labels_with_learned_lexicon(spark):
    tweets = [("roomy seat", "positive"), ("cramped seat", "negative")] * 10
    gold_df = create_df(
        spark, schemas.GOLD_SCHEMA, [(n, *tweet) for n, tweet in enumerate(tweets)]
    )
    lexicon = word_polarity.to_lexicon(word_polarity.learn_word_polarity(gold_df))
    classified_df = Classifier(lexicon).classify(gold_df)
    assert_rows_equal(classified_df.select("text", "sentiment"), tweets)


@pytest.mark.parametrize("trusts", [[0.5], [0.1, 0.9], [0.0, 1e-9, 2e-9, 1.0]])
def test_few_distinct_feature_vectors_get_separate_segments(spark, trusts):
    records = [
        {"worker_id": worker_id, "airline_sentiment": "neutral", "trust": trust}
        for worker_id, trust in enumerate(trusts * 3)
    ]
    segments_df = segments.annotator_segments(
        create_feedback_df(spark, records)
    ).select("mean_trust", "segment")
    assert sorted(segment for _, segment in set(rows(segments_df))) == list(
        range(len(trusts))
    )


def test_topics_separate_unrelated_complaints(spark):
    text_by_airline = {"Alder": "suitcase missing carousel", "Birch": "soup cold menu"}
    records = [
        {
            "airline": airline,
            "airline_sentiment": "negative",
            "text": f"@{airline} the {text} {n}",
        }
        for airline, text in text_by_airline.items()
        for n in range(30)
    ]
    topics_df = topics.complaint_topics(
        create_feedback_df(spark, records), topics=2, shown_words=3
    )
    actual = [
        (airline, sorted(words), share)
        for _, words, airline, _, share in rows(topics_df)
    ]
    assert_rows_equal(
        actual, [(a, sorted(text.split()), 1.0) for a, text in text_by_airline.items()]
    )


def test_topic_vocabulary_includes_rare_words(spark):
    texts = [f"suitcase missing {n}" for n in range(1998)] + ["hovercraft", "so 1 2"]
    feedback_df = create_feedback_df(
        spark, [{"airline_sentiment": "negative", "text": t} for t in texts]
    )
    topic_rows = rows(topics.complaint_topics(feedback_df, topics=2, rounds=3))
    assert [
        complaint_count
        for topic, _, _, complaint_count, _ in topic_rows
        if topic is None
    ] == [1]
    assert any("hovercraft" in (words or []) for _, words, *_ in topic_rows)

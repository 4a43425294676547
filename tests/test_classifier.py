"""Test the lexicon and classifier against hand-computed results. All tweets are synthetic."""

import hashlib

import pytest

from cabinvoice import schemas
from cabinvoice.functions.rules import Phrases
from cabinvoice.sentiment import evaluation
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.sentiment.lexicon import build_dataset_lexicon
from cabinvoice.sources.dataset import Dataset
from tests.support import assert_rows_equal, create_df, rows

# (text, score, hits, label, label with emoji scoring enabled)
WORKED_EXAMPLES = [
    ("Great flight, thank you!", 1.75, 3, "positive", "positive"),
    ("Delayed AGAIN http://t.example/good", -1.0, 1, "negative", "negative"),
    ("Thank you, still waiting", 0.0, 2, "neutral", "neutral"),
    ("so helpful", -1.0, 1, "negative", "negative"),
    ("dissatisfied", 1.0, 1, "positive", "positive"),
    ("on-hold, on\thold, on  hold", 0.0, 0, "neutral", "neutral"),
    ("I cannot board", -0.625, 1, "negative", "negative"),
    ("good good bad", 0.375, 3, "positive", "positive"),
    ("fine nice poor", 0.0, 3, "neutral", "neutral"),
    ("lost luggage", -1.5, 2, "negative", "negative"),
    ("loved the flights", 0.625, 2, "positive", "positive"),
    ("x " * 20_000 + "good", 0.5, 1, "positive", "positive"),
    ("😡😡", 0.0, 0, "neutral", "negative"),
    ("good 😭", 0.5, 1, "positive", "negative"),
    ("👍 😡😡", 0.0, 0, "neutral", "neutral"),
    ("", 0.0, 0, "neutral", "neutral"),
    (None, 0.0, 0, "neutral", "neutral"),
]


@pytest.fixture
def tweets(spark):
    return create_df(spark, "text string", [case[:1] for case in WORKED_EXAMPLES * 2])


def test_lexicon_resolves_words_by_part_of_speech_then_form_then_sense(spark, odd_data):
    entries = {
        word: entry
        for word, *entry in rows(build_dataset_lexicon(Dataset(spark, odd_data)))
    }
    assert entries["good"] == ["good", "n", 0.5]
    assert entries["goodest"] == ["good", "a", 0.75]
    assert entries["great"] == ["great", "a", 0.75]
    assert entries["loving"] == ["love", "v", 0.625]
    assert entries["worst"] == ["bad", "a", -0.625]
    assert entries["leaves"] == ["leaf", "n", 0.125]
    assert not {"buses", "gate", "nots", "flightss"} & entries.keys()


def test_scores_each_row_independently(classifier, tweets):
    result_df = classifier.classify(tweets).select("text", "score", "hits", "sentiment")
    assert_rows_equal(result_df, [case[:4] for case in WORKED_EXAMPLES * 2])


def test_scores_emoji_when_enabled(spark, odd_data, tweets):
    result_df = Classifier.of(Dataset(spark, odd_data), use_emoji=True).classify(tweets)
    assert_rows_equal(
        result_df.select("text", "sentiment"),
        [(case[0], case[4]) for case in WORKED_EXAMPLES * 2],
    )


def test_supports_custom_lexicon_and_phrases(spark):
    lexicon_df = create_df(spark, "word string, score double", [("legroom", 0.25)])
    custom_classifier = Classifier(
        lexicon_df, Phrases(negative=["middle seat"], positive=[])
    )
    tweets_df = create_df(
        spark, "id int, text string", [(1, "Legroom, thank you"), (2, "A middle seat")]
    )
    assert_rows_equal(
        custom_classifier.score(tweets_df).select("id", "score"), [(1, 0.25), (2, -1.0)]
    )


def test_sampled_accuracy_approximates_true_accuracy(spark, classifier):
    texts = ["good"] * 2000 + ["bad"] * 1000
    gold_df = create_df(
        spark,
        schemas.GOLD_SCHEMA,
        [(n, text, "positive") for n, text in enumerate(texts)],
    )
    [(row_count, sample_size, accuracy)] = rows(
        evaluation.sampled_accuracy(gold_df, classifier, size=1000)
    )
    assert row_count == 3000
    assert 900 < sample_size < 1100
    assert accuracy == pytest.approx(2 / 3, abs=0.05)


def test_texts_with_md5_collision_are_scored_separately(spark):
    # A published MD5 collision between two printable strings.
    collision_template = (
        "TEXTCOLLBYfGiJUETHQ4h{}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    )
    texts = [collision_template.format(letter) for letter in "AE"]
    assert len({hashlib.md5(text.encode()).digest() for text in texts}) == 1
    lexicon_df = create_df(
        spark, "word string, score double", [(text.lower(), 0.5) for text in texts]
    )
    result_df = Classifier(lexicon_df).classify(
        create_df(spark, "text string", zip(texts))
    )
    assert rows(result_df.select("score", "hits")) == [(0.5, 1)] * 2


def test_salted_path_scans_input_only_twice(spark, classifier, tight_limits):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    tweets_df = create_df(spark, "text string", [("good",)] * 50 + [("bad",)]).coalesce(
        1
    )
    assert (
        len(
            rows(
                classifier.classify(tweets_df.mapInArrow(count_scans, tweets_df.schema))
            )
        )
        == 51
    )
    assert scan_count.value == 2

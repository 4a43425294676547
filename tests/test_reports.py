"""Tests that check reports against manually computed results and inspect their physical plans."""

import re

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from cabinvoice import schemas
from cabinvoice.catalog import get_all_queries
from cabinvoice.plans import complaints, delays, drilldown, estimates, results, trust
from tests.support import (
    assert_rows_equal,
    create_feedback_df,
    create_df,
    get_physical_plan,
    rows,
)

COMPLAINT = {"airline_sentiment": "negative"}


@pytest.fixture
def countries(spark):
    counts = [
        ("USA", "Late", 3),
        ("USA", "Bags", 1),
        (" USA", "Bags", 2),
        ("GBR ", "Crew", 1),
        ("IND", None, 2),
        ("IND", "Late", 1),
        ("CAN", "Late", 1),
        ("CAN", "Bags", 1),
        ("unknown", "Late", 5),
        ("country", "Late", 1),
        (None, "Late", 2),
    ]
    records = [
        {"country": c, "negativereason": r}
        for c, r, count in counts
        for _ in range(count)
    ]
    return create_feedback_df(spark, [COMPLAINT | record for record in records])


def test_padded_country_is_grouped_separately_but_uses_reason_of_trimmed_key(countries):
    assert_rows_equal(
        complaints.country_complaints(countries),
        [
            ("USA", 4, 33.33, "Late"),
            ("IND", 3, 25.0, "N/A"),
            ("CAN", 2, 16.67, "Bags"),
            ("USA", 2, 16.67, "Late"),
            ("GBR", 1, 8.33, "N/A"),
        ],
        ordered=True,
    )


def test_normalize_keys_merges_padded_countries(countries):
    assert_rows_equal(
        complaints.country_complaints(countries, normalize_keys=True),
        [
            ("USA", 6, 50.0, "Bags"),
            ("IND", 3, 25.0, "N/A"),
            ("CAN", 2, 16.67, "Bags"),
            ("GBR", 1, 8.33, "Crew"),
        ],
        ordered=True,
    )


def test_sentiment_distribution_pivots_and_zero_fills_requested_sentiments(spark):
    judgements = [
        ("B", "negative"),
        ("A", "neutral"),
        ("A", "positive"),
        (None, "neutral"),
    ]
    feedback_df = create_feedback_df(
        spark, [{"airline": a, "airline_sentiment": s} for a, s in judgements]
    )
    pivot_df = complaints.sentiment_distribution(
        feedback_df, ["negative", "neutral", "positive"]
    )
    assert pivot_df.columns == [
        "airline",
        "negative",
        "neutral",
        "positive",
        "position",
    ]
    assert_rows_equal(
        pivot_df, [("B", 1, 0, 0, 1), ("A", 0, 1, 1, 2), (None, 0, 1, 0, 3)]
    )


def test_trust_by_channel_interpolates_median_and_rounds_half_up(spark):
    trust_scores = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", 10.0),
        ("b", 0.285),
        ("c", float("nan")),
    ]
    feedback_df = create_feedback_df(
        spark, [{"channel": c, "trust": t} for c, t in trust_scores]
    )
    assert rows(trust.trust_by_channel(feedback_df)) == [
        ("a", 4.0, 2.5),
        ("b", 0.29, 0.29),
    ]


@pytest.mark.parametrize(
    ("right", "wrong", "expected"),
    [(1, 31, (3.12, "3.12%")), (23, 17, (57.5, "57.50%")), (0, 0, (0.0, "0.00%"))],
)
def test_accuracy_rounds_half_to_even(spark, right, wrong, expected):
    gold_labels = ["neutral"] * right + [None] * wrong
    records = [
        (row_id, "", "neutral", gold_label)
        for row_id, gold_label in enumerate(gold_labels)
    ]
    accuracy_df = results.overall_accuracy(
        create_df(spark, schemas.SENTIMENT_RESULTS_SCHEMA, records)
    )
    assert rows(accuracy_df) == [(right + wrong, right, *expected)]


@pytest.mark.parametrize("phrase", ["' OR '1'='1", "100%_", ".*", "\\E(", "$0"])
def test_sql_parameters_are_treated_as_literals(spark, phrase):
    texts = [f"x{phrase.lower()}x", "100 percent of anything else", None]
    feedback_df = create_feedback_df(
        spark, [COMPLAINT | {"text": text} for text in texts]
    )
    params = {"sentiment": "negative", "phrase": phrase, "min_count": 1}
    result_df = drilldown.run_sql(feedback_df, drilldown.PHRASE_BY_COUNTRY_SQL, params)
    assert rows(result_df) == [(None, None, 1, 1.0)]


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    def emit_every_nth_row(word: str, n: int):
        return when(col("id") % n == 0, word)

    word_cols = [
        concat(lit("w"), "id"),
        emit_every_nth_row("often", 85),
        emit_every_nth_row("seldom", 200),
    ]
    feedback_df = spark.range(34_000, numPartitions=6).select(
        lit("negative").alias("airline_sentiment"),
        concat_ws(" ", *word_cols).alias("text"),
    )
    [(word, occurrences, total)] = rows(
        estimates.estimate_frequent_words(feedback_df, one_in=100)
    )
    assert (word, total) == ("often", 34_570)
    assert abs(occurrences - 400) <= total / 200


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    plan = get_physical_plan(
        get_all_queries()["top_negative_reasons"](spark, str(data_root / "sf0.001"))
    )
    assert "EqualTo(airline_sentiment,negative)" in plan
    assert (
        "struct<airline_sentiment:string,negativereason:string,airline:string>" in plan
    )
    assert "WindowGroupLimit" in plan


def test_scoring_cleans_text_once_without_python_udfs_or_shuffling_text(
    spark, data_root, classifier
):
    gold_df = spark.read.parquet(str(data_root / "sf0.001" / "gold.parquet"))
    plan = get_physical_plan(classifier.score(gold_df.select("row_id", "text")))
    [shuffle_input] = re.findall(r"\) Exchange\nInput.*", plan)
    assert "text" not in shuffle_input and "word#" not in shuffle_input
    assert plan.count("https?://") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


@pytest.fixture
def cancellations(spark):
    texts = ["CANCELLED again", "canceled", "late", None]
    return create_feedback_df(
        spark, [{"airline": "Alder", "country": "NOR", "text": t} for t in texts]
    )


def test_delay_reports_accept_custom_regex(cancellations):
    kwargs = {"feedback": cancellations, "pattern": "cancell?ed"}
    assert rows(delays.delays_by_airline(**kwargs)) == [("Alder", 2)]
    assert rows(delays.delays_by_location(**kwargs)) == [("NOR", 2)]
    assert rows(delays.delays_total(**kwargs)) == [(2,)]


def test_delay_reports_match_keywords_case_insensitively(cancellations):
    args = cancellations, ["Cancelled"]
    assert rows(delays.delays_total(*args)) == [(1,)]
    assert rows(delays.audit_keywords(*args)) == [("cancelled", 1, 1, 0)]
    assert rows(delays.delay_mentions(*args).select("keywords")) == [(["cancelled"],)]
    with pytest.raises(TypeError, match="pattern"):
        delays.delays_total(cancellations, "delay|late")

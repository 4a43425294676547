"""Checking the phrase rules against the experts, and finding phrases worth adding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    contains,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    size,
    transform_values,
    try_divide,
    when,
    zip_with,
)

from cabinvoice.functions.labels import NEGATIVE, POSITIVE, is_label
from cabinvoice.functions.rules import Phrases
from cabinvoice.functions.text import clean_text, contains_any
from cabinvoice.sentiment.classifier import with_tokens
from cabinvoice.sentiment.evaluation import GOLD_LABEL_COLUMN


def audit_phrases(gold: DataFrame, phrases: Phrases = Phrases()) -> DataFrame:
    """Per phrase: how often it fires, how often alone in its list, and how often experts agree."""
    lists = create_map(
        lit(NEGATIVE),
        _string_array_literal(phrases.negative),
        lit(POSITIVE),
        _string_array_literal(phrases.positive),
    )
    fired = transform_values(
        lists,
        lambda _, listed: F.filter(listed, lambda phrase: contains("cleaned", phrase)),
    )
    counts = (
        gold.filter(is_label(GOLD_LABEL_COLUMN))
        .select(GOLD_LABEL_COLUMN, clean_text(col("text")).alias("cleaned"))
        .select(GOLD_LABEL_COLUMN, explode(fired).alias("polarity", "fired"))
        .withColumn("phrase", explode("fired"))
        .groupBy("phrase", "polarity")
        .agg(
            count("*").alias("matches"),
            count_if(size("fired") == 1).alias("sole_matches"),
            count_if(col(GOLD_LABEL_COLUMN) == col("polarity")).alias("agreeing"),
        )
    )
    return (
        gold.sparkSession.tvf.explode(lists)
        .select(explode("value").alias("phrase"), col("key").alias("polarity"))
        .join(counts, ["phrase", "polarity"], "left")
        .fillna(0)
        .withColumn("precision", try_divide("agreeing", "matches"))
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(sorted(set(values))).cast("array<string>")


def candidate_phrases(
    gold: DataFrame,
    phrases: Phrases = Phrases(),
    min_rows: int = 10,
    min_percent: int = 80,
) -> DataFrame:
    """Runs of two or three words that mostly come with one polarity and that no rule covers."""
    counts = (
        with_tokens(
            gold.filter(is_label(GOLD_LABEL_COLUMN)).select(GOLD_LABEL_COLUMN, "text")
        )
        .withColumn("pairs", _extend_ngrams("tokens", to=2))
        .withColumn(
            "phrase", explode(array_union("pairs", _extend_ngrams("pairs", to=3)))
        )
        .select(GOLD_LABEL_COLUMN, "phrase")
        .dropna()
        .groupBy("phrase")
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(col(GOLD_LABEL_COLUMN) == side).alias(side)
                for side in (NEGATIVE, POSITIVE)
            ],
        )
    )
    row_count = col("row_count")
    agreeing = greatest(NEGATIVE, POSITIVE)
    is_telling = (row_count >= min_rows) & (agreeing * 100 >= row_count * min_percent)
    is_covered = contains_any("phrase", [*phrases.negative, *phrases.positive])
    # As one condition, the test for covered phrases stays above the aggregation, on few rows.
    return counts.filter(when(is_telling, ~is_covered)).select(
        "phrase",
        when(col(NEGATIVE) == agreeing, NEGATIVE).otherwise(POSITIVE).alias("polarity"),
        row_count,
        agreeing.alias("agreeing"),
        (agreeing / row_count).alias("precision"),
    )


def _extend_ngrams(runs: str, to: int) -> Column:
    """Lengthen every run of words by the token after it; null where the text ends first."""
    following = F.slice("tokens", to, size("tokens"))
    return zip_with(runs, following, lambda run, word: concat(run, lit(" "), word))

"""Reports on judgements whose tweet mentions a delay, regardless of sentiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cabinvoice.functions.delays import (
    DELAY_KEYWORDS,
    normalize_keywords,
    extract_keyword_occurrences,
    contains_keywords,
    contains_whole_word,
)
from cabinvoice.functions.labels import is_complaint
from cabinvoice.functions.numbers import total
from cabinvoice.operators.ranking import order_by_count_desc
from cabinvoice.session import checkpoint

# Keywords are matched literally. A regular expression passed as `pattern` overrides them.
Keywords = Sequence[str]


def filter_delay_mentions(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS, pattern: str | None = None
) -> DataFrame:
    return feedback.filter(contains_keywords(col("text"), keywords, pattern))


def delays_by_airline(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS, pattern: str | None = None
) -> DataFrame:
    """Count delay mentions per airline, sorted by count descending."""
    return _count_by_airline(
        filter_delay_mentions(feedback, keywords, pattern), count("*")
    )


def delays_by_location(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS, pattern: str | None = None
) -> DataFrame:
    """Count delay mentions per location (the annotator's country), sorted by count descending."""
    return _count_by_location(
        filter_delay_mentions(feedback, keywords, pattern), count("*")
    )


def delays_total(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS, pattern: str | None = None
) -> DataFrame:
    """Return a single row with the number of delay mentions as total_delays."""
    return _count_total(filter_delay_mentions(feedback, keywords, pattern), count("*"))


def build_delay_reports(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS, pattern: str | None = None
) -> dict[str, DataFrame]:
    """Build the airline, location and total reports in a single scan, keyed by report name."""
    mentions = filter_delay_mentions(feedback, keywords, pattern)
    counts = checkpoint(mentions.groupBy("airline", "country").count())
    return {
        "delays_by_airline": _count_by_airline(counts, total("count")),
        "delays_by_location": _count_by_location(counts, total("count")),
        "delays_total": _count_total(counts, total("count")),
    }


def _count_by_airline(df: DataFrame, count_expr: Column) -> DataFrame:
    counts = df.groupBy("airline").agg(count_expr.alias("count"))
    return counts.orderBy(order_by_count_desc("count", "airline"))


def _count_by_location(df: DataFrame, count_expr: Column) -> DataFrame:
    counts = df.groupBy(col("country").alias("location")).agg(count_expr.alias("count"))
    return counts.orderBy(order_by_count_desc("count", "location"))


def _count_total(df: DataFrame, count_expr: Column) -> DataFrame:
    return df.agg(count_expr.alias("total_delays"))


def delay_mentions(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS
) -> DataFrame:
    """Return the judgements that mention a delay, with their matched keywords."""
    sorted_keywords = sorted(normalize_keywords(keywords))
    matches = array(
        *[when(col("found").contains(word), word) for word in sorted_keywords]
    )
    matched_keywords = array_compact(matches).alias("keywords")
    return _match_keywords(feedback, keywords).select(
        "judgement_id", "airline", "country", "text", matched_keywords
    )


def audit_keywords(
    feedback: DataFrame, keywords: Keywords = DELAY_KEYWORDS
) -> DataFrame:
    """Count rows per keyword: all matches, whole-word matches and matches in complaints."""

    def build_keyword_metrics(keyword: str) -> Column:
        is_match = col("found").contains(keyword)
        is_whole_word = contains_whole_word(col("text"), keyword)
        return struct(
            lit(keyword).alias("keyword"),
            count_if(is_match).alias("matches"),
            count_if(is_match & is_whole_word).alias("whole_word_matches"),
            count_if(is_match & is_complaint()).alias("negative_matches"),
        )

    audits = array(*map(build_keyword_metrics, normalize_keywords(keywords))).alias(
        "audits"
    )
    return _match_keywords(feedback, keywords).agg(audits).select(inline("audits"))


def _match_keywords(feedback: DataFrame, keywords: Keywords) -> DataFrame:
    occurrences = extract_keyword_occurrences(col("text"), keywords)
    return filter_delay_mentions(feedback, keywords).withColumn("found", occurrences)

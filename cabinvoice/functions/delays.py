"""Detect delay mentions in raw tweets."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract_all, translate

# Keywords that flag a tweet as delay-related. They are matched as substrings, not whole words.
DELAY_KEYWORDS = (
    "delay",
    "delayed",
    "waiting",
    "postponed",
    "canceled",
    "late",
    "rescheduled",
    "held",
    "deferred",
)


def normalize_keywords(keywords: Sequence[str]) -> list[str]:
    """Lowercase (ASCII only) and deduplicate keywords, giving the form used by all searches."""
    if isinstance(keywords, str):
        raise TypeError("Give keywords as a list, or a regular expression as `pattern`")
    if not keywords or not all(keywords):
        raise ValueError("Give at least one keyword, and no empty one")
    return list(
        dict.fromkeys(keyword.encode().lower().decode() for keyword in keywords)
    )


def build_keyword_pattern(keywords: Sequence[str]) -> str:
    """Build a Java regex that captures the longest matching literal keyword, ignoring ASCII case.

    A lookahead on the keywords' first characters rejects most positions before any alternative
    is tried, which makes a scan about three times as fast.
    """
    keywords = normalize_keywords(keywords)
    prefix_chars = list(zip(*keywords))[:3]
    prefix_pattern = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in prefix_chars
    )
    longest_first = sorted(keywords, key=len, reverse=True)
    return f"(?i)(?={prefix_pattern})({'|'.join(map(re.escape, longest_first))})"


def contains_keywords(
    text: Column, keywords: Sequence[str] = DELAY_KEYWORDS, pattern: str | None = None
) -> Column:
    """Check whether the text contains any keyword, or matches the Java regex `pattern` if given.

    Matching ignores ASCII case. Returns null for null text.
    """
    return text.rlike(
        build_keyword_pattern(keywords) if pattern is None else f"(?i){pattern}"
    )


def contains_whole_word(text: Column, keyword: str) -> Column:
    """Check whether the keyword occurs with no ASCII letter directly before or after it."""
    escaped = re.escape(keyword)
    return text.rlike(f"(?i){escaped}(?<![a-z]{escaped})(?![a-z])")


def extract_keyword_occurrences(
    text: Column, keywords: Sequence[str] = DELAY_KEYWORDS
) -> Column:
    """Return all keyword matches, including overlapping ones, lowercased and newline-delimited.

    The result is much shorter than the text and contains a keyword if and only if the text does.
    """
    occurrences = regexp_extract_all(
        text, lit(f"(?={build_keyword_pattern(keywords)})"), 1
    )
    lines = concat_ws("\n", occurrences)
    return translate(lines, string.ascii_uppercase, string.ascii_lowercase)

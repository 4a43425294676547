"""Clean and tokenize tweets.

Regular expressions dominate the cost of scoring a tweet, so each step has a fast path for the
common case: no URL, a plain ASCII character, no contraction. Functions that reference their input
many times take a column name, which ensures that the text is computed only once.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    split,
    unhex,
    when,
)

# Whitespace covers the ASCII separator controls, U+0085 and the Unicode separators,
# defined both as the body of a regex character class and as literal characters.
_WHITESPACE_CHAR_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Enumerated because Java uses a lookup table for listed characters but tests ranges one by one.
_PLAIN_CHARS = string.ascii_letters + string.digits + "_ "

# Informal contractions that are split into two tokens after the third letter.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")


def contains_sql(column: str, substring: str) -> str:
    """Build a SQL predicate for a literal substring match.

    For long lists of predicates, parsing SQL is much faster than composing Column objects.
    """
    escaped = (
        substring.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"contains(`{column}`, '{escaped}')"


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Check whether the column contains any of the literal substrings, even inside a word."""
    return expr(
        " OR ".join(contains_sql(column, substring) for substring in substrings)
        or "false"
    )


def strip_urls(text: Column) -> Column:
    """Remove URLs, from a lowercase http:// or https:// up to the next whitespace."""
    stripped = regexp_replace(text, f"https?://[^{_WHITESPACE_CHAR_CLASS}]+", "")
    return when(text.contains("://"), stripped).otherwise(text)


def strip_symbols(text: Column) -> Column:
    """Remove all characters except Unicode letters, numbers, underscores and whitespace."""
    return regexp_replace(
        text, rf"[[^{_PLAIN_CHARS}]&&[^\p{{L}}\p{{N}}{_WHITESPACE_CHAR_CLASS}]]", ""
    )


def strip_lower(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace and convert to lowercase."""
    return lower(btrim(text, lit(_WHITESPACE_CHARS)))


def clean_text(text: Column) -> Column:
    """Normalize a tweet for the classifier: lowercase, without URLs or symbols, never null."""
    return strip_lower(strip_symbols(strip_urls(coalesce(text, lit("")))))


def tokenize(cleaned_col: str) -> Column:
    """Split a cleaned text column into an ordered array of tokens."""
    normalized = regexp_replace(
        cleaned_col, f"[[^{_PLAIN_CHARS}]&&[{_WHITESPACE_CHAR_CLASS}]]", " "
    )
    contractions_split = regexp_replace(
        concat(lit(" "), normalized, lit(" ")),
        f" (?=(?:{'|'.join(FUSED_WORDS)}) )(...)",
        " $1 ",
    )
    delimited = when(
        contains_any(cleaned_col, FUSED_WORDS), contractions_split
    ).otherwise(normalized)
    return array_remove(split(delimited, " "), "")


def fingerprint(text: Column) -> Column:
    """Return a SHA-256 digest to shuffle in place of the text. Null hashes as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))

"""Phrase and emoji rules that adjust a tweet's word-level polarity score."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabinvoice.functions.text import contains_any, contains_sql

# Phrases that signal a complaint or praise. They match as substrings, so "delay" covers "delayed"
# and "long" covers "long wait".
NEGATIVE_PHRASES = (
    "angry",
    "delay",
    "fail",
    "frustrated",
    "help",
    "horrible service",
    "long",
    "lost luggage",
    "no response",
    "not happy",
    "on hold",
    "reevaluate",
    "seriously doubt",
    "still",
    "waiting",
    "worst experience",
)
POSITIVE_PHRASES = (
    "best flight",
    "excellent",
    "good service",
    "highly recommend",
    "outstanding",
    "satisfied",
    "thank you",
)

# Emoji with a known polarity. The heart and the smile end in the variation selector U+FE0F.
EMOJI_POLARITY = {
    "❤️": 1,
    "☺️": 1,
    "👍": 1,
    "😞": -1,
    "😡": -1,
    "😢": -1,
    "😭": -1,
    "😩": -1,
}


@dataclass(frozen=True)
class Phrases:
    """Negative and positive phrase lists, in lowercase."""

    negative: Sequence[str] = NEGATIVE_PHRASES
    positive: Sequence[str] = POSITIVE_PHRASES


class RuleScore(NamedTuple):
    """A rule set's contribution to a tweet's score and the number of rules that matched."""

    score: Column
    hits: Column


def phrase_flags(cleaned_col: str, phrases: Phrases = Phrases()) -> dict[str, Column]:
    """Build the has_negative and has_positive flags for a lowercase text column."""
    return {
        "has_negative": contains_any(cleaned_col, phrases.negative),
        "has_positive": contains_any(cleaned_col, phrases.positive),
    }


def phrase_score(has_negative: Column, has_positive: Column) -> RuleScore:
    """Score the phrase flags. Each list counts once, however many of its phrases match."""
    negative = has_negative.cast("long")
    positive = has_positive.cast("long")
    return RuleScore(score=positive - negative, hits=positive + negative)


def emoji_score(
    text_col: str, polarity: Mapping[str, int] = EMOJI_POLARITY
) -> RuleScore:
    """Score the emoji in a raw text column, counting each distinct emoji once."""

    def sum_matched_weights(weights: Mapping[str, int]) -> Column:
        terms = [
            f"if({contains_sql(text_col, emoji)}, {weight:d}, 0)"
            for emoji, weight in weights.items()
        ]
        return expr(" + ".join(["0L", *terms]))

    return RuleScore(
        score=sum_matched_weights(polarity),
        hits=sum_matched_weights(dict.fromkeys(polarity, 1)),
    )

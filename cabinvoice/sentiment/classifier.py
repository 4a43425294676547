"""Tweet sentiment classification from word polarities, phrase rules and, optionally, emoji.

Scores are summed as fixed-point integers ("points", in millionths), so polarities that cancel out
give exactly zero and a neutral label regardless of Spark's aggregation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, try_divide

from cabinvoice.functions.labels import score_to_label
from cabinvoice.functions.numbers import MILLION, to_millionths, total
from cabinvoice.functions.rules import Phrases, emoji_score, phrase_flags, phrase_score
from cabinvoice.functions.text import clean_text, fingerprint, tokenize
from cabinvoice.operators.joins import LookupTable
from cabinvoice.sentiment.lexicon import build_dataset_lexicon
from cabinvoice.sources.dataset import Dataset

COMPONENTS = ("word", "phrase", "emoji")


def with_tokens(df: DataFrame) -> DataFrame:
    """Clean and tokenize `text`, replacing it with a `tokens` column."""
    cleaned_df = df.withColumn("text", clean_text(col("text")))
    return cleaned_df.withColumn("tokens", tokenize("text")).drop("text")


def sum_components(measure: str, components: tuple[str, ...]) -> Column:
    """Sum the `points` or `hits` columns of the given components."""
    return sum(col(f"{component}_{measure}") for component in components)


class Classifier:
    """Scores the `text` column against a lexicon of (word, score) with one row per word."""

    def __init__(
        self, lexicon: DataFrame, phrases: Phrases = Phrases(), use_emoji: bool = False
    ):
        points = to_millionths(col("score")).alias("word_points")
        self.words = LookupTable(lexicon.select("word", points), "word")
        self.phrases = phrases
        self.components = COMPONENTS if use_emoji else ("word", "phrase")

    @classmethod
    def of(cls, dataset: Dataset, use_emoji: bool = False) -> "Classifier":
        """Create a classifier from the dataset's lexicon."""
        return cls(build_dataset_lexicon(dataset), use_emoji=use_emoji)

    def token_evidence(self, df: DataFrame) -> DataFrame:
        """Explode to one row per token, with `word_points` and tweet-level phrase and emoji scores.

        Out-of-vocabulary words have null points. A tweet without tokens keeps one row with a null word.
        """
        passthrough_cols = [name for name in df.columns if name != "text"]
        emoji = emoji_score("text")
        phrase = phrase_score(col("has_negative"), col("has_positive"))
        tokens = (
            df.withColumn("_cleaned", clean_text(col("text")))
            .withColumns(phrase_flags("_cleaned", self.phrases))
            .select(
                *passthrough_cols,
                "_cleaned",
                (phrase.score * MILLION).alias("phrase_points"),
                phrase.hits.alias("phrase_hits"),
                (emoji.score * MILLION).alias("emoji_points"),
                emoji.hits.alias("emoji_hits"),
            )
            .withColumn("word", explode_outer(tokenize("_cleaned")))
        )
        return self.words.attach(tokens.drop("_cleaned"))

    def evidence(self, df: DataFrame) -> DataFrame:
        """Replace `text` with points and hits columns for words, phrases and emoji.

        The remaining columns must form a unique key. The text itself is not shuffled.
        """
        tweet_level_cols = (
            "phrase_points",
            "phrase_hits",
            "emoji_points",
            "emoji_hits",
        )
        return (
            self.token_evidence(df)
            .groupBy(*[name for name in df.columns if name != "text"])
            .agg(
                total("word_points").alias("word_points"),
                count("word_points").alias("word_hits"),
                *[F.max(name).alias(name) for name in tweet_level_cols],
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return the `evidence` columns plus points, hits, score, mean_score and sentiment."""
        totals = {
            measure: sum_components(measure, self.components)
            for measure in ("points", "hits")
        }
        return _with_prediction(self.evidence(df).withColumns(totals))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add points, hits, score, mean_score and sentiment without requiring a unique key.

        Texts are deduplicated before scoring, so each distinct text is scored only once.
        """
        digest = fingerprint(col("text"))
        distinct_texts = (
            df.select("text").fillna("").groupBy("text").agg(count("*").alias("_rows"))
        )
        scored_df = self.score(distinct_texts.withColumn("_digest", digest))
        score_lookup = LookupTable(
            scored_df.select("_digest", "_rows", "points", "hits"), "_digest", "_rows"
        )
        joined_df = score_lookup.attach(df.withColumn("_digest", digest))
        return _with_prediction(joined_df.drop("_digest", "_rows"))


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    score = col("points") / MILLION
    return scored_df.withColumns(
        {
            "score": score,
            "mean_score": try_divide(score, "hits"),
            "sentiment": score_to_label(col("points")),
        }
    )

"""Lexicon lookups, out-of-vocabulary statistics and polarity propagation for tweet words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    when,
)

from cabinvoice.functions.labels import is_complaint
from cabinvoice.functions.text import fingerprint
from cabinvoice.operators.joins import LookupTable, RepeatedJoin, broadcast_if_small
from cabinvoice.sentiment.classifier import with_tokens
from cabinvoice.session import checkpoint, checkpoint_with_metrics


def resolve_vocabulary(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct word in `text` with its lexicon entry, or nulls if it has none."""
    tokenized = with_tokens(texts.select("text").distinct())
    words = tokenized.select(explode_outer("tokens").alias("word")).dropna().distinct()
    return words.join(broadcast_if_small(lexicon), "word", "left")


def unknown_words(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words with their frequency and complaint rate.

    Judgements are deduplicated. Each distinct text is tokenized once and weighted by its number
    of judgements.
    """
    texts = (
        feedback.select("judgement_id", "text", is_complaint().alias("is_complaint"))
        .distinct()
        .groupBy("text")
        .agg(
            count("*").alias("judgements"), count_if("is_complaint").alias("complaints")
        )
    )
    # Explode all tokens (to count occurrences) followed by distinct tokens (to count judgements).
    exploded_tokens = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "at", "word"
    )
    is_occurrence = col("at") < col("length")
    word_counts, metrics = checkpoint_with_metrics(
        with_tokens(texts)
        .withColumn("length", size("tokens"))
        .select("judgements", "complaints", "length", exploded_tokens)
        .groupBy("word")
        .agg(
            F.sum(when(is_occurrence, col("judgements"))).alias("occurrences"),
            F.sum(when(~is_occurrence, col("judgements"))).alias("judgements"),
            F.sum(when(~is_occurrence, col("complaints"))).alias("complaints"),
        ),
        tokens=F.sum("occurrences"),
    )
    return word_counts.join(
        broadcast_if_small(lexicon.select("word")), "word", "anti"
    ).select(
        "word",
        "occurrences",
        "judgements",
        (col("complaints") / col("judgements")).alias("negative_share"),
        (col("occurrences") / lit(metrics["tokens"])).alias("token_share"),
    )


def propagate_polarity(
    texts: DataFrame, lexicon: DataFrame, iterations: int = 5
) -> DataFrame:
    """Propagate polarity from known words to the unknown words that co-occur with them.

    Unknown words start at 0. Each iteration scores a text as the mean of its distinct words, then
    scores an unknown word as the mean of its texts. Known scores are fixed, so they are summed per
    text up front and only the edges between texts and unknown words are iterated over.
    """
    if iterations < 1:
        raise ValueError(f"Need at least one iteration, not {iterations}")
    # Grouping by the fingerprint already partitions the texts as the windows below require.
    distinct_texts = texts.groupBy(fingerprint(col("text")).alias("text_id")).agg(
        any_value("text").alias("text")
    )
    words = with_tokens(distinct_texts).select(
        "text_id", explode(array_distinct("tokens")).alias("word")
    )
    # Each window partition is bounded by the number of words in one text.
    text_window = Window.partitionBy("text_id")
    edges = checkpoint(
        LookupTable(lexicon.select("word", "score"), "word")
        .attach(words)
        .withColumn("known_sum", coalesce(F.sum("score").over(text_window), lit(0.0)))
        .withColumn("length", count("*").over(text_window))
        .filter(col("score").isNull())
        .drop("score")
    )

    def compute_word_polarities(df: DataFrame) -> DataFrame:
        text_mean = (col("known_sum") + col("unknown_sum")) / col("length")
        return df.groupBy("word").agg(
            count("*").alias("texts"), avg(text_mean).alias("polarity")
        )

    polarities = compute_word_polarities(edges.withColumn("unknown_sum", lit(0.0)))
    with RepeatedJoin(
        edges, "word", next_key="text_id", numbers_per_key=1
    ) as edges_by_word:
        for _ in range(iterations - 1):
            scored_edges = edges_by_word.join(polarities.select("word", "polarity"))
            polarities = compute_word_polarities(
                scored_edges.withColumn(
                    "unknown_sum", F.sum("polarity").over(text_window)
                )
            )
        return checkpoint(polarities.withColumn("polarity", F.round("polarity", 12)))

"""Classifier evaluation against the gold labels."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabinvoice.functions.labels import (
    LABELS,
    NEUTRAL,
    is_label,
    score_to_label,
    match_flag,
)
from cabinvoice.functions.numbers import MILLION, total
from cabinvoice.sentiment.classifier import COMPONENTS, Classifier, sum_components
from cabinvoice.session import checkpoint

GOLD_LABEL_COLUMN = "airline_sentiment_gold"


def _select_labelled_tweets(gold: DataFrame, *extra_cols: str) -> DataFrame:
    return gold.select(
        "row_id", col(GOLD_LABEL_COLUMN).alias("actual"), "text", *extra_cols
    )


def confusion_matrix(gold: DataFrame, classifier: Classifier) -> DataFrame:
    """Count tweets by raw gold label and predicted label, with each cell's share of its gold label."""
    cells = (
        classifier.score(_select_labelled_tweets(gold))
        .groupBy(
            col("actual").alias("actual_sentiment"),
            col("sentiment").alias("predicted_sentiment"),
        )
        .count()
    )
    actual_label_total = F.sum("count").over(Window.partitionBy("actual_sentiment"))
    return cells.withColumn("share_of_actual", col("count") / actual_label_total)


def class_metrics(
    gold: DataFrame, classifier: Classifier, by: str = "airline"
) -> DataFrame:
    """Compute precision, recall and F1 per group and label, over tweets with a valid gold label."""

    def build_label_counts(label: str) -> Column:
        is_actual = col("actual") == label
        is_predicted = col("sentiment") == label
        return struct(
            lit(label).alias("label"),
            count_if(is_actual).alias("support"),
            count_if(is_predicted).alias("predicted"),
            count_if(is_actual & is_predicted).alias("correct"),
        )

    return (
        classifier.score(
            _select_labelled_tweets(gold.filter(is_label(GOLD_LABEL_COLUMN)), by)
        )
        .groupBy(by)
        .agg(array(*map(build_label_counts, LABELS)).alias("labels"))
        .select(by, inline("labels"))
        .withColumns(
            {
                "precision": try_divide("correct", "predicted"),
                "recall": try_divide("correct", "support"),
                "f1": try_divide(2 * col("correct"), col("support") + col("predicted")),
            }
        )
    )


def ablation(gold: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute coverage and accuracy for each combination of words, phrases and emoji in one pass."""

    def build_subset_metrics(subset: tuple[str, ...]) -> Column:
        predicted = score_to_label(sum_components("points", subset))
        return struct(
            lit("word" in subset).alias("use_words"),
            lit("phrase" in subset).alias("use_phrases"),
            lit("emoji" in subset).alias("use_emoji"),
            count("*").alias("row_count"),
            count_if(sum_components("hits", subset) > 0).alias("covered"),
            count_if(predicted == col("actual")).alias("correct"),
        )

    subsets = [
        subset for size in (1, 2, 3) for subset in combinations(COMPONENTS, size)
    ]
    return (
        classifier.evidence(_select_labelled_tweets(gold))
        .agg(array(*map(build_subset_metrics, subsets)).alias("trials"))
        .select(inline("trials"))
        .withColumn("accuracy", try_divide("correct", "row_count"))
    )


def neutral_band_sweep(gold: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute accuracy for each neutral threshold on the absolute mean score: 0, 0.01, ... 1.

    Tweets are pre-aggregated by the narrowest band that classifies them as neutral, so the sweep
    itself processes only about 100 rows.
    """
    max_band = 100
    points_per_band = greatest("hits", lit(1)) * (MILLION // 100)
    min_neutral_band = call_function(
        "div", F.abs("points") + points_per_band - 1, points_per_band
    )
    counts = checkpoint(
        classifier.score(_select_labelled_tweets(gold))
        .groupBy(least(min_neutral_band, lit(max_band + 1)).alias("narrowest"))
        .agg(
            count("*").alias("tweets"),
            count_if(col("actual") == NEUTRAL).alias("right_inside"),
            count_if(col("actual") == col("sentiment")).alias("right_outside"),
        )
    )
    # A placeholder row with null counts keeps every band in the output when the input is empty.
    placeholder_df = gold.sparkSession.range(1, numPartitions=1).toDF("narrowest")
    is_in_band = col("narrowest") <= col("band")
    correct_count = when(is_in_band, col("right_inside")).otherwise(
        col("right_outside")
    )
    band_metrics = (
        counts.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("band", explode(sequence(lit(0), lit(max_band))))
        .groupBy("band")
        .agg(
            total(when(is_in_band, col("tweets"))).alias("neutral_count"),
            total(correct_count).alias("correct"),
            (F.sum(correct_count) / F.sum("tweets")).alias("accuracy"),
        )
    )
    best_band = band_metrics.agg(
        min_by("band", struct(-col("correct"), "band"))
    ).scalar()
    return band_metrics.withColumn("best", col("band") == best_band)


def misleading_words(gold: DataFrame, classifier: Classifier) -> DataFrame:
    """For each scored word, count the predictions that removing it would fix or break."""
    rule_components = tuple(
        component for component in classifier.components if component != "word"
    )
    contributions = (
        classifier.token_evidence(
            _select_labelled_tweets(gold.filter(is_label(GOLD_LABEL_COLUMN)))
        )
        .filter(col("word_points") != 0)
        .groupBy(
            "row_id",
            "actual",
            sum_components("points", rule_components).alias("rule_points"),
            "word",
        )
        .agg(F.max("word_points").alias("points"), F.sum("word_points").alias("share"))
    )
    total_points = F.sum("share").over(Window.partitionBy("row_id")) + col(
        "rule_points"
    )
    correct_with_word = score_to_label(col("whole")) == col("actual")
    correct_without_word = score_to_label(col("whole") - col("share")) == col("actual")
    return (
        contributions.withColumn("whole", total_points)
        .groupBy("word")
        .agg(
            (F.max("points") / MILLION).alias("score"),
            count("*").alias("row_count"),
            count_if(correct_without_word & ~correct_with_word).alias("corrected"),
            count_if(correct_with_word & ~correct_without_word).alias("spoiled"),
        )
        .withColumn("net_gain", col("corrected") - col("spoiled"))
    )


def sampled_accuracy(
    gold: DataFrame, classifier: Classifier, size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Compute accuracy on a sample of about `size` tweets, or on all if there are at most 25% more.

    Sampling uses a hash of row_id, so it is deterministic across task retries.
    """
    row_count = gold.count()
    if row_count > size * 1.25:
        uniform_hash = xxhash64(lit(seed), "row_id") / 2.0**64 + 0.5
        gold = gold.filter(uniform_hash < size / row_count)
    return classifier.score(_select_labelled_tweets(gold)).agg(
        lit(row_count).cast("long").alias("row_count"),
        count("*").alias("sample_size"),
        avg(match_flag(col("sentiment"), col("actual"))).alias("accuracy"),
    )

"""Learn a lexicon from the gold labels by ridge regression on the words of each tweet.

The normal equations are solved by conjugate gradients with a diagonal preconditioner. The vectors
are columns of a table with one row per word, so only a few aggregates are collected to the driver,
regardless of vocabulary size. Centring the features and labels accounts for the intercept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    var_pop,
)

from cabinvoice.functions.labels import is_label, label_to_sign
from cabinvoice.operators.joins import LookupTable, RepeatedJoin
from cabinvoice.sentiment.classifier import with_tokens
from cabinvoice.sentiment.evaluation import GOLD_LABEL_COLUMN
from cabinvoice.session import checkpoint, checkpoint_with_metrics


def learn_word_polarity(
    gold: DataFrame, min_rows: int = 5, penalty: float = 10.0, tolerance: float = 0.01
) -> DataFrame:
    """Return (word, row_count, polarity, intercept) for words in at least `min_rows` labelled tweets.

    Labels are encoded as -1, 0 and 1. The loss is the sum of squared errors plus `penalty` times the
    sum of squared polarities. The optimality gap is at most the squared residual norm divided by
    `penalty`, and the fit stops once this bound proves the relative gap is within `tolerance`.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError(
            f"Penalty and tolerance must be positive, not {penalty} and {tolerance}"
        )
    examples = checkpoint(
        with_tokens(gold.filter(is_label(GOLD_LABEL_COLUMN))).select(
            monotonically_increasing_id().alias("example"),
            array_distinct("tokens").alias("words"),
            label_to_sign(col(GOLD_LABEL_COLUMN)).cast("double").alias("target"),
        )
    )
    num_examples, mean, variance = examples.agg(
        count("*"), avg("target"), var_pop("target")
    ).first()
    occurrences = examples.select("example", "target", explode("words").alias("word"))
    row_count, polarity, residual, direction, curvature = map(
        col, ("row_count", "polarity", "residual", "direction", "curvature")
    )
    words, sums = checkpoint_with_metrics(
        occurrences.groupBy("word")
        .agg(
            count("*").alias("row_count"), F.sum(col("target") - mean).alias("residual")
        )
        .filter(row_count >= min_rows)
        .withColumn("word_id", monotonically_increasing_id())
        .withColumn(
            "curvature", row_count * (1 - row_count / max(num_examples, 1)) + penalty
        )
        .withColumns({"polarity": lit(0.0), "direction": residual / curvature}),
        squared=F.sum(residual**2),
        lean=F.sum(row_count * direction),
    )
    intercept = mean or 0.0
    loss = num_examples * (variance or 0.0)
    gap_bound = (sums["squared"] or 0.0) / penalty
    weighted_direction_sum = sums["lean"]

    # Most words are too rare to be fitted. Dropping them and replacing strings with ids keeps the
    # direction vector broadcastable for far larger tables, so iterations do not shuffle the tweets.
    occurrences = LookupTable(words.select("word", "word_id"), "word").attach(
        occurrences, "inner"
    )
    occurrences = occurrences.select("example", "word_id")
    with RepeatedJoin(occurrences, "word_id", "example", numbers_per_key=1) as per_use:
        while gap_bound > tolerance * (loss - gap_bound):
            hessian_product = (
                col("product")
                - row_count * weighted_direction_sum / num_examples
                + penalty * direction
            )
            words, sums = checkpoint_with_metrics(
                words.join(_products(per_use, words), "word_id").withColumn(
                    "product", hessian_product
                ),
                along=F.sum(direction * col("product")),
                **{
                    f"{name}{power}": F.sum(coefficient)
                    for name, scale in (("plain", lit(1)), ("scaled", curvature))
                    for power, coefficient in enumerate(
                        _residual_norm_coefficients(scale)
                    )
                },
                lean0=F.sum(row_count * residual / curvature),
                lean1=F.sum(-row_count * col("product") / curvature),
            )
            step = sums["scaled0"] / sums["along"]
            beta = _evaluate_quadratic(step, sums, "scaled") / sums["scaled0"]
            intercept, loss = (
                intercept - step * weighted_direction_sum / num_examples,
                loss - step * sums["scaled0"],
            )
            gap_bound = _evaluate_quadratic(step, sums, "plain") / penalty
            weighted_direction_sum = (
                _evaluate_quadratic(step, sums, "lean") + beta * weighted_direction_sum
            )
            words = (
                words.withColumn("polarity", polarity + step * direction)
                .withColumn("residual", residual - step * col("product"))
                .withColumn("direction", residual / curvature + beta * direction)
                .drop("product")
            )
    return words.select(
        "word", "row_count", "polarity", lit(intercept).alias("intercept")
    )


def to_lexicon(polarities: DataFrame) -> DataFrame:
    """Convert learned polarities to the (word, score) table that a Classifier expects."""
    return polarities.select("word", col("polarity").alias("score"))


def _products(per_use: RepeatedJoin, words: DataFrame) -> DataFrame:
    """Compute X^T X d, where X is the tweet-word matrix and d is the search direction."""
    fitted = F.sum("direction").over(Window.partitionBy("example")).alias("fitted")
    occurrences = per_use.join_grouped(
        words.select("word_id", "direction"), "word_id", "direction"
    )
    return (
        occurrences.select("word_id", fitted)
        .groupBy("word_id")
        .agg(F.sum("fitted").alias("product"))
    )


def _residual_norm_coefficients(scale: Column) -> list[Column]:
    """Return the coefficients of next_residual**2 / `scale` as a polynomial in the step size.

    The step size is not known yet, but aggregating these along with the product saves a second
    pass in every iteration.
    """
    residual = col("residual")
    product = col("product")
    return [residual**2 / scale, -2 * residual * product / scale, product**2 / scale]


def _evaluate_quadratic(step: float, sums: dict[str, float], name: str) -> float:
    return sum(sums.get(f"{name}{power}", 0) * step**power for power in range(3))

"""A naive Bayes tweet classifier over unigrams, bigrams and emoji.

Training takes one pass over the distinct texts. The model is stored as two tables, so neither the
number of terms nor the number of labels is limited. Log scores are fixed-point integers
(millionths), so identical texts get identical predictions regardless of Spark's summation order.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    contains,
    count,
    exp,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    log1p,
    monotonically_increasing_id,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cabinvoice.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    is_complaint,
    is_label,
    match_flag,
)
from cabinvoice.functions.numbers import MILLION
from cabinvoice.functions.rules import EMOJI_POLARITY
from cabinvoice.functions.text import clean_text, tokenize
from cabinvoice.operators.joins import LookupTable, salted_join
from cabinvoice.operators.sizing import split_hot_rows, estimate_num_tasks
from cabinvoice.session import checkpoint, checkpoint_with_metrics
from cabinvoice.settings import ROWS_PER_SHARD

log = logging.getLogger(__name__)

_SMOOTHING = 0.1

# Sentinel term added to every text. Its evidence holds each label's log prior.
_PRIOR_TERM = 0

# Sentinel label id for which every real term scores 1, so its sum counts a text's known terms.
_COUNTER_TERM = -1

# Scoring holds several partial sums per text, so each text counts as several rows when sizing tasks.
_ROWS_PER_TEXT = 4


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model stored as two DataFrames.

    `labels` is (label_id, label, per_term), where per_term is the baseline log likelihood of any
    known term under that label. `terms` is (term, evidence), where evidence holds the term's log
    likelihood gain over that baseline for each label it was seen with.
    """

    labels: DataFrame
    terms: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, label_column: str, otherwise: Sequence[str] = ()
    ) -> "TextModel":
        """Train a model that predicts `label_column` from `text`. If there are no examples, fall
        back to a uniform prior over the labels in `otherwise` and predict the first of them.

        Duplicate (text, label) pairs are weighted logarithmically, so that a test tweet shown to
        every annotator cannot dominate the training data.
        """
        weight = log1p(count("*")).alias("weight")
        weighted_examples = examples.groupBy(
            "text", col(label_column).alias("label")
        ).agg(weight)
        counts, metrics = checkpoint_with_metrics(
            _explode_terms(weighted_examples)
            .groupBy("term", "label")
            .agg(F.sum("weight").alias("weight")),
            size=count("*"),
        )
        label_order = col("label")
        if not metrics["size"]:
            if not otherwise:
                raise ValueError(
                    f"There are no examples of {label_column} to learn from"
                )
            counts = examples.sparkSession.range(_PRIOR_TERM, _PRIOR_TERM + 1).toDF(
                "term"
            )
            fallback_labels = lit(list(otherwise))
            counts = counts.withColumn("label", explode(fallback_labels)).withColumn(
                "weight", lit(1)
            )
            label_order = array_position(fallback_labels, label_order)

        is_real_term = col("term") != _PRIOR_TERM
        total_weight = F.sum(when(is_real_term, col("weight")).otherwise(0))
        per_term = -F.log(
            total_weight / _SMOOTHING + counts.select("term").distinct().count()
        )
        labels = (
            counts.groupBy("label")
            .agg(_points(per_term).alias("per_term"))
            .orderBy(label_order)
        )
        labels = LookupTable(
            labels.withColumn("label_id", monotonically_increasing_id()), "label"
        )

        log_gain = when(is_real_term, log1p(col("weight") / _SMOOTHING)).otherwise(
            F.log("weight")
        )
        evidence = collect_list(struct("label_id", _points(log_gain).alias("points")))
        counter_entry = struct(
            lit(_COUNTER_TERM).cast("long").alias("label_id"),
            is_real_term.cast("long").alias("points"),
        )
        terms = labels.attach(counts).groupBy("term")
        return cls(
            labels.table,
            terms.agg(array_append(evidence, counter_entry).alias("evidence")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        return cls(
            spark.read.parquet(f"{path}/labels"), spark.read.parquet(f"{path}/terms")
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet to `path`, which must not exist yet."""
        self.labels.write.parquet(f"{path}/labels")
        self.terms.write.parquet(f"{path}/terms")

    def predict(self, tweets: DataFrame) -> DataFrame:
        """Add the `predicted` label and `confidence`, its posterior probability.

        Tweets are checkpointed with a row id and co-partitioned with their evidence on that id.
        Predictions are therefore never shuffled, and duplicate texts cause no skew.
        Row order is preserved if the input fits in one shard.
        """
        tweets = checkpoint(tweets.withColumn("_row", monotonically_increasing_id()))
        num_partitions = estimate_num_tasks(tweets, _ROWS_PER_TEXT)
        evidence = self._evidence(
            tweets.select("_row", "text").fillna(""), num_partitions
        )
        partial_sums = evidence.repartition(num_partitions, "_row").select(
            "_row", inline("evidence")
        )
        label_sums = partial_sums.groupBy("_row", "label_id").agg(
            F.sum("points").alias("points")
        )
        tally = sort_array(
            collect_list(struct("label_id", "label", "points", "per_term"))
        )
        sums_by_row = (
            LookupTable(self.labels, "label_id").attach(label_sums).groupBy("_row")
        )

        num_known_terms = col("tally")[0]["points"]
        candidates = F.slice("tally", 2, size("tally"))
        scores = transform(
            candidates, lambda x: x["points"] + num_known_terms * x["per_term"]
        )
        relative_probs = transform(
            "scores", lambda score: exp((score - col("best")) / MILLION)
        )
        best_candidate = get("tally", array_position("scores", col("best")).cast("int"))
        predictions = (
            sums_by_row.agg(tally.alias("tally"))
            .withColumn("scores", scores)
            .withColumn("best", array_max("scores"))
            .select(
                "_row",
                best_candidate["label"].alias("predicted"),
                (1 / aggregate(relative_probs, lit(0.0), lambda acc, x: acc + x)).alias(
                    "confidence"
                ),
            )
        )
        classified = tweets.repartition(num_partitions, "_row").join(
            predictions, "_row", "left"
        )
        fits_one_shard = tweets.count() <= ROWS_PER_SHARD.get(tweets.sparkSession)
        return (classified.orderBy("_row") if fits_one_shard else classified).drop(
            "_row"
        )

    def _evidence(self, texts: DataFrame, num_partitions: int) -> DataFrame:
        """Look up the evidence for `texts` (_row, text) as one or more (_row, evidence) rows each.

        Common terms make up most of a text and have evidence for most labels, so they are broadcast
        and summed within each partition. Only the remaining terms go through a shuffle join.
        """
        weights = transform("evidence", lambda x: exp(x["points"] / MILLION))
        term_frequency = aggregate(weights, lit(0.0), lambda acc, x: acc + x)
        common_terms, rare_terms = split_hot_rows(self.terms, term_frequency)
        unmatched_term = when(isnull("evidence"), col("term")).alias("missed")
        label_sum = when(isnotnull("label_id"), struct("label_id", "points"))
        texts = checkpoint(
            _explode_terms(texts.repartition(num_partitions, "_row"))
            .join(common_terms, "term", "inner" if rare_terms is None else "left")
            .select("_row", unmatched_term, inline_outer("evidence"))
            .groupBy("_row", "missed", "label_id")
            .agg(F.sum("points").alias("points"))
            .groupBy("_row")
            .agg(
                collect_list(label_sum).alias("evidence"),
                collect_list("missed").alias("missed"),
            )
        )
        evidence = texts.select("_row", "evidence")
        if rare_terms is not None:
            unmatched = texts.select("_row", explode("missed").alias("term"))
            evidence = evidence.unionByName(
                salted_join(unmatched, rare_terms, "term", "inner").drop("term")
            )
        return evidence


def train_sentiment(feedback: DataFrame) -> TextModel:
    labelled = feedback.filter(is_label("airline_sentiment"))
    return TextModel.train(
        labelled, "airline_sentiment", otherwise=(NEUTRAL, NEGATIVE, POSITIVE)
    )


def train_reasons(feedback: DataFrame) -> TextModel:
    complaints_with_reason = feedback.filter(
        is_complaint() & col("negativereason").isNotNull()
    )
    return TextModel.train(complaints_with_reason, "negativereason")


def evaluate(
    model: TextModel, tweets: DataFrame, label_column: str
) -> tuple[DataFrame, float | None]:
    """Return predictions for held-out tweets and their accuracy where `label_column` is not null."""
    is_correct = when(
        col(label_column).isNotNull(), match_flag(col("predicted"), col(label_column))
    )
    predictions, metrics = checkpoint_with_metrics(
        model.predict(tweets), accuracy=avg(is_correct)
    )
    log.info("Accuracy against %s: %s", label_column, metrics["accuracy"])
    return predictions, metrics["accuracy"]


def _points(log_value: Column) -> Column:
    return rint(log_value * MILLION).cast("long")


def _explode_terms(tweets: DataFrame) -> DataFrame:
    """Explode `text` into one row per distinct term, represented as a 64-bit hash."""
    emoji = F.filter(lit(list(EMOJI_POLARITY)), lambda symbol: contains("text", symbol))
    unigrams = transform(concat("_tokens", emoji), lambda term: xxhash64(term))
    next_tokens = F.slice("_tokens", 2, size("_tokens"))
    bigrams = zip_with(
        "_tokens", next_tokens, lambda left, right: xxhash64(left, lit(" "), right)
    )
    terms = array_distinct(
        concat(unigrams, bigrams, array(lit(_PRIOR_TERM).cast("long")))
    )
    return (
        tweets.withColumn("_cleaned", clean_text(col("text")))
        .withColumn("_tokens", tokenize("_cleaned"))
        .withColumn("term", explode_outer(terms))
        .drop("text", "_cleaned", "_tokens")
    )

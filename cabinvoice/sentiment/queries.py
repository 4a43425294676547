"""Queries that run the classifier, its individual steps and its evaluation on a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, size

from cabinvoice.functions import rules, text
from cabinvoice.functions.labels import score_to_label
from cabinvoice.functions.numbers import MILLION
from cabinvoice.sentiment import evaluation, phrases, vocabulary
from cabinvoice.sentiment.classifier import Classifier, with_tokens
from cabinvoice.sentiment.lexicon import select_first_senses, build_dataset_lexicon
from cabinvoice.sources.dataset import Dataset


def _transform_gold_text(
    dataset: Dataset, output_column: str, transform: Callable[[Column], Column]
) -> DataFrame:
    return dataset.gold().select("row_id", transform(col("text")).alias(output_column))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from the labelled tweets."""
    return _transform_gold_text(Dataset(spark, data_dir), "text", text.strip_urls)


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation, emoji and other symbols from the labelled tweets."""
    return _transform_gold_text(Dataset(spark, data_dir), "text", text.strip_symbols)


def strip_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the labelled tweets."""
    return _transform_gold_text(Dataset(spark, data_dir), "text", text.strip_lower)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the classifier's text preprocessing to the labelled tweets."""
    return _transform_gold_text(Dataset(spark, data_dir), "text_clean", text.clean_text)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and token count of each labelled tweet."""
    tokenized = with_tokens(Dataset(spark, data_dir).gold().select("row_id", "text"))
    return tokenized.withColumn("token_count", size("tokens").cast("long"))


def contains_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each labelled tweet contains a negative or positive phrase before cleaning."""
    lowercased = _transform_gold_text(Dataset(spark, data_dir), "text", lower).fillna(
        ""
    )
    return lowercased.withColumns(rules.phrase_flags("text")).drop("text")


def phrase_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrase rules' contribution to each labelled tweet's score."""
    flags = clean_text(spark, data_dir).withColumns(rules.phrase_flags("text_clean"))
    score_columns = rules.phrase_score(col("has_negative"), col("has_positive"))
    return flags.withColumns(score_columns._asdict()).drop("text_clean")


def emoji_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what emoji scoring would contribute to each labelled tweet's score."""
    scored = (
        Dataset(spark, data_dir).gold().withColumns(rules.emoji_score("text")._asdict())
    )
    return scored.select("row_id", "score", "hits")


def first_sense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity of the first sense of each lemma and part of speech."""
    return select_first_senses(Dataset(spark, data_dir).senses())


def resolve_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the lexicon entry for every word in the gold and feedback tables."""
    dataset = Dataset(spark, data_dir)
    texts = dataset.gold().select("text").union(dataset.feedback().select("text"))
    return vocabulary.resolve_vocabulary(texts, build_dataset_lexicon(dataset))


def lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the word polarities of each labelled tweet."""
    dataset = Dataset(spark, data_dir)
    evidence = Classifier.of(dataset).evidence(dataset.gold().select("row_id", "text"))
    return evidence.select(
        "row_id",
        (col("word_points") / MILLION).alias("score"),
        col("word_hits").alias("hits"),
    )


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of the tweet in each feedback row."""
    dataset = Dataset(spark, data_dir)
    classified = Classifier.of(dataset).classify(dataset.feedback())
    return classified.select("judgement_id", "score", "hits", "mean_score", "sentiment")


def classify_with_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the labelled tweets with emoji scoring and flag the predictions it changes."""
    dataset = Dataset(spark, data_dir)
    scored = Classifier.of(dataset, use_emoji=True).score(
        dataset.gold().select("row_id", "text")
    )
    is_changed = col("sentiment") != score_to_label(col("points") - col("emoji_points"))
    return scored.select(
        "row_id", "score", "hits", "sentiment", is_changed.alias("changed")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted labels against gold labels."""
    dataset = Dataset(spark, data_dir)
    return evaluation.confusion_matrix(dataset.gold(), Classifier.of(dataset))


def class_metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per airline and sentiment."""
    dataset = Dataset(spark, data_dir)
    return evaluation.class_metrics(
        dataset.gold(), Classifier.of(dataset), by="airline"
    )


def classifier_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much words, phrases and emoji each contribute to accuracy."""
    dataset = Dataset(spark, data_dir)
    return evaluation.ablation(dataset.gold(), Classifier.of(dataset))


def neutral_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each width of the score range classified as neutral."""
    dataset = Dataset(spark, data_dir)
    return evaluation.neutral_band_sweep(dataset.gold(), Classifier.of(dataset))


def misleading_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predictions that ignoring each scored word would fix or break."""
    dataset = Dataset(spark, data_dir)
    return evaluation.misleading_words(dataset.gold(), Classifier.of(dataset))


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy from a random sample of about 20,000 labelled tweets."""
    dataset = Dataset(spark, data_dir)
    return evaluation.sampled_accuracy(dataset.gold(), Classifier.of(dataset))


def phrase_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phrase's match counts and its precision against the gold labels."""
    return phrases.audit_phrases(Dataset(spark, data_dir).gold())


def candidate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictive phrases that the phrase lists do not cover yet."""
    return phrases.candidate_phrases(Dataset(spark, data_dir).gold())


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary words with their frequency and complaint rate."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.unknown_words(dataset.feedback(), build_dataset_lexicon(dataset))


def propagate_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the polarity of each out-of-vocabulary word from co-occurring known words."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.propagate_polarity(
        dataset.feedback(), build_dataset_lexicon(dataset)
    )

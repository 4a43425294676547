"""Classify the expert-labelled tweets and write the results table."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from cabinvoice.functions.labels import match_flag
from cabinvoice.operators.paging import add_row_numbers
from cabinvoice.plans.results import overall_accuracy
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.sources.csv_records import (
    LABELLED_TWEETS_LAYOUT,
    LINEAGE_COLUMNS,
    parse_records,
    report_problems,
)
from cabinvoice.sources.deliveries import list_empty_files, read_folder_splits
from cabinvoice.sources.tables import Table

log = logging.getLogger(__name__)


def build_results(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns`, followed by the results table columns, from classified tweets."""
    return classified.select(
        *extra_columns,
        "text",
        col("sentiment").alias("sentiment_analysis"),
        "airline_sentiment_gold",
        match_flag(col("sentiment"), col("airline_sentiment_gold")).alias(
            "accuracy_score"
        ),
    )


def sentiment_results(
    gold: DataFrame, classifier: Classifier, *extra_columns: str
) -> DataFrame:
    """Classify the gold tweets and return one result per row_id."""
    predictions = classifier.score(gold.select("row_id", "text")).select(
        "row_id", "sentiment"
    )
    return build_results(gold.join(predictions, "row_id"), "row_id", *extra_columns)


def score_and_store(gold: DataFrame, classifier: Classifier, target: Table) -> Row:
    """Overwrite the results table and return the accuracy of the stored results."""
    target.replace(sentiment_results(gold, classifier))
    return _report_accuracy(target)


def score_files(
    spark: SparkSession, path: str, classifier: Classifier, target: Table
) -> tuple[Row, DataFrame]:
    """Score the labelled UTF-8 CSV files under `path` and overwrite the results table.

    Results keep their file_id, and row_id numbers them from 1 in file and record order. Returns the
    accuracy and a report of all skipped input as (file_id, file_name, problem, records).
    """
    parsed = parse_records(
        read_folder_splits(spark, path, "utf-8"), LABELLED_TWEETS_LAYOUT
    ).staged()
    numbered = add_row_numbers(parsed.accepted(*LINEAGE_COLUMNS), LINEAGE_COLUMNS).rows
    tweets = numbered.withColumnRenamed("position", "row_id")
    target.replace(build_results(classifier.classify(tweets), "row_id", "file_id"))
    return _report_accuracy(target), report_problems(
        parsed, list_empty_files(spark, path)
    )


def _report_accuracy(results: Table) -> Row:
    metrics = overall_accuracy(results.read()).first()
    log.info(
        "Scored %d tweets with an accuracy of %s",
        metrics.row_count,
        metrics.accuracy_text,
    )
    return metrics

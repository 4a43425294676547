"""Batch job entry points over a data directory. Each run writes to a new path in the shared folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from cabinvoice import schemas
from cabinvoice.jobs import exports, ingest, labelled_export, quality, refresh, scoring
from cabinvoice.jobs.daily_summary import DailySummary
from cabinvoice.jobs.live_results import LiveResults
from cabinvoice.operators.batches import split_into_batches
from cabinvoice.plans import overview, results
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import new_work_folder
from cabinvoice.sources.addresses import read_with_schema, resolve_table
from cabinvoice.sources.csv_records import FEEDBACK_EXPORT_LAYOUT, parse_records
from cabinvoice.sources.dataset import Dataset
from cabinvoice.sources.deliveries import read_archive_splits, extract_archive
from cabinvoice.sources.jdbc import JdbcTable, get_connection_options
from cabinvoice.sources.tables import CatalogTable, create_temp_table

# The default delay keywords, with both spellings of "cancelled".
_DELAY_OR_CANCELLATION_PATTERN = (
    "delay|waiting|postponed|cancell?ed|late|rescheduled|held|deferred"
)


def ingest_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export files into a new feedback table."""
    table = create_temp_table(spark, "feedback", schemas.FEEDBACK_SCHEMA)
    ingest.ingest_feedback(
        spark, extract_archive(Dataset(spark, data_dir).feedback_files()), table
    )
    return table.read()


def merge_new_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new judgements into a copy of the feedback table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    table = create_temp_table(spark, "feedback", schemas.FEEDBACK_SCHEMA)
    table.replace(dataset.feedback())
    unidentified = create_temp_table(spark, "unidentified_judgements")
    return ingest.merge_new_judgements(
        spark, extract_archive(dataset.feedback_files()), table, unidentified
    )


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feedback to a relational database and read it back."""
    feedback = Dataset(spark, data_dir).feedback()
    options = get_connection_options(spark, or_embedded=True)
    table = JdbcTable(
        spark, "airline_feedback", options, partition_column="judgement_id"
    )
    table.append(feedback.drop("tweet_id", "worker_id", "judged_at", "tweet_created"))
    return table.read()


def feedback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, distinct and empty counts and the max length for each feedback column."""
    return quality.profile_table(Dataset(spark, data_dir).feedback())


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the judgements that violate a length or value constraint."""
    valid_table = create_temp_table(spark, "passed")
    quarantine_table = create_temp_table(spark, "quarantine")
    quality.validate_feedback(
        Dataset(spark, data_dir).feedback(), valid_table, quarantine_table
    )
    return quarantine_table.read().select("judgement_id", "failed_columns")


def deduplicate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the feedback table."""
    table = create_temp_table(spark, "feedback")
    table.replace(Dataset(spark, data_dir).feedback())
    quality.deduplicate_feedback(table)
    return table.read()


def incremental_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feedback by day and airline, then merge in the export files batch by batch."""
    dataset = Dataset(spark, data_dir)
    summary = DailySummary(spark, new_work_folder(spark, "daily_summary"))
    summary.initialize(dataset.feedback())
    batches = split_into_batches(dataset.feedback_files(), unix_micros("delivered_at"))
    for batch_id, files_df in enumerate(batches, start=1):
        summary.add(
            parse_records(
                read_archive_splits(files_df), FEEDBACK_EXPORT_LAYOUT
            ).accepted(),
            batch_id,
        )
    return summary.read()


def score_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the expert-labelled tweets and write them to a results table."""
    dataset = Dataset(spark, data_dir)
    table = create_temp_table(
        spark, "sentiment_results", schemas.SENTIMENT_RESULTS_SCHEMA
    )
    scoring.score_and_store(dataset.gold(), Classifier.of(dataset), table)
    return table.read()


def score_gold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the tweets in the labelled input files and write them to a results table."""
    return _score_delivered_files(spark, data_dir)[0].drop("row_id")


def score_files_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled input files and paginate the results in source record order."""
    results_df, accuracy = _score_delivered_files(spark, data_dir)
    return results.paginate_results(results_df, results.PAGE_SIZE, "file_id").select(
        *(
            "page",
            "position",
            "file_id",
            "tweet_text",
            "predicted_sentiment",
            "actual_sentiment",
        ),
        *("correct", "total_pages", lit(accuracy).alias("overall_accuracy")),
    )


def _score_delivered_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float]:
    dataset = Dataset(spark, data_dir)
    table = create_temp_table(spark, "sentiment_results")
    metrics, _ = scoring.score_files(
        spark, extract_archive(dataset.gold_files()), Classifier.of(dataset), table
    )
    return table.read(), metrics.overall_accuracy


def export_labelled_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tweets that have votes as CSV for the scoring job, with gold or consensus labels."""
    output_dir = new_work_folder(spark, "labelled_tweets")
    return labelled_export.export_labelled_tweets(
        Dataset(spark, data_dir).feedback(), output_dir
    )


def stored_table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feedback table in the catalog, read it by name and build ten reports."""
    table_name = f"feedback_{uuid.uuid4().hex}"
    location = Dataset(spark, data_dir).path("feedback")
    CatalogTable(spark, table_name, location).create_if_absent(schemas.FEEDBACK_SCHEMA)
    feedback = read_with_schema(
        resolve_table(spark, f"catalog:{table_name}"), schemas.FEEDBACK_SCHEMA
    )
    return overview.build_feedback_reports(feedback, _DELAY_OR_CANCELLATION_PATTERN)


def upsert_sentiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert expert label updates into a results table, rescoring only the changed rows."""
    dataset = Dataset(spark, data_dir)
    live_results = LiveResults(
        spark, new_work_folder(spark, "sentiment_results"), Classifier.of(dataset)
    )
    live_results.initialize(dataset.gold())
    for updates in split_into_batches(dataset.gold_updates(), col("update_id")):
        live_results.apply(updates)
    return live_results.read()


def sentiment_results_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the stored results."""
    return results.results_page(_build_results_table(spark, data_dir))


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of stored predictions that match the expert labels."""
    return results.overall_accuracy(_build_results_table(spark, data_dir))


def _build_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    table = create_temp_table(
        spark, "sentiment_results", schemas.SENTIMENT_RESULTS_SCHEMA
    )
    table.replace(scoring.sentiment_results(dataset.gold(), Classifier.of(dataset)))
    return table.read()


def results_page_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all results in numbered pages."""
    pages_table = create_temp_table(spark, "result_pages")
    exports.export_pages(_build_results_table(spark, data_dir), pages_table)
    return pages_table.read()


def chart_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the data for the dashboard's four charts as JSON records."""
    feedback = Dataset(spark, data_dir).feedback()
    return exports.export_charts(feedback, new_work_folder(spark, "charts"))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, scoring and publishing, and return the control totals for each output."""
    dataset = Dataset(spark, data_dir)
    return refresh.refresh_dashboard(
        spark,
        exports=extract_archive(dataset.feedback_files()),
        gold=dataset.gold(),
        classifier=Classifier.of(dataset),
        output=new_work_folder(spark, "dashboard"),
        history=dataset.feedback(),
    )

"""Run the streaming jobs as backfills: replay a stored table and return the final state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from cabinvoice.operators.batches import split_into_batches
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import new_work_folder
from cabinvoice.sources.dataset import Dataset
from cabinvoice.sources.deliveries import extract_archive
from cabinvoice.streaming.accuracy import RunningAccuracy
from cabinvoice.streaming.classify import FeedbackClassificationJob
from cabinvoice.streaming.consensus import LiveConsensus
from cabinvoice.streaming.ingest import FileIngest
from cabinvoice.streaming.replay import replay
from cabinvoice.streaming.reports import HourlyDelays, TopReasons
from cabinvoice.streaming.sessions import AnnotatorSessions


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from a watched folder as they arrive."""
    job = FileIngest(spark, new_work_folder(spark, "file_ingest"))
    landing_dir = new_work_folder(spark, "deliveries")
    archive_df = Dataset(spark, data_dir).feedback_files()
    for batch_df in split_into_batches(archive_df, unix_micros("delivered_at")):
        job.catch_up(job.watch(extract_archive(batch_df, landing_dir)))
    return job.read()


def stream_classify_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each judgement's tweet once, as it arrives."""
    dataset = Dataset(spark, data_dir)
    job = FeedbackClassificationJob(
        spark, new_work_folder(spark, "classified"), Classifier.of(dataset)
    )
    return job.catch_up(_replay_feedback(dataset, job.columns))


def stream_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of delay mentions per airline."""
    job = HourlyDelays(spark, new_work_folder(spark, "hourly_delays"))
    return job.catch_up(_replay_feedback(Dataset(spark, data_dir), job.columns))


def stream_top_negative_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of each airline's top complaint reasons."""
    job = TopReasons(spark, new_work_folder(spark, "top_reasons"))
    return job.catch_up(_replay_feedback(Dataset(spark, data_dir), job.columns))


def stream_tweet_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain trust-weighted consensus labels, updating them when answers change."""
    job = LiveConsensus(spark, new_work_folder(spark, "consensus"))
    return job.catch_up(_replay_feedback(Dataset(spark, data_dir), job.columns))


def stream_annotator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each annotator's sessions and mean time between judgements."""
    job = AnnotatorSessions(spark, new_work_folder(spark, "sessions"))
    return job.catch_up(_replay_feedback(Dataset(spark, data_dir), job.columns))


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the classifier's accuracy per gold label as the gold table is updated."""
    dataset = Dataset(spark, data_dir)
    job = RunningAccuracy(
        spark, new_work_folder(spark, "accuracy"), Classifier.of(dataset)
    )
    job.initialize(dataset.gold())
    return job.catch_up(
        replay(dataset.gold_updates(), dataset.stored_at("gold_updates"))
    )


def _replay_feedback(dataset: Dataset, columns: Sequence[str]) -> DataFrame:
    return replay(dataset.feedback().select(*columns), dataset.stored_at("feedback"))

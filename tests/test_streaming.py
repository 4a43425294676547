"""Tests that streaming jobs restarted after a mid-batch failure match an uninterrupted run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabinvoice import schemas
from cabinvoice.sources.dataset import Dataset
from cabinvoice.statements import statement
from cabinvoice.streaming import queries, replay
from cabinvoice.streaming.accuracy import RunningAccuracy
from cabinvoice.streaming.classify import FeedbackClassificationJob
from cabinvoice.streaming.consensus import LiveConsensus
from cabinvoice.streaming.ingest import FileIngest
from cabinvoice.streaming.replay import read_parquet_stream
from cabinvoice.streaming.reports import HourlyDelays, TopReasons
from cabinvoice.streaming.sessions import AnnotatorSessions
from tests.support import (
    TABLE_SCHEMAS,
    Stopped,
    create_arrow_table,
    assert_rows_equal,
    at,
    database,
    read_records,
    rows,
)


def write_input_file(input_dir: Path, table_name: str, records: list[dict]) -> None:
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table_name], records),
        input_dir / f"{file_index}.parquet",
    )


def run_with_failure_and_replay(
    job, input_dir: Path, table_name: str, records: list[dict], monkeypatch
):
    """Stream the records in two batches. The second is written, fails before commit and is replayed."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise Stopped

    def process_available_input():
        return job.catch_up(
            read_parquet_stream(job.spark, str(input_dir), TABLE_SCHEMAS[table_name])
        )

    write_input_file(input_dir, table_name, records[::2])
    process_available_input()
    write_input_file(input_dir, table_name, records[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "store", store_then_fail)
        process_available_input()
    process_available_input()
    write_input_file(input_dir, table_name, [])
    return process_available_input()


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("stream_hourly_delays", HourlyDelays),
        ("stream_top_negative_reasons", TopReasons),
        ("stream_tweet_consensus", LiveConsensus),
        ("stream_annotator_sessions", AnnotatorSessions),
        ("stream_classify_feedback", FeedbackClassificationJob),
    ],
)
def test_feedback_streams_resume_after_failure(
    spark, tmp_path, odd_data, classifier, monkeypatch, name, kind
):
    extra_args = [classifier] if kind is FeedbackClassificationJob else []
    job = kind(spark, str(tmp_path / "job"), *extra_args)
    records = read_records(odd_data, "feedback")
    result_df = run_with_failure_and_replay(
        job, tmp_path / "arrivals", "feedback", records, monkeypatch
    )
    assert_rows_equal(result_df, database(odd_data).sql(statement(name)))


def test_running_accuracy_resumes_after_failure(
    spark, tmp_path, odd_data, classifier, monkeypatch
):
    job = RunningAccuracy(spark, str(tmp_path / "job"), classifier)
    job.initialize(Dataset(spark, odd_data).gold())
    updates = read_records(odd_data, "gold_updates")
    result_df = run_with_failure_and_replay(
        job, tmp_path / "arrivals", "gold_updates", updates, monkeypatch
    )
    assert_rows_equal(
        result_df, database(odd_data).sql(statement("stream_running_accuracy"))
    )


def test_late_arriving_judgement_merges_two_sessions(spark, tmp_path):
    start, middle, end = (
        at(f"2025-03-01 {time}") for time in ("10:00", "10:30", "11:00")
    )
    job = AnnotatorSessions(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "arrivals"

    def process_batch(*judgements) -> list[tuple]:
        records = [
            {"judgement_id": n, "worker_id": 1, "judged_at": t} for n, t in judgements
        ]
        write_input_file(input_dir, "feedback", records)
        return rows(
            job.catch_up(
                read_parquet_stream(spark, str(input_dir), schemas.FEEDBACK_SCHEMA)
            )
        )

    assert_rows_equal(
        process_batch((1, start), (3, end)),
        [(1, start, start, 1, None), (1, end, end, 1, None)],
    )
    assert_rows_equal(
        process_batch((2, middle), (3, end)), [(1, start, end, 3, 1800.0)]
    )


def test_streaming_ingest_reports_rejected_file_and_continues(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    job = FileIngest(spark, str(tmp_path / "job"))
    query = job.start(job.watch(str(exports_dir)), every="200 milliseconds")
    try:
        # Synthetic exports: the second has a duplicate column name and the third duplicates the first.
        for file_id, content in enumerate(
            ["text\nhello\n", "text,TEXT\na,b\n", "text\nhello\n"]
        ):
            (tmp_path / "upload").write_text(content)
            (tmp_path / "upload").rename(exports_dir / f"{file_id}__day.csv")
            # Wait twice: the first call may return after a listing that began before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.read().select("file_id", "text"), [(0, "hello"), (2, "hello")]
    )
    assert rows(job.problems.read()) == [(1, "1__day.csv", "header_collision", 1)]


def test_multi_file_table_is_replayed_without_copying(
    spark, tmp_path, odd_data, monkeypatch
):
    feedback_df = Dataset(spark, odd_data).feedback()
    feedback_df.repartition(4).write.parquet(str(tmp_path / "feedback.parquet"))
    monkeypatch.setattr(
        replay, "new_work_folder", lambda *_: pytest.fail("The table was copied")
    )
    expected = database(odd_data).sql(statement("stream_top_negative_reasons"))
    assert_rows_equal(
        queries.stream_top_negative_reasons(spark, str(tmp_path)), expected
    )

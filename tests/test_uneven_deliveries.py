"""Tests for file size skew, where a few files hold most records. All file contents are synthetic."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from cabinvoice import settings
from cabinvoice.jobs import ingest
from cabinvoice.sources.csv_records import scan_records
from cabinvoice.sources.deliveries import read_folder_splits
from cabinvoice.sources.tables import create_temp_table
from tests.support import configured, rows

DELIVERY_LENGTHS = [300] * 40 + [1] * 280


@pytest.fixture
def folder(spark, tmp_path):
    for file_id, record_count in enumerate(DELIVERY_LENGTHS):
        csv_body = "".join(f"{file_id * 1000 + n},hello\n" for n in range(record_count))
        (tmp_path / f"{file_id}.csv").write_text(f"judgement_id,text\n{csv_body}")
    with configured(spark, {settings.CSV_PIECE_BYTES.key: 10_000}):
        yield str(tmp_path)


def assert_balanced_across_tasks(df, task_col):
    row_counts = [
        count
        for _, count in rows(df.select(task_col.alias("task")).groupBy("task").count())
    ]
    assert sum(row_counts) == sum(DELIVERY_LENGTHS)
    assert max(row_counts) < 0.75 * sum(row_counts)


def test_scan_distributes_large_files_across_tasks(spark, folder):
    assert_balanced_across_tasks(
        scan_records(read_folder_splits(spark, folder)), spark_partition_id()
    )


def test_ingest_distributes_large_files_across_tasks(spark, folder):
    table = create_temp_table(spark, "feedback")
    ingest.ingest_feedback(spark, folder, table)
    assert_balanced_across_tasks(table.read(), input_file_name())


def test_merge_distributes_large_files_across_tasks(spark, folder, monkeypatch):
    table = create_temp_table(spark, "feedback")
    parse_results = []
    monkeypatch.setattr(ingest, "report_problems", parse_results.append)
    inserted_df = ingest.merge_new_judgements(
        spark, folder, table, create_temp_table(spark, "unidentified")
    )
    assert inserted_df.count() == sum(DELIVERY_LENGTHS)
    assert_balanced_across_tasks(parse_results[0].accepted(), input_file_name())

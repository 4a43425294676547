"""Test batch job outputs, including after reruns and failures."""

import json
from pathlib import Path

import pytest

from cabinvoice import cli, schemas, settings
from cabinvoice.jobs import exports, ingest, labelled_export, quality, refresh, scoring
from cabinvoice.jobs.daily_summary import DailySummary
from cabinvoice.jobs.live_results import LiveResults
from cabinvoice.sources import folders
from cabinvoice.sources.dataset import TABLE_CONF_PREFIX, Dataset
from cabinvoice.sources.deliveries import extract_archive
from cabinvoice.sources.tables import ParquetTable
from cabinvoice.streaming import ingest as file_stream
from tests import brute_force
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    create_feedback_df,
    create_df,
    rows,
    inject_failure_at_call,
)


@pytest.fixture
def deliveries(tmp_path) -> str:
    """Write three synthetic exports: one valid, one with an over-wide record, and one to be rejected."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "1__a.csv").write_text(
        "judgement_id,text\n1,first\n2,new\n,no id\n2,twin\n"
    )
    (export_dir / "2__b.csv").write_text(
        "TEXT,judgement_id\nlater twin,2\ntoo,3,wide\n"
    )
    (export_dir / "3__c.csv").write_text("text, text\na,b\n")
    return str(export_dir)


def stored(spark, base_dir: Path, name: str) -> ParquetTable:
    return ParquetTable(spark, str(base_dir / name))


def test_ingest_reports_problems_and_appends_duplicates_on_rerun(
    spark, tmp_path, deliveries
):
    table = stored(spark, tmp_path, "feedback")
    for _ in range(2):
        problems_df = ingest.ingest_feedback(spark, deliveries, table)
    expected = [
        (2, "2__b.csv", "wide_record", 1),
        (3, "3__c.csv", "header_collision", 1),
    ]
    assert_rows_equal(problems_df, expected)
    assert table.read().schema == schemas.FEEDBACK_SCHEMA
    assert table.read().count() == 10


def test_merge_retry_does_not_lose_or_duplicate_rows(
    spark, tmp_path, deliveries, monkeypatch
):
    table = stored(spark, tmp_path, "feedback")
    quarantine_table = stored(spark, tmp_path, "aside")
    table.append(create_feedback_df(spark, [{"judgement_id": 1, "text": "stored"}] * 2))
    inject_failure_at_call(monkeypatch, folders, "move_data_files", call=1)
    with pytest.raises(Stopped):
        ingest.merge_new_judgements(spark, deliveries, table, quarantine_table)
    inserted_counts = [
        ingest.merge_new_judgements(spark, deliveries, table, quarantine_table).count()
        for _ in range(2)
    ]
    assert inserted_counts == [1, 0]
    assert_rows_equal(table.read().select("text"), [("stored",), ("stored",), ("new",)])
    assert_rows_equal(quarantine_table.read().select("file_id", "text"), [(1, "no id")])


def test_scoring_overwrites_existing_table(spark, tmp_path, classifier):
    table = stored(spark, tmp_path, "results")
    table.append(spark.range(4))
    gold_df = create_df(
        spark, schemas.GOLD_SCHEMA, [(1, "good", "positive"), (2, "good", None)]
    )
    assert scoring.score_and_store(gold_df, classifier, table).accuracy_text == "50.00%"
    assert_rows_equal(
        table.read(),
        [(1, "good", "positive", "positive", 1), (2, "good", "positive", None, 0)],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path, odd_data):
    feedback_df = Dataset(spark, odd_data).feedback()
    valid_table = stored(spark, tmp_path, "passed")
    quarantine_table = stored(spark, tmp_path, "quarantine")
    quality.validate_feedback(feedback_df, valid_table, quarantine_table)
    assert_rows_equal(
        valid_table.read().union(quarantine_table.read().drop("failed_columns")),
        feedback_df,
    )


def test_export_overwrites_previous_output_and_keeps_null_fields(spark, tmp_path):
    for airline in ("Alder", None):
        feedback_df = create_feedback_df(
            spark, [{"airline": airline, "airline_sentiment": "negative"}]
        )
        exports.export_charts(feedback_df, str(tmp_path))

    def read_export(dataset: str) -> list[dict]:
        files = sorted((tmp_path / dataset).glob("part-*"))
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert read_export("sentiment") == [
        {"airline": None, "sentiment": "negative", "count": 1}
    ]
    assert read_export("avg_trust") == [{"airline": None, "avg_trust": None}]
    assert read_export("negative_reason") == []


def test_daily_summary_is_idempotent_on_batch_replay(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    for _ in range(2):
        summary.initialize(create_feedback_df(spark, [{"trust": 0.25}]))
        summary.add(
            create_feedback_df(spark, [{"trust": 0.75, "text": "late"}, {}]), batch=1
        )
    assert rows(summary.read()) == [(None, None, 3, 0, 1, 0.5)]


def test_out_of_order_update_does_not_restore_withdrawn_row(
    spark, tmp_path, classifier
):
    earlier = at("2025-03-01 10:00:00")
    later = at("2025-03-01 10:01:00")
    first_batch = [(1, 1, later, True), (2, 2, later, None, "bad", "negative")]
    second_batch = [(3, 1, earlier, False, "good", "positive"), (4, 2, earlier, True)]
    live_results = LiveResults(spark, str(tmp_path), classifier)
    live_results.initialize(
        create_df(spark, schemas.GOLD_SCHEMA, [(1, "good", "positive")])
    )
    live_results.apply(create_df(spark, schemas.GOLD_UPDATES_SCHEMA, first_batch))
    assert live_results.changes(
        create_df(spark, schemas.GOLD_UPDATES_SCHEMA, first_batch + second_batch),
        version=2,
    ).isEmpty()
    assert rows(live_results.read()) == [(2, "bad", "negative", "negative", 1)]


def test_refresh_produces_same_outputs_after_repeated_failures(
    spark, tmp_path, odd_data, classifier, monkeypatch
):
    dataset = Dataset(spark, odd_data)
    args = (
        spark,
        extract_archive(dataset.feedback_files()),
        dataset.gold(),
        classifier,
        str(tmp_path),
    )
    # Fail once between writing the exports and committing the checkpoint, then while writing a report.
    inject_failure_at_call(monkeypatch, file_stream, "report_problems", call=1)
    inject_failure_at_call(monkeypatch, ParquetTable, "replace", call=6)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped in"):
            refresh.refresh_dashboard(*args, history=dataset.feedback())
    metrics = refresh.refresh_dashboard(*args, history=dataset.feedback())
    assert_rows_equal(metrics, brute_force.refresh_dashboard(odd_data))


def test_cli_ingests_and_queries_data(spark, tmp_path, deliveries, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(["ingest", deliveries, str(tmp_path / "feedback.parquet")])
    query = "SELECT upper(text) FROM feedback WHERE judgement_id = :id"
    cli.main(["sql", query, "--param", "id=1", "--data", str(tmp_path)])
    cli.main(
        [
            "query",
            "table_shape",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "shape"),
        ]
    )
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(
        word in output for word in ("header_collision", "FIRST", "delays_by_airline")
    )
    assert rows(stored(spark, tmp_path, "shape").read()) == [(5, 15)]


def test_rows_without_id_are_quarantined_once_across_chunk_sizes_and_reused_file_names(
    spark, tmp_path, configure
):
    export_path = tmp_path / "export.csv"
    table = stored(spark, tmp_path, "feedback")
    quarantine_table = stored(spark, tmp_path, "aside")
    for chunk_bytes, records in [
        (10**6, "same\n" * 30),
        (40, "same\n" * 30),
        (10**6, "new\n"),
    ]:
        configure(settings.CSV_PIECE_BYTES.key, chunk_bytes)
        export_path.write_text("text\n" + records)
        ingest.merge_new_judgements(spark, str(export_path), table, quarantine_table)
    assert_rows_equal(
        quarantine_table.read().groupBy("text").count(), [("same", 30), ("new", 1)]
    )


def test_exported_texts_round_trip(spark, tmp_path):
    texts = [
        " pad ",
        'a,"b"',
        '"',
        "back\\",
        '\\"',
        "one\r\ntwo\rthree\n",
        "\0😡\ufeff",
        "é" * 70_000,
    ]
    vote = {"worker_id": 1, "airline_sentiment": "neutral"}
    feedback_df = create_feedback_df(
        spark, [vote | {"tweet_id": n, "text": t} for n, t in enumerate(texts)]
    )
    exported_df = labelled_export.export_labelled_tweets(
        feedback_df, str(tmp_path / "out [1]")
    )
    assert_rows_equal(exported_df.select("tweet_id", "text"), list(enumerate(texts)))


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Yield a function that runs the CLI in the test Spark session and returns its stdout."""

    def run(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    yield run
    spark.conf.unset(TABLE_CONF_PREFIX + "feedback")


def test_cli_paginates_scored_results(tmp_path, odd_data, command):
    (tmp_path / "gold.csv").write_text(
        "text,airline_sentiment_gold\nzulu,neutral\nalfa,neutral\n"
    )
    command(
        "score",
        tmp_path / "results",
        "--files",
        tmp_path / "gold.csv",
        "--data",
        odd_data,
    )
    page = command("page", tmp_path / "results", "--page", 2, "--per-page", 1)
    assert "alfa" in page and "zulu" not in page


def test_cli_ingests_with_explicit_encodings_and_queries_catalog_table(
    tmp_path, command
):
    export_path = tmp_path / "export.csv"
    table = "catalog:loaded_by_hand"
    export_path.write_bytes("text\nlate €".encode())
    for encoding in ("UTF-8", "cp1252", "latin-1"):
        command("ingest", export_path, table, "--encoding", encoding)
    with pytest.raises(ValueError, match="choose from"):
        command("ingest", export_path, table, "--encoding", "koi8-r")
    output = command("sql", "SELECT text FROM feedback", "--table", f"feedback={table}")
    assert all(text in output for text in ("late €", "late â‚¬", "late â\x82¬"))
    assert " 3|" in command("query", "delays_total", "--table", f"feedback={table}")
    assert " 3.0|" in command("reports", table, "--pattern", "LATE?")

"""Command-line interface. Run with `python -m cabinvoice COMMAND` or through spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cabinvoice import catalog, schemas
from cabinvoice.jobs import ingest, labelled_export, refresh, scoring
from cabinvoice.plans import drilldown, overview, results
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import build_session
from cabinvoice.sources.addresses import read_with_schema, resolve_table
from cabinvoice.sources.csv_audit import profile_files
from cabinvoice.sources.dataset import TABLE_CONF_PREFIX, Dataset
from cabinvoice.sources.deliveries import read_folder_splits
from cabinvoice.streaming.accuracy import RunningAccuracy
from cabinvoice.streaming.classify import FeedbackClassificationJob
from cabinvoice.streaming.consensus import LiveConsensus
from cabinvoice.streaming.ingest import FileIngest
from cabinvoice.streaming.replay import read_parquet_stream
from cabinvoice.streaming.reports import HourlyDelays, TopReasons
from cabinvoice.streaming.sessions import AnnotatorSessions

_FEEDBACK_STREAMS = {
    "delays": HourlyDelays,
    "reasons": TopReasons,
    "consensus": LiveConsensus,
    "sessions": AnnotatorSessions,
}
_DATA_HELP = "folder of the input tables, each as NAME.parquet"
_TABLE_HELP = (
    "a Parquet folder, catalog:NAME, or database:NAME for the configured database"
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cabinvoice").setLevel(logging.INFO)
    options.run(build_session(options.master, dict(options.conf)), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cabinvoice", description="Airline feedback analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    query_parser = add_command("query", _query)
    sql_parser = add_command("sql", _sql)
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    for subparser in (query_parser, sql_parser):
        subparser.add_argument("--data", default=".", help=_DATA_HELP)
        subparser.add_argument(
            "--table",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=TABLE",
            help=f"read an input such as feedback from {_TABLE_HELP}",
        )
    reports_parser = add_command("reports", _reports)
    export_parser = add_command("export", _export)
    for subparser in (reports_parser, export_parser):
        subparser.add_argument("table", help=f"the feedback: {_TABLE_HELP}")
    reports_parser.add_argument(
        "--pattern", help="a regular expression for delays, instead of keywords"
    )
    export_parser.add_argument("folder", help="the folder of CSV files to replace")
    for subparser in (query_parser, sql_parser, reports_parser):
        subparser.add_argument("--output", help=f"replace this table: {_TABLE_HELP}")
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )

    inspect_parser = add_command("inspect", _inspect)
    ingest_parser = add_command("ingest", _ingest)
    for subparser in (inspect_parser, ingest_parser):
        subparser.add_argument("exports", help="a CSV file or a folder of them")
        subparser.add_argument(
            "--encoding", help="such as UTF-8 or latin-1; by default detected"
        )
    inspect_parser.add_argument(
        "--rows", type=int, default=20, help="how many files to print"
    )
    ingest_parser.add_argument("table", help=_TABLE_HELP)
    ingest_parser.add_argument(
        "--merge",
        metavar="TABLE",
        help="add only unknown judgements; rows without an id go here",
    )

    score_parser = add_command("score", _score)
    score_parser.add_argument("table", help=_TABLE_HELP)
    score_parser.add_argument("--data", required=True, help=_DATA_HELP)
    score_parser.add_argument(
        "--files", help="score these labelled CSV files instead of the gold table"
    )
    score_parser.add_argument("--emoji", action="store_true", help="let emoji count")

    page_parser = add_command("page", _page)
    page_parser.add_argument("table", help=_TABLE_HELP)
    page_parser.add_argument("--page", type=int, default=1)
    page_parser.add_argument("--per-page", type=int, default=results.PAGE_SIZE)

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "exports", help="the folder that CSV exports are delivered to"
    )
    refresh_parser.add_argument("output", help="the folder of the tables and reports")
    refresh_parser.add_argument("--data", required=True, help=_DATA_HELP)
    refresh_parser.add_argument(
        "--history", action="store_true", help="start from DATA's feedback"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=["ingest", "classify", "accuracy", *_FEEDBACK_STREAMS]
    )
    stream_parser.add_argument(
        "source", help="the folder to watch: CSV for ingest, otherwise Parquet"
    )
    stream_parser.add_argument(
        "output", help="the folder of the job's tables and progress"
    )
    stream_parser.add_argument(
        "--data", default=".", help=f"for classify and accuracy: {_DATA_HELP}"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default catch up and print"
    )
    return parser


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<31}{query.__doc__}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    _apply_table_overrides(spark, options)
    _write_or_show(
        catalog.get_all_queries()[options.name](spark, options.data), options
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ad hoc SQL against the `feedback` table, with :name parameters."""
    _apply_table_overrides(spark, options)
    parameters = {name: _parse_value(text) for name, text in options.param}
    feedback = Dataset(spark, options.data).feedback()
    _write_or_show(drilldown.run_sql(feedback, options.statement, parameters), options)


def _apply_table_overrides(spark: SparkSession, options: argparse.Namespace) -> None:
    for name, location in options.table:
        spark.conf.set(TABLE_CONF_PREFIX + name, location)


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the dashboard's ten feedback reports from a stored table."""
    feedback = read_with_schema(
        resolve_table(spark, options.table), schemas.FEEDBACK_SCHEMA
    )
    _write_or_show(overview.build_feedback_reports(feedback, options.pattern), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export tweets that have votes, with their labels, as CSV files for `score --files`."""
    feedback = read_with_schema(
        resolve_table(spark, options.table), schemas.FEEDBACK_SCHEMA
    )
    exported = labelled_export.export_labelled_tweets(feedback, options.folder)
    print(f"Exported {exported.count()} tweets")


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the encoding, size and errors of CSV exports without ingesting them, worst first."""
    profiles = profile_files(
        read_folder_splits(spark, options.exports, options.encoding)
    )
    profiles.orderBy("status", desc("wide_records"), "file_name").show(options.rows, 60)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV exports of judgements into the feedback table."""
    table = resolve_table(spark, options.table)
    if options.merge:
        quarantine_table = resolve_table(spark, options.merge)
        inserted = ingest.merge_new_judgements(
            spark, options.exports, table, quarantine_table, options.encoding
        )
        print(f"Added {inserted.count()} judgements")
    else:
        ingest.ingest_feedback(spark, options.exports, table, options.encoding).show(
            truncate=False
        )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify the expert-labelled tweets and overwrite the results table."""
    dataset = Dataset(spark, options.data)
    table = resolve_table(spark, options.table)
    classifier = Classifier.of(dataset, options.emoji)
    if options.files:
        _, skipped = scoring.score_files(spark, options.files, classifier, table)
        skipped.show(truncate=False)
    else:
        scoring.score_and_store(dataset.gold(), classifier, table)


def _page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print one page of a results table."""
    stored_results = resolve_table(spark, options.table).read()
    results.results_page(stored_results, options.page, options.per_page).show(
        options.per_page, 60
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new exports, rescore and publish every report. Safe to rerun after an interruption."""
    dataset = Dataset(spark, options.data)
    history = dataset.feedback() if options.history else None
    refresh.refresh_dashboard(
        spark,
        options.exports,
        dataset.gold(),
        Classifier.of(dataset),
        options.output,
        history,
    ).show(truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates tables as files arrive in a folder."""
    dataset = Dataset(spark, options.data)
    match options.job:
        case "ingest":
            job = FileIngest(spark, options.output)
            source = job.watch(options.source)
        case "accuracy":
            job = RunningAccuracy(spark, options.output, Classifier.of(dataset))
            job.initialize(dataset.gold())
            source = read_parquet_stream(
                spark, options.source, schemas.GOLD_UPDATES_SCHEMA
            )
        case "classify":
            job = FeedbackClassificationJob(
                spark, options.output, Classifier.of(dataset)
            )
            source = read_parquet_stream(spark, options.source, schemas.FEEDBACK_SCHEMA)
        case name:
            job = _FEEDBACK_STREAMS[name](spark, options.output)
            source = read_parquet_stream(spark, options.source, schemas.FEEDBACK_SCHEMA)
    job.start(source, options.every).awaitTermination()
    job.read().show(truncate=60)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        resolve_table(result.sparkSession, options.output).replace(result)
    else:
        result.show(options.rows, 60)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> Any:
    """Parse `text` as JSON, such as a number or boolean, falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text

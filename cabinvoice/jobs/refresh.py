"""Single entry point to ingest new exports, rescore the labelled tweets and publish all reports.

Every stage either tracks its progress or overwrites its output, so an interrupted run can be
safely restarted. If a stage fails, its exception propagates and ends the run.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cabinvoice import schemas
from cabinvoice.functions.numbers import total
from cabinvoice.jobs.scoring import score_and_store
from cabinvoice.plans import complaints, delays, results, trust
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import run_concurrently
from cabinvoice.sources.tables import ParquetTable
from cabinvoice.streaming.ingest import FileIngest

FEEDBACK_REPORTS = {
    "top_negative_reasons": complaints.top_negative_reasons,
    "country_complaints": complaints.country_complaints,
    "trust_by_channel": trust.trust_by_channel,
    "negatives_by_airline": complaints.negatives_by_airline,
    "sentiment_distribution": complaints.sentiment_distribution,
    "trust_by_airline": trust.trust_by_airline,
    "top_complaint_countries": complaints.top_complaint_countries,
    "reason_distribution": complaints.reason_distribution,
}
RESULTS_REPORTS = {
    "sentiment_results_page": results.results_page,
    "overall_accuracy": results.overall_accuracy,
}

# The column summed to compute each output's control total.
CONTROL_COLUMNS = {
    "sentiment_results": "accuracy_score",
    "delays_by_airline": "count",
    "delays_by_location": "count",
    "delays_total": "total_delays",
    "top_negative_reasons": "reason_count",
    "country_complaints": "complaint_count",
    "negatives_by_airline": "count",
    "sentiment_distribution": "negative",
    "top_complaint_countries": "complaints_count",
    "reason_distribution": "count",
    "sentiment_results_page": "correct",
    "overall_accuracy": "correct_count",
}


def refresh_dashboard(
    spark: SparkSession,
    exports: str,
    gold: DataFrame,
    classifier: Classifier,
    output: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Refresh all tables under `output` and return (name, row_count, total) for each.

    `exports` is the CSV input directory; each file is loaded exactly once across runs. `history`
    holds earlier judgements used to backfill the feedback table, and is also loaded only once.
    """
    ingest = FileIngest(spark, output)
    results_table = ParquetTable(
        spark, f"{output}/sentiment_results", schemas.SENTIMENT_RESULTS_SCHEMA
    )

    def load_feedback() -> None:
        if history is not None:
            ingest.table.append_once(history, "history")
        ingest.catch_up(ingest.watch(exports))

    stages = [load_feedback, lambda: score_and_store(gold, classifier, results_table)]
    run_concurrently(spark, lambda stage: stage(), stages)
    report_tables = publish_reports(
        ingest.read(), results_table.read(), f"{output}/reports"
    )
    return control_totals(
        {"feedback": ingest.table, "sentiment_results": results_table, **report_tables}
    )


def publish_reports(
    feedback: DataFrame, results_df: DataFrame, output_dir: str
) -> dict[str, ParquetTable]:
    """Overwrite `<output_dir>/<name>` for each dashboard report."""
    spark = feedback.sparkSession
    delay_reports = delays.build_delay_reports(feedback)

    def publish_report(name: str) -> tuple[str, ParquetTable]:
        if name in FEEDBACK_REPORTS:
            report_df = FEEDBACK_REPORTS[name](feedback)
        elif name in RESULTS_REPORTS:
            report_df = RESULTS_REPORTS[name](results_df)
        else:
            report_df = delay_reports[name]
        table = ParquetTable(spark, f"{output_dir}/{name}", report_df.schema)
        table.replace(report_df)
        return name, table

    report_names = [*FEEDBACK_REPORTS, *RESULTS_REPORTS, *delay_reports]
    return dict(run_concurrently(spark, publish_report, report_names))


def control_totals(tables: dict[str, ParquetTable]) -> DataFrame:
    def compute_totals(name: str, table: ParquetTable) -> DataFrame:
        control_total = (
            total(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
        )
        return table.read().agg(
            lit(name).alias("name"),
            count("*").alias("row_count"),
            control_total.cast("long").alias("total"),
        )

    return reduce(DataFrame.union, [compute_totals(*entry) for entry in tables.items()])

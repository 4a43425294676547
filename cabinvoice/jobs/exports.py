"""Export data files for the dashboard front end."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cabinvoice.functions.records import to_json_record
from cabinvoice.operators.paging import PAGE_SIZE, add_row_numbers
from cabinvoice.operators.ranking import order_by_count_desc
from cabinvoice.plans import complaints, trust
from cabinvoice.plans.results import paginate_results
from cabinvoice.session import run_concurrently
from cabinvoice.sources import folders
from cabinvoice.sources.tables import Table


@dataclass(frozen=True)
class ChartSpec:
    """A chart's report, sort order and JSON field names (label first, value last)."""

    dataset: str
    report: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]]
    fields: tuple[str, ...]


CHARTS = (
    ChartSpec(
        "sentiment",
        complaints.negatives_by_airline,
        lambda: order_by_count_desc("count", "airline"),
        ("airline", "sentiment", "count"),
    ),
    ChartSpec(
        "avg_trust",
        trust.trust_by_airline,
        trust.most_trusted_first,
        ("airline", "avg_trust"),
    ),
    ChartSpec(
        "country",
        complaints.top_complaint_countries,
        lambda: order_by_count_desc("count", "country"),
        ("country", "count"),
    ),
    ChartSpec(
        "negative_reason",
        complaints.reason_distribution,
        lambda: order_by_count_desc("count", "reason"),
        ("reason", "count"),
    ),
)


def export_charts(feedback: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/<dataset>` with each chart's sorted records as JSON Lines.

    Returns the exported rows as (dataset, position, label, value, record).
    """
    spark = feedback.sparkSession

    def export_chart(chart: ChartSpec) -> DataFrame:
        numbered_df = add_row_numbers(
            chart.report(feedback).toDF(*chart.fields), chart.order()
        ).rows
        records_df = numbered_df.select(
            lit(chart.dataset).alias("dataset"),
            "position",
            col(chart.fields[0]).alias("label"),
            col(chart.fields[-1]).cast("double").alias("value"),
            to_json_record(*chart.fields).alias("record"),
        )
        folders.write_and_swap(
            spark,
            f"{output_dir}/{chart.dataset}",
            records_df.select("record").write.text,
        )
        return records_df

    return reduce(DataFrame.union, run_concurrently(spark, export_chart, CHARTS))


def export_pages(results: DataFrame, target: Table, page_size: int = PAGE_SIZE) -> None:
    """Overwrite `target` with paginated results, sorted by `page` to enable data skipping."""
    target.replace(paginate_results(results, page_size))

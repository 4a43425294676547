"""The dashboard's ten feedback reports as one table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from cabinvoice.operators.paging import add_row_numbers
from cabinvoice.operators.ranking import order_by_count_desc
from cabinvoice.plans import complaints, delays, trust
from cabinvoice.session import run_concurrently


def build_feedback_reports(
    feedback: DataFrame, pattern: str | None = None
) -> DataFrame:
    """(report, position, label, detail, value, second_value) for every row of every report.

    The labels are a row's first two strings and the values its first two numbers. A regular
    expression `pattern` replaces the usual keywords of the delay reports.
    """
    reports = delays.build_delay_reports(feedback, pattern=pattern) | {
        report.__name__: report(feedback)
        for report in (
            complaints.top_negative_reasons,
            complaints.country_complaints,
            trust.trust_by_channel,
            complaints.negatives_by_airline,
            trust.trust_by_airline,
            complaints.top_complaint_countries,
            complaints.reason_distribution,
        )
    }
    by_reason = order_by_count_desc("reason_count", "negativereason")
    orders = {
        "delays_by_airline": order_by_count_desc("count", "airline"),
        "delays_by_location": order_by_count_desc("count", "location"),
        "delays_total": ["total_delays"],
        "top_negative_reasons": [asc_nulls_last("airline"), *by_reason],
        "country_complaints": order_by_count_desc("complaint_count", "country"),
        "trust_by_channel": ["channel"],
        "negatives_by_airline": order_by_count_desc("count", "airline"),
        "trust_by_airline": trust.most_trusted_first(),
        "top_complaint_countries": order_by_count_desc("complaints_count", "country"),
        "reason_distribution": order_by_count_desc("count", "negativereason"),
    }

    def listed(name: str) -> DataFrame:
        kinds = reports[name].dtypes
        strings = [column for column, kind in kinds if kind == "string"]
        numbers = [column for column, kind in kinds if kind != "string"]
        return add_row_numbers(reports[name], orders[name]).rows.select(
            lit(name).alias("report"),
            "position",
            *_take_first_columns(strings, "string", "label", "detail"),
            *_take_first_columns(numbers, "double", "value", "second_value"),
        )

    return reduce(
        DataFrame.union, run_concurrently(feedback.sparkSession, listed, orders)
    )


def _take_first_columns(columns: list[str], kind: str, *names: str) -> list[Column]:
    values = [*map(col, columns), *[lit(None)] * len(names)]
    return [value.cast(kind).alias(name) for value, name in zip(values, names)]

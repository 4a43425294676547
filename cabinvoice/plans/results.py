"""Pagination and overall accuracy for the stored classification results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, count, lit

from cabinvoice.functions.labels import match_flag
from cabinvoice.functions.numbers import exact_percentage, format_percent, total
from cabinvoice.operators.paging import (
    PAGE_SIZE,
    add_row_numbers,
    count_pages,
    get_page_number,
    paginate,
)


def _is_correct() -> Column:
    return match_flag(col("sentiment_analysis"), col("airline_sentiment_gold"))


def _display_columns() -> list[Column]:
    return [
        col("text").alias("tweet_text"),
        col("sentiment_analysis").alias("predicted_sentiment"),
        col("airline_sentiment_gold").alias("actual_sentiment"),
        _is_correct().alias("correct"),
    ]


def results_page(
    results: DataFrame, page: int = 1, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of results ordered by row_id, with the total page count."""
    total_pages = count_pages(results, per_page).scalar().alias("total_pages")
    page_df = paginate(results, "row_id", page, per_page)
    return page_df.select("row_id", *_display_columns(), total_pages)


def paginate_results(
    results: DataFrame, per_page: int = PAGE_SIZE, *extra_cols: str
) -> DataFrame:
    """Return every result with its page number, position within the page and any `extra_cols`."""
    numbered_df, row_count = add_row_numbers(results, ["row_id"])
    return numbered_df.select(
        "row_id",
        get_page_number(col("position"), per_page).alias("page"),
        ((col("position") - 1) % per_page + 1).alias("position"),
        get_page_number(lit(row_count).cast("long"), per_page).alias("total_pages"),
        *_display_columns(),
        *extra_cols,
    )


def overall_accuracy(results: DataFrame) -> DataFrame:
    """Compute the percentage of results that match their gold label, or 0 for an empty table."""
    counts = results.agg(
        count("*").alias("row_count"), total(_is_correct()).alias("correct_count")
    )
    percentage = coalesce(
        exact_percentage(col("correct_count"), col("row_count")), lit(0)
    )
    return counts.withColumns(
        {
            "overall_accuracy": bround(percentage, 2).cast("double"),
            "accuracy_text": format_percent(percentage),
        }
    )

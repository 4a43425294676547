"""Exploratory queries. Each isolates one transformation used by the reports and is named after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, trim

from cabinvoice.crowd.grading import is_test
from cabinvoice.functions import labels, numbers
from cabinvoice.functions.labels import is_complaint
from cabinvoice.operators import paging, ranking
from cabinvoice.operators.quantiles import Histogram
from cabinvoice.plans import complaints, delays, drilldown, trust
from cabinvoice.sources.dataset import Dataset


def _read_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).feedback()


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the feedback table."""
    feedback = _read_feedback(spark, data_dir)
    column_count = lit(len(feedback.columns)).cast("long")
    return feedback.agg(
        count("*").alias("row_count"), column_count.alias("column_count")
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dashboard's judgement columns and rename them to their display names."""
    display_names = {
        "country": "location",
        "trust": "trust_score",
        "text": "tweet_text",
    }
    return (
        _read_feedback(spark, data_dir)
        .select("judgement_id", *display_names)
        .withColumnsRenamed(display_names)
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used by the complaint reports."""
    complaint_rows = _read_feedback(spark, data_dir).filter(is_complaint())
    return complaint_rows.select("judgement_id", "airline", "country", "negativereason")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used by the trust reports: those with a channel and a trust score."""
    return trust.filter_rated_rows(_read_feedback(spark, data_dir)).select(
        "judgement_id", "channel", "trust"
    )


def filter_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose country is neither null nor a placeholder."""
    rows_with_country = _read_feedback(spark, data_dir).filter(complaints.has_country())
    return rows_with_country.select("judgement_id", "country")


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used by the delay reports."""
    return delays.filter_delay_mentions(_read_feedback(spark, data_dir)).select(
        "judgement_id", "text"
    )


def trim_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw country value with its trimmed form and row count."""
    counts = _read_feedback(spark, data_dir).groupBy("country").count()
    return counts.select("country", trim("country").alias("trimmed"), "count")


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints with null reasons filled with 'N/A'."""
    return filter_equals(spark, data_dir).fillna(
        {"negativereason": complaints.NO_REASON}
    )


def match_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each answer to a test tweet as correct (1) or incorrect (0)."""
    correct = labels.match_flag(col("airline_sentiment"), col("sentiment_gold"))
    test_judgements = _read_feedback(spark, data_dir).filter(is_test())
    return test_judgements.select("judgement_id", "channel", correct.alias("correct"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall accuracy of answers to test tweets."""
    return match_flag(spark, data_dir).agg(avg("correct").alias("accuracy"))


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's percentage of correct test answers, rounded half to even."""
    percentage = numbers.round_half_even(avg("correct") * 100).alias("percent_correct")
    return match_flag(spark, data_dir).groupBy("channel").agg(percentage)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each channel's percentage of correct test answers as a string."""
    accuracy_text = numbers.format_percent(
        numbers.exact_percentage(F.sum("correct"), count("*"))
    )
    return (
        match_flag(spark, data_dir)
        .groupBy("channel")
        .agg(accuracy_text.alias("accuracy_text"))
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per trust score rounded to two decimals, with ties rounded away from zero."""
    rounded_trust = numbers.round_half_up(numbers.finite_or_null(col("trust"))).alias(
        "trust"
    )
    return _read_feedback(spark, data_dir).groupBy(rounded_trust).count()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per airline and raw sentiment value, including nonstandard spellings."""
    return (
        _read_feedback(spark, data_dir).groupBy("airline", "airline_sentiment").count()
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trust score per country."""
    mean_trust = avg(numbers.finite_or_null(col("trust"))).alias("mean_trust")
    return _read_feedback(spark, data_dir).groupBy("country").agg(mean_trust)


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median trust score per airline, omitting airlines with no finite scores."""
    rated_rows = _read_feedback(spark, data_dir).filter(numbers.is_finite(col("trust")))
    summary = Histogram(rated_rows, "airline", "trust").summary({"median_trust": 0.5})
    return summary.select("airline", "median_trust")


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the complaint counts across all airlines."""
    counts = complaints.negatives_by_airline(_read_feedback(spark, data_dir))
    return counts.agg(numbers.total("count").alias("total_complaints"))


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full airline-by-sentiment count matrix."""
    return complaints.sentiment_matrix(_read_feedback(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct airlines, numbered by their largest per-sentiment row count, descending."""
    airlines = (
        group_count(spark, data_dir)
        .groupBy("airline")
        .agg(F.max("count").alias("count"))
    )
    numbered = paging.add_row_numbers(
        airlines, ranking.order_by_count_desc("count", "airline")
    )
    return numbered.rows.drop("count")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each country's judgement count to its test answer count (null if it has none)."""
    feedback = _read_feedback(spark, data_dir).filter(col("country").isNotNull())
    judgement_counts = feedback.groupBy("country").agg(count("*").alias("judgements"))
    test_counts = (
        feedback.filter(is_test()).groupBy("country").agg(count("*").alias("tests"))
    )
    return judgement_counts.join(test_counts, "country", "left")


def rank_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by complaint count for each airline, including ties."""
    counts = filter_equals(spark, data_dir).groupBy("airline", "country").count()
    return ranking.rank_top_k(counts, ["airline"], "count", k=5)


def top_item_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most frequent complaint reason, counting null as a reason."""
    counts = filter_equals(spark, data_dir).groupBy("country", "negativereason").count()
    top_reason = ranking.most_frequent_item("negativereason", "count").alias(
        "negativereason"
    )
    return counts.groupBy("country").agg(top_reason, F.max("count").alias("count"))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's row count, the overall total and its percentage of that total."""
    return ranking.add_percentage_of_total(
        _read_feedback(spark, data_dir).groupBy("channel").count(), "count"
    )


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all annotators with row numbers, by descending judgement count."""
    return paging.add_row_numbers(
        _count_by_annotator(spark, data_dir), _annotator_sort_order()
    ).rows


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten annotators by judgement count."""
    return (
        _count_by_annotator(spark, data_dir).orderBy(_annotator_sort_order()).limit(10)
    )


def _count_by_annotator(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_feedback(spark, data_dir).groupBy("worker_id").count()


def _annotator_sort_order() -> list:
    return ranking.order_by_count_desc("count", "worker_id")


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the expert-labelled tweets."""
    return paging.paginate(Dataset(spark, data_dir).gold(), "row_id", page=2)


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages of expert-labelled tweets."""
    return paging.count_pages(Dataset(spark, data_dir).gold())


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top three complaint reasons among high-trust annotators, using SQL."""
    parameters = {"min_trust": 0.8, "k": 3}
    return drilldown.run_sql(
        _read_feedback(spark, data_dir), drilldown.TRUSTED_REASONS_SQL, parameters
    )

"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabinvoice.plans import (
    complaints,
    delays,
    drilldown,
    estimates,
    terms,
    trends,
    trust,
)
from cabinvoice.sources.dataset import Dataset
from cabinvoice.sources.tables import create_temp_table


def delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count judgements whose tweet mentions a delay, per airline."""
    return delays.delays_by_airline(Dataset(spark, data_dir).feedback())


def delays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count judgements whose tweet mentions a delay, per country."""
    return delays.delays_by_location(Dataset(spark, data_dir).feedback())


def delays_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all judgements whose tweet mentions a delay."""
    return delays.delays_total(Dataset(spark, data_dir).feedback())


def delay_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the judgements that mention a delay, with their matched keywords."""
    return delays.delay_mentions(Dataset(spark, data_dir).feedback())


def delay_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and whole-word match counts for each delay keyword."""
    return delays.audit_keywords(Dataset(spark, data_dir).feedback())


def top_negative_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's five most frequent complaint reasons, including ties."""
    return complaints.top_negative_reasons(Dataset(spark, data_dir).feedback())


def reason_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count judgements per reason."""
    return complaints.reason_distribution(Dataset(spark, data_dir).feedback())


def negatives_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per airline."""
    return complaints.negatives_by_airline(Dataset(spark, data_dir).feedback())


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline-by-sentiment matrix for the dashboard's bar chart."""
    return complaints.sentiment_distribution(Dataset(spark, data_dir).feedback())


def top_complaint_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most complaints."""
    return complaints.top_complaint_countries(Dataset(spark, data_dir).feedback())


def country_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint count, percentage and top reason per raw country value."""
    return complaints.country_complaints(Dataset(spark, data_dir).feedback())


def country_complaints_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint count, percentage and top reason per trimmed country value."""
    return complaints.country_complaints(
        Dataset(spark, data_dir).feedback(), normalize_keys=True
    )


def complaint_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by airline, country and reason, with all subtotals."""
    return complaints.complaint_cube(Dataset(spark, data_dir).feedback())


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, sentiment, delay mentions and the top complaint reason per airline."""
    return complaints.airline_scorecard(Dataset(spark, data_dir).feedback())


def complaint_drilldown_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints about bags by airline and country, using parameterized SQL."""
    params = {"sentiment": "negative", "phrase": "bag", "min_count": 2}
    feedback = Dataset(spark, data_dir).feedback()
    return drilldown.run_sql(feedback, drilldown.PHRASE_BY_COUNTRY_SQL, params)


def trust_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median trust per channel."""
    return trust.trust_by_channel(Dataset(spark, data_dir).feedback())


def trust_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trust per airline."""
    return trust.trust_by_airline(Dataset(spark, data_dir).feedback())


def channel_trust_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trust quartiles, standard deviation and outlier count per channel."""
    return trust.channel_trust_spread(Dataset(spark, data_dir).feedback())


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily and rolling 7-day share of negative judgements."""
    return trends.daily_sentiment_trend(Dataset(spark, data_dir).feedback())


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily complaint spikes per airline, with the top reason for each."""
    return trends.complaint_spikes(Dataset(spark, data_dir).feedback())


def reason_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words for each complaint reason."""
    return terms.reason_terms(Dataset(spark, data_dir).feedback())


def approx_trust_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 trust per channel."""
    return estimates.estimate_trust_quantiles(Dataset(spark, data_dir).feedback())


def approx_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tweets and annotators in complaints from stored daily sketches."""
    sketches = estimates.build_daily_complaint_sketches(
        Dataset(spark, data_dir).feedback()
    )
    sketch_table = create_temp_table(spark, "complaint_sketches", sketches.schema)
    sketch_table.replace(sketches)
    return estimates.estimate_distinct_complaints(sketch_table.read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in complaints using bounded memory."""
    return estimates.estimate_frequent_words(Dataset(spark, data_dir).feedback())

"""Approximate reports from bounded-size sketches, for tables too large for exact aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from cabinvoice.functions.labels import is_complaint
from cabinvoice.functions.numbers import total
from cabinvoice.functions.times import utc_day
from cabinvoice.plans.trust import filter_rated_rows
from cabinvoice.sentiment.classifier import with_tokens

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
_SKETCH_ID_COLUMNS = {"tweets": "tweet_id", "annotators": "worker_id"}

# Word sketches are merged in two stages: within groups of this many partitions, then across groups.
_MERGE_FAN_IN = 256


def estimate_trust_quantiles(feedback: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p10, p50 and p90 trust per channel, with a rank error of at most 1 / accuracy."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx("trust", list(quantiles.values()), accuracy)
    return (
        filter_rated_rows(feedback)
        .groupBy("channel")
        .agg(
            count("*").alias("judgements"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def build_daily_complaint_sketches(feedback: DataFrame) -> DataFrame:
    """Build complaint counts and tweet/annotator HLL sketches per airline and UTC judgement day."""
    sketches = [
        hll_sketch_agg(id_col, _HLL_BITS).alias(name)
        for name, id_col in _SKETCH_ID_COLUMNS.items()
    ]
    return (
        feedback.filter(is_complaint())
        .groupBy("airline", utc_day(col("judged_at")).alias("day"))
        .agg(count("*").alias("complaints"), *sketches)
    )


def estimate_distinct_complaints(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tweets and annotators per airline and overall from any daily sketches."""
    agg_exprs = [total("complaints").alias("complaints")] + [
        coalesce(hll_sketch_estimate(hll_union_agg(name)), lit(0)).alias(name)
        for name in _SKETCH_ID_COLUMNS
    ]
    per_airline = (
        sketches.groupBy("airline")
        .agg(*agg_exprs)
        .select(lit(False).alias("all_airlines"), "*")
    )
    overall = sketches.agg(lit(True).alias("all_airlines"), *agg_exprs)
    return per_airline.unionByName(overall, allowMissingColumns=True)


def estimate_frequent_words(feedback: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find every word that accounts for at least 1 / `one_in` of the tokens in complaints.

    Words with at most half that frequency are never returned. A single pass builds a Misra-Gries
    sketch with a count error below a quarter of the target frequency, so a threshold at three
    quarters of the target satisfies both guarantees.
    """
    max_items_tracked = lit(12 * one_in)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_words = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        with_tokens(feedback.filter(is_complaint()).select("text"))
        .select(
            spark_partition_id().alias("partition"),
            explode_outer("tokens").alias("word"),
        )
        .dropna()
        .groupBy(floor(col("partition") / _MERGE_FAN_IN))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("word"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("tokens"),
        )
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("tokens").alias("total_tokens"))
        .select(inline(top_words).alias("word", "occurrences"), "total_tokens")
        .filter(col("occurrences") >= 0.75 * col("total_tokens") / one_in)
    )

"""Tests that per-task data volume stays bounded as the input grows. All rows are synthetic."""

from cabinvoice.jobs import quality
from cabinvoice.plans import complaints
from tests.shuffles import measure_max_shuffle_partitions
from tests.support import create_feedback_df, rows

COMPLAINTS = [{"airline_sentiment": "negative", "tweet_id": n} for n in range(1000)]


def test_complaint_cube_scales_shuffle_partitions_with_input(spark, tight_limits):
    feedback_df = create_feedback_df(spark, COMPLAINTS)
    actual = []
    num_partitions = measure_max_shuffle_partitions(
        spark, lambda: actual.extend(rows(complaints.complaint_cube(feedback_df)))
    )
    assert num_partitions >= 100
    assert [row[-2:] for row in actual] == [(1000, 1000)] * 8


def test_profile_table_scales_shuffle_partitions_with_input(spark, tight_limits):
    df = create_feedback_df(spark, COMPLAINTS).select("tweet_id")
    actual = []
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert (
        measure_max_shuffle_partitions(
            spark, lambda: actual.extend(rows(quality.profile_table(df)))
        )
        >= 100
    )
    assert actual == [("tweet_id", 1000, 0, 1000, None, None)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions

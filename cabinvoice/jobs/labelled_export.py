"""Export crowd judgements as labelled CSV files for the scoring job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, max_by, min_by, struct, when

from cabinvoice.crowd.consensus import tweet_consensus
from cabinvoice.functions.labels import is_label
from cabinvoice.sources import folders
from cabinvoice.sources.csv_tables import read_csv, overwrite_csv


def labelled_tweets(feedback: DataFrame) -> DataFrame:
    """Return (tweet_id, airline, text, airline_sentiment_gold, label_source) per tweet with votes.

    The airline and text come from the tweet's earliest judgement. The label is its latest gold
    label if it was used as a test tweet, falling back to the crowd consensus.
    """
    has_gold_label = col("golden") & is_label("sentiment_gold")
    tweets_df = feedback.groupBy("tweet_id").agg(
        min_by(struct("airline", "text"), "judgement_id").alias("earliest"),
        max_by("sentiment_gold", when(has_gold_label, col("judgement_id"))).alias(
            "known"
        ),
    )
    return tweets_df.join(tweet_consensus(feedback), "tweet_id").select(
        "tweet_id",
        "earliest.*",
        coalesce("known", "label").alias("airline_sentiment_gold"),
        when(isnull("known"), "crowd").otherwise("known").alias("label_source"),
    )


def export_labelled_tweets(feedback: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with `labelled_tweets` as CSV files, then read them back."""
    tweets_df = labelled_tweets(feedback)
    overwrite_csv(tweets_df, output_dir)
    return read_csv(
        feedback.sparkSession, folders.literal(output_dir), tweets_df.schema, "utf-8"
    )

"""Named queries that run the crowd analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabinvoice.crowd import agreement, consensus, grading, latent, rings
from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.sources.dataset import Dataset


def tweet_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trust-weighted sentiment label and confidence for each tweet."""
    return consensus.tweet_consensus(Dataset(spark, data_dir).feedback())


def classifier_vs_crowd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the classifier agrees with the crowd consensus, per airline."""
    dataset = Dataset(spark, data_dir)
    return consensus.classifier_vs_crowd(dataset.feedback(), Classifier.of(dataset))


def annotator_gold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotator's accuracy on test tweets and their latest trust score."""
    return grading.annotator_accuracy(Dataset(spark, data_dir).feedback())


def trust_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trust scores with accuracy on test tweets, per channel."""
    return grading.trust_calibration(Dataset(spark, data_dir).feedback())


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement (Krippendorff's alpha) per airline."""
    return agreement.agreement_by_airline(Dataset(spark, data_dir).feedback())


def annotator_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa for each pair of annotators who judged the same non-test tweets."""
    return agreement.agreement_by_pair(Dataset(spark, data_dir).feedback())


def annotator_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of annotators who may be copying one another."""
    return rings.annotator_rings(Dataset(spark, data_dir).feedback())


def latent_tweet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tweet's most likely true sentiment, accounting for annotator error rates."""
    return latent.infer_latent_labels(Dataset(spark, data_dir).feedback())

"""Cluster annotators by label distribution and trust."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from cabinvoice.functions.labels import LABELS, is_label
from cabinvoice.session import checkpoint, checkpoint_with_metrics

FEATURE_COLUMNS = [*(f"{label}_share" for label in LABELS), "mean_trust"]

_MAX_FIT_ATTEMPTS = 10


def build_annotator_features(feedback: DataFrame) -> DataFrame:
    """Compute each annotator's label shares and mean trust over deduplicated, valid judgements."""
    is_valid = is_label("airline_sentiment") & col("trust").between(0, 1)
    label_shares = [
        count_if(col("airline_sentiment") == label) / count("*") for label in LABELS
    ]
    return (
        feedback.filter(col("worker_id").isNotNull() & is_valid)
        .select("judgement_id", "worker_id", "airline_sentiment", "trust")
        .distinct()
        .groupBy("worker_id")
        .agg(*label_shares, avg("trust"))
        .toDF("worker_id", *FEATURE_COLUMNS)
    )


def annotator_segments(
    feedback: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return the annotator features with a k-means `segment` column.

    There are fewer than `num_segments` segments only if there are fewer distinct feature vectors.
    """
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    features = checkpoint(build_annotator_features(feedback))
    points, metrics = checkpoint_with_metrics(
        features.groupBy(*FEATURE_COLUMNS).count(), distinct=count("*")
    )
    k = min(num_segments, metrics["distinct"])
    if k < 2:
        return features.withColumn("segment", lit(0))
    model = _fit_without_empty_cluster(assembler.transform(points), k, seed)
    return model.transform(assembler.transform(features)).drop("features")


def _fit_without_empty_cluster(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with random initialisation if any cluster is empty.

    On very few points, k-means|| can pick too few initial centres; random initialisation cannot.
    """
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=k,
            weightCol="count",
            predictionCol="segment",
            initMode="random" if attempt else "k-means||",
            maxIter=50,
            seed=seed + attempt,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"Found no {k} non-empty segments in {_MAX_FIT_ATTEMPTS} attempts"
    )

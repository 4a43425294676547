"""Train and evaluate the models on a folder of tables. Models are saved in the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinvoice.functions.labels import NEGATIVE
from cabinvoice.learning import segments, text_model, topics, word_polarity
from cabinvoice.sentiment.evaluation import GOLD_LABEL_COLUMN
from cabinvoice.session import new_work_folder
from cabinvoice.sources.dataset import Dataset
from cabinvoice.sources.tables import create_temp_table


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on crowd labels, save and reload it, and classify the gold tweets."""
    dataset = Dataset(spark, data_dir)
    model_path = new_work_folder(spark, "sentiment_model")
    text_model.train_sentiment(dataset.feedback()).save(model_path)
    model = text_model.TextModel.load(spark, model_path)
    predictions, _ = text_model.evaluate(model, dataset.gold(), GOLD_LABEL_COLUMN)
    predicted = col("predicted").alias("predicted_sentiment")
    return predictions.select("row_id", predicted, "confidence", GOLD_LABEL_COLUMN)


def learned_negative_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a complaint reason model on crowd labels and classify the negative gold tweets."""
    dataset = Dataset(spark, data_dir)
    model = text_model.train_reasons(dataset.feedback())
    model.save(new_work_folder(spark, "reason_model"))
    complaints = dataset.gold().filter(col(GOLD_LABEL_COLUMN) == NEGATIVE)
    predictions, _ = text_model.evaluate(model, complaints, "negativereason_gold")
    predicted = col("predicted").alias("predicted_reason")
    return predictions.select("row_id", predicted, "negativereason_gold")


def learned_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an airline-specific lexicon from the gold labels and store it."""
    polarities = word_polarity.learn_word_polarity(Dataset(spark, data_dir).gold())
    create_temp_table(spark, "learned_lexicon").replace(
        word_polarity.to_lexicon(polarities)
    )
    return polarities


def annotator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster annotators into four segments by label distribution and trust."""
    return segments.annotator_segments(Dataset(spark, data_dir).feedback())


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint topics with their top words and their share per airline."""
    return topics.complaint_topics(Dataset(spark, data_dir).feedback())

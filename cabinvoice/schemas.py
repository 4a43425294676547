"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# One row per judgement of a tweet by an annotator. Rows that share a judgement_id are duplicates.
FEEDBACK_SCHEMA = _table(
    judgement_id=LongType(),
    tweet_id=LongType(),
    worker_id=LongType(),
    judged_at=TimestampType(),
    tweet_created=TimestampType(),
    golden=BooleanType(),
    channel=StringType(),
    trust=DoubleType(),
    country=StringType(),
    airline_sentiment=StringType(),
    negativereason=StringType(),
    airline=StringType(),
    sentiment_gold=StringType(),
    negativereason_gold=StringType(),
    text=StringType(),
)

# One row per gold (expert-labelled) tweet. row_id is unique.
GOLD_SCHEMA = _table(
    row_id=LongType(),
    text=StringType(),
    airline_sentiment_gold=StringType(),
    negativereason_gold=StringType(),
    airline=StringType(),
)

# Change log for the gold table, with one row per insert, update or delete (withdrawal).
GOLD_UPDATES_SCHEMA = _table(
    update_id=LongType(),
    row_id=LongType(),
    updated_at=TimestampType(),
    withdrawn=BooleanType(),
    text=StringType(),
    airline_sentiment_gold=StringType(),
)

# An archive with one row per delivered CSV file. file_id is unique.
DELIVERIES_SCHEMA = _table(
    file_id=LongType(),
    file_name=StringType(),
    delivered_at=TimestampType(),
    content=BinaryType(),
)

# One row per dictionary word sense. The lowest sense_no is the most frequent sense.
SENSES_SCHEMA = _table(
    lemma=StringType(),
    pos=StringType(),
    sense_no=IntegerType(),
    pos_score=DoubleType(),
    neg_score=DoubleType(),
)

# One row per irregular word form and its lemma.
IRREGULAR_FORMS_SCHEMA = _table(word=StringType(), pos=StringType(), lemma=StringType())

# One row per classified gold tweet.
SENTIMENT_RESULTS_SCHEMA = _table(
    row_id=LongType(),
    text=StringType(),
    sentiment_analysis=StringType(),
    airline_sentiment_gold=StringType(),
    accuracy_score=LongType(),
)

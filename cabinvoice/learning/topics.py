"""Topic modelling of complaints with a mixture of word distributions.

A tweet is too short to mix topics, so each is assigned one (Nigam et al., "Text Classification from
Labeled and Unlabeled Documents using EM", 2000). Every EM iteration scans all complaints. Words are
hashed into buckets, which bounds the model size without dropping any word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cabinvoice.functions.labels import is_complaint
from cabinvoice.functions.text import FUSED_WORDS, strip_urls
from cabinvoice.learning.mixture import Mixture
from cabinvoice.session import checkpoint
from cabinvoice.settings import TOPIC_BUCKETS

# Words of three letters or more that are not part of a handle or an HTML entity.
_WORD_PATTERN = r"(?<![@&\p{L}\p{N}_])\p{L}[\p{L}']{2,}+"


def complaint_topics(
    feedback: DataFrame,
    topics: int = 12,
    shown_words: int = 8,
    seed: int = 0,
    rounds: int = 15,
) -> DataFrame:
    """Count complaints by most likely topic, as (topic, words, airline, complaints, share).

    Texts are deduplicated per airline, so neither test tweets nor repeated judgements bias the
    topics. Only complaints without any usable word have a null topic, and each airline's shares
    sum to 1.
    """
    num_buckets = TOPIC_BUCKETS.get(feedback.sparkSession)
    word_buckets = transform("words", lambda word: pmod(F.hash(word), lit(num_buckets)))
    complaints = checkpoint(
        _tokenize_complaints(feedback).withColumn("buckets", word_buckets)
    )
    model = Mixture.random(num_buckets, topics, seed)
    for _ in range(rounds):
        model = _run_em_step(model, complaints)

    @arrow_udf("int")
    def predict_topic(texts: pa.Array) -> pa.Array:
        return pa.array(model.memberships(texts).argmax(axis=1), pa.int32())

    topic = when(size("words") > 0, predict_topic("buckets")).alias("topic")
    assignments = checkpoint(complaints.select(topic, "airline", "words"))
    share = col("complaints") / F.sum("complaints").over(Window.partitionBy("airline"))
    return (
        assignments.groupBy("topic", "airline")
        .agg(count("*").alias("complaints"))
        .join(
            broadcast(_get_top_topic_words(assignments, shown_words)), "topic", "left"
        )
        .select("topic", "words", "airline", "complaints", share.alias("share"))
    )


def _tokenize_complaints(feedback: DataFrame) -> DataFrame:
    texts = (
        feedback.filter(is_complaint()).select("airline", "text").dropna(subset="text")
    )
    normalised_text = replace(lower(strip_urls(col("text"))), lit("’"), lit("'"))
    stop_words = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), *FUSED_WORDS]
    )
    words = regexp_extract_all(normalised_text, lit(_WORD_PATTERN), 0)
    content_words = array_except(words, split(lit(stop_words), " "))
    return texts.distinct().select("airline", content_words.alias("words"))


def _run_em_step(model: Mixture, complaints: DataFrame) -> Mixture:
    """Run one EM iteration. At most one row per bucket is collected to the driver."""
    topic_columns = [f"topic_{i}" for i in range(model.topics)]

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = model.expected_counts(batch["buckets"] for batch in batches)
        used_buckets = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [used_buckets, *counts[used_buckets].T], ["bucket", *topic_columns]
        )

    schema = ", ".join(["bucket long", *(f"{name} double" for name in topic_columns)])
    partial_counts = complaints.select("buckets").mapInArrow(
        compute_expected_counts, schema
    )
    used_buckets, *counts = map(
        np.asarray,
        partial_counts.groupBy("bucket").sum(*topic_columns).toArrow().columns,
    )
    return model.refitted(used_buckets, np.column_stack(counts))


def _get_top_topic_words(assignments: DataFrame, shown_words: int) -> DataFrame:
    """Return one row per topic with the words that are frequent in it and rare in other topics."""
    occurrences = assignments.select("topic", explode("words").alias("word"))
    typicality = col("count") ** 2 / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic").orderBy(desc("typicality"), "word")
    return (
        occurrences.groupBy("topic", "word")
        .count()
        .withColumn("typicality", typicality)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= shown_words)
        .groupBy("topic")
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("words"))
    )

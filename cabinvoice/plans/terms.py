"""Distinctive terms for each complaint reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    row_number,
    when,
)

from cabinvoice.functions.labels import is_complaint
from cabinvoice.operators.joins import LookupTable
from cabinvoice.sentiment.classifier import with_tokens
from cabinvoice.session import checkpoint_with_metrics


def reason_terms(feedback: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k words per reason by pointwise KL divergence, p * ln(p / q).

    A document is a distinct (reason, text) pair. p is the fraction of the reason's documents that
    contain the word, and q is the fraction of all documents that do. Only words with p > q qualify.
    """
    documents = (
        feedback.filter(is_complaint())
        .select("negativereason", "text")
        .dropna()
        .distinct()
    )
    # Tokens are never empty, so an empty-string sentinel can count documents in the same pass.
    words = explode(array_union("tokens", lit([""]))).alias("word")
    is_sentinel = col("word") == ""
    counts, metrics = checkpoint_with_metrics(
        with_tokens(documents)
        .select("negativereason", words)
        .groupBy("negativereason", "word")
        .agg(count("*").alias("documents")),
        documents=F.sum(when(is_sentinel, col("documents"))),
    )
    docs_per_reason = counts.filter(is_sentinel).select(
        "negativereason", col("documents").alias("of_reason")
    )
    docs_per_word = counts.groupBy("word").agg(F.sum("documents").alias("of_word"))
    p = col("documents") / col("of_reason")
    q = col("of_word") / lit(metrics["documents"])
    rank_window = Window.partitionBy("negativereason").orderBy(desc("weight"), "word")
    return (
        LookupTable(docs_per_reason, "negativereason")
        .attach(counts.filter(~is_sentinel))
        .join(docs_per_word, "word")
        .filter(p > q)
        .withColumn("weight", p * log(p / q))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select(
            "negativereason", "word", col("rank").cast("long"), "documents", "weight"
        )
    )

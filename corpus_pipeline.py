"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of the corpus tables, and
processes the full output of the previous stage. All stages but the last return the `documents`
columns; extra columns are dropped regardless of name. Texts are never truncated, nulls in other
columns are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from cabinvoice.llm import decontamination, jaccard, packing, substrings
from cabinvoice.llm.language import LanguageModel
from cabinvoice.llm.tables import TABLE_COLUMNS, read_table
from cabinvoice.session import build_session, new_work_folder
from cabinvoice.sources import folders
from cabinvoice.sources.dataset import repartition_if_small


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it does not recognise.

    Texts that are null, empty or contain no letters are always dropped. If no document is
    labelled, only those are dropped. Duplicate rows get the same result.
    """
    docs = _prepare_documents(docs)
    model = LanguageModel.fit(docs)
    return (
        model.keep_recognised(docs)
        if model.languages
        else docs.filter(docs.text.rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the smallest doc_id, from each cluster of near duplicates.

    Texts without words and rows with a null doc_id are never treated as near duplicates.
    """
    return jaccard.drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a smaller doc_id, and drop documents left empty.

    Rows with nothing removed pass through unchanged, including null or empty texts and rows with a
    null doc_id.
    """
    docs = _prepare_documents(docs)
    deduped_df = substrings.remove_duplicate_substrings(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.select(docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table. Null texts are kept."""
    benchmark_items = decontamination.build_continuation_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(_prepare_documents(docs), benchmark_items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into chunks, each with a checksum and a position in a sequence.

    A null or empty text yields one token. `packing.sequences` turns the result into padded rows.
    """
    chunks_df = packing.chunk_documents(_prepare_documents(docs))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(chunks_df).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output under `folder` as the next stage's input.

    `folder` defaults to a new folder in the shared work directory. Pass the folder of an
    interrupted run over the same tables to resume after its last completed stage.
    """
    folder = folder or new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not folders.has_success_marker(spark, output_path):
            folders.write_if_incomplete(stage(spark, docs, sf_dir), output_path)
        docs = spark.read.parquet(folders.literal(output_path))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    known_columns = [
        name for name in TABLE_COLUMNS["documents"] if name in docs.columns
    ]
    return repartition_if_small(docs.select(known_columns), "doc_id")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="gets a table per stage, and `sequences`; a rerun resumes"
    )
    args, spark = parser.parse_args(), build_session()
    chunks_df = run(spark, args.data, args.output)
    folders.write_if_incomplete(
        packing.sequences(chunks_df), f"{args.output}/sequences"
    )
    for name in [*dict(STAGES), "sequences"]:
        output_df = spark.read.parquet(folders.literal(f"{args.output}/{name}"))
        print(f"{name}: {output_df.count():,} rows")


if __name__ == "__main__":
    main()

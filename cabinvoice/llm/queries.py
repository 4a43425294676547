"""Queries that apply the corpus operators to full tables, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from cabinvoice.llm import decontamination, packing
from cabinvoice.llm.embedding_dedup import find_embedding_components
from cabinvoice.llm.html_text import extract_main_text
from cabinvoice.llm.jaccard import jaccard_components
from cabinvoice.llm.language import LanguageModel
from cabinvoice.llm.licenses import scan_licenses
from cabinvoice.llm.lm_scoring import score_documents
from cabinvoice.llm.substrings import remove_duplicate_substrings
from cabinvoice.llm.tables import read_table


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's links and component within its label, at cosine similarity >= 0.98."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    chunks = packing.chunk_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-matching item."""
    items = decontamination.build_continuation_items(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"), items
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the word positions of the base phrases."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    base_notices = F.filter("notices", lambda notice: notice["base"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.coverage"), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with models trained with one of five folds held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"), _is_in_fold(1, of=5)
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether doc_id hashes to `fold`. Rows with a null doc_id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

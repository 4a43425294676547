"""Test the named queries and the pipeline on the sample tables, and each stage on edge cases."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cabinvoice.llm import queries
from cabinvoice.llm.tables import TABLE_COLUMNS
from cabinvoice.statements import statement
from tests.llm.corpus import mutate_words, generate_words, with_conflicting_columns
from tests.llm.test_licenses import find_base_phrase_positions
from tests.llm.test_lm_scoring import compute_unigram_scores
from tests.support import Stopped, assert_rows_equal, create_df, read_records, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_queries_match_reference_sql(spark, sample, query):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = conn.sql(statement(query.__name__))
    actual_df = query(spark, sample)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected)


def test_page_texts_extracts_article_text(spark, sample):
    expected = []
    for page in read_records(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample), expected)


def test_document_languages_is_accurate_on_held_out_fold(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_records(sample, "documents")}
    actual = rows(queries.document_languages(spark, sample))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, assign_fold(doc_id, 4) == 2) for doc_id in labels],
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in actual
        if held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_documents_are_contaminated_iff_they_contain_benchmark_item(
    spark, sample, texts
):
    items = [row["text"] for row in read_records(sample, "benchmark")]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.contaminated_documents(spark, sample)["doc_id", "contaminated"],
        expected,
    )


def test_license_notices_reports_base_phrases(spark, sample, texts):
    expected = []
    for doc_id, text in texts.items():
        n_words, matches = find_base_phrase_positions(text)
        first_pos, last_pos = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, n_words, len(matches), first_pos, last_pos, labels))
    assert_rows_equal(
        queries.license_notices(spark, sample).drop("labels", "score"), expected
    )


def test_language_model_scores_reports_unigram_baseline(spark, sample, texts):
    expected = compute_unigram_scores(
        [(doc_id, text, assign_fold(doc_id, 5) == 1) for doc_id, text in texts.items()]
    )
    assert_rows_equal(
        queries.language_model_scores(spark, sample).drop("score", "n_subwords"),
        expected,
    )


def test_output_covers_every_vector_and_document(spark, sample, texts):
    vec_ids = [(row["vec_id"],) for row in read_records(sample, "embeddings")]
    assert_rows_equal(
        queries.embedding_duplicates(spark, sample).select("vec_id"), vec_ids
    )
    totals_df = (
        queries.packed_pieces(spark, sample)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert {
        doc_id for doc_id, n_tokens, n_packed in rows(totals_df) if n_tokens == n_packed
    } == texts.keys()


def test_pipeline_packs_most_documents_without_duplicates(spark, sample, texts):
    pieces = rows(
        corpus_pipeline.run(spark, sample).select("doc_id", "ids", "ids_crc32")
    )
    text_counts = Counter(texts[doc_id] for doc_id in {piece[0] for piece in pieces})
    assert len(text_counts) > 0.7 * len(texts) and set(text_counts.values()) == {1}
    assert all(zlib.crc32(ids) == checksum for _, ids, checksum in pieces)


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    base_words = generate_words(1, 200)
    item_words = generate_words(2, 30)
    other_words = generate_words(3, 300)
    benchmark = pa.table({"item_id": [1, None], "text": [" ".join(item_words), None]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    texts = [
        base_words,
        mutate_words(base_words, 0, 2),
        other_words + base_words[:60],
        base_words[:70],
        generate_words(4, 90) + item_words,
    ]
    texts = [" ".join(words) for words in [*texts, generate_words(5, 30_000)]] + [
        None,
        "",
        "1 2 3",
    ]
    records = [
        (doc_id, text, "aa", None, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    records += [records[0], (None, " ".join(generate_words(6, 20)), None, "web", None)]

    docs_df, ids_per_stage = create_df(spark, DOCUMENTS_SCHEMA, records), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_conflicting_columns(docs_df), str(tmp_path)).write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append({doc_id for (doc_id,) in rows(docs_df.select("doc_id"))})
        assert name == "packing" or docs_df.columns == list(TABLE_COLUMNS["documents"])
    final_ids = {None, 0, 2, 5}
    assert ids_per_stage == [
        final_ids | dropped_later
        for dropped_later in ({1, 3, 4}, {3, 4}, {4}, set(), set())
    ]
    trimmed_record = (2, " ".join(other_words), "aa", None, len(" ".join(other_words)))
    decontaminated_df = spark.read.parquet(str(tmp_path / "decontamination"))
    assert_rows_equal(
        decontaminated_df, [records[0], trimmed_record, records[5], records[-1]]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert rows(stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), sample)) == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    pq.write_table(pa.table({"doc_id": [1, 2, 3]}), tmp_path / "documents.parquet")
    input_counts = []

    def drop_first_row(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if input_counts == [3, 2]:
            raise Stopped
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_row) for name in "abcd"]
    )
    run_args = spark, str(tmp_path), str(tmp_path / "stages")
    with pytest.raises(Stopped):
        corpus_pipeline.run(*run_args)
    result_df = corpus_pipeline.run(*run_args)
    assert (
        input_counts == [3, 2, 2, 1, 0]
        and result_df.columns == ["doc_id"]
        and rows(result_df) == []
    )

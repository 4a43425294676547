import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from cabinvoice.llm.language import (
    LanguageModel,
    _Landmarks,
    select_lowest_hashes,
    extract_ngram_hashes,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows

# Synthetic languages that share most of their letters.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti",
    "bb": "ak ol im un pe ra so ti",
    "cc": "kö lé mi nu ep ar os it",
}


def make_language_samples(seeds, n_words):
    return [
        (" ".join(generate_words(seed, n_words, syllables)), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


def create_labelled_df(spark, records):
    return with_conflicting_columns(
        create_df(spark, "text string, lang string", records)
    )


@pytest.fixture(scope="module")
def model(spark):
    records = make_language_samples(range(60), 40) + [
        (None, "zz"),
        ("123", "zz"),
        ("unlabelled", None),
    ]
    return LanguageModel.fit(
        create_labelled_df(spark, records + records[:1] * 200), 150, max_landmarks=45
    )


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = make_language_samples(range(100, 200), 8)
    docs_df = create_documents_df(spark, enumerate(text for text, _ in held_out))
    predictions = rows(
        model.identify(docs_df).orderBy("doc_id").select("lang_pred", "score")
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (
        sum(
            predicted == lang
            for (predicted, _), (_, lang) in zip(predictions, held_out)
        )
        >= 294
    )
    assert all(0.25 < score <= 1 for _, score in predictions)


def test_predicts_dominant_language_of_mixed_text(spark, model):
    text = " ".join(
        generate_words(1, 5, SYLLABLES["aa"]) * 600
        + generate_words(2, 100, SYLLABLES["cc"])
    )
    assert rows(
        model.identify(create_documents_df(spark, [(1, text)])).select("lang_pred")
    ) == [("aa",)]


def test_handles_edge_case_texts(spark, model):
    padded_text = "1 " * 200_000 + make_language_samples([0], 30)[2][0]
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "Ни одного знакомого слова",
        padded_text,
        padded_text,
        padded_text.upper(),
    ]
    docs_df = create_documents_df(spark, zip([0, 1, 2, 3, None, None, 6], texts))
    predictions = rows(model.identify(docs_df).select("lang_pred", "score"))
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3][0] in SYLLABLES and predictions[3][1] < 0.25
    assert (
        predictions[4] == predictions[5] == predictions[6] and predictions[4][0] == "cc"
    )
    assert rows(model.keep_recognised(docs_df)) == rows(docs_df)[4:]
    assert rows(model.identify(create_documents_df(spark, []))) == []


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = LanguageModel.fit(create_labelled_df(spark, []))
    predictions_df = untrained_model.identify(
        create_documents_df(spark, [(1, "words")])
    )
    assert rows(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]


def test_select_lowest_hashes_prunes_dominant_language(spark):
    lang_col = when(col("id") < 30, "rare").otherwise("dominant").alias("lang")
    hashes_df = spark.range(50_000).select(lang_col, xxhash64("id").alias("draw"))
    selected = set(rows(select_lowest_hashes(hashes_df.union(hashes_df), 100)))
    sorted_rows = sorted(rows(hashes_df))
    assert selected >= {*sorted_rows[:100], *sorted_rows[-30:]} and len(selected) < 400


def test_ngram_hashes_are_distinct_and_independent_of_adjacent_texts():
    hashes, offsets = extract_ngram_hashes(["other", "Abab, ab", "text"])
    padded = "   abab  ab      "
    expected = {padded[i : i + n] for i in range(14) for n in range(1, 5)}
    assert (
        hashes[offsets[1] : offsets[2]].tolist()
        == extract_ngram_hashes(["abab. AB"])[0].tolist()
    )
    assert offsets[2] - offsets[1] == len(expected)


def test_kernel_memory_is_bounded_for_high_cardinality_ngrams():
    # Synthetic texts of random letters, which have many distinct n-grams.
    letters = np.random.default_rng(0).integers(97, 123, (512, 2000), np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    landmarks = _Landmarks(*extract_ngram_hashes(texts))
    batch = extract_ngram_hashes(texts[:30])
    tracemalloc.start()
    try:
        kernel = landmarks.kernel(*batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    assert (kernel.diagonal() == 1).all()

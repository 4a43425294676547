import numpy as np
import pytest

from cabinvoice.llm.fm_index import FmIndex
from cabinvoice.llm.ragged import lengths_to_offsets
from cabinvoice.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    create_documents_df,
    mutate_words,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, rows


def brute_force_substring_removal(records, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_id = {}
    for doc_id, text in records:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in records:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def run_substring_removal(spark, records, **options):
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, records), **options
    )
    results = rows(deduplicated_df.select("doc_id", "n_words", "n_removed", "text"))
    return [(*row[:3], split_words(row[3])) for row in results]


def test_removal_matches_brute_force(spark):
    passage = generate_words(1, 70)
    long_words = generate_words(2, 12_000)
    texts = [
        generate_words(seed, seed) + passage[: 45 + seed] + generate_words(-seed, 9)
        for seed in range(3, 25)
    ]
    texts += [
        long_words,
        mutate_words(long_words, 0, 150),
        ["la"] * 700,
        ["la"] * 50,
        ["la"] * 49,
        generate_words(99, 60) * 2,
    ]
    texts += [[word.upper() for word in passage], ["é ü"] * 60, ["é ü"] * 60]
    records = [(i * 7 % 41 - 9, " ".join(words)) for i, words in enumerate(texts)]
    records += [
        (50, None),
        (51, ""),
        (52, "\n".join(passage)),
        (None, " ".join(passage)),
    ]
    records += [
        records[10],
        (53, " ".join(passage)),
        (53, " ".join(generate_words(98, 90))),
    ]
    assert_rows_equal(
        run_substring_removal(spark, records),
        brute_force_substring_removal(records, 50),
    )


def test_split_shards_and_salted_joins_match_brute_force(spark, tight_limits):
    rng = np.random.default_rng(0)
    records = [
        (doc_id, " ".join(rng.choice(["a", "b", "c"], 60))) for doc_id in range(120)
    ]
    actual = run_substring_removal(
        spark, records, window=9, anchor_words=2, shard_words=400
    )
    assert_rows_equal(actual, brute_force_substring_removal(records, 9))


def test_preserves_whitespace_in_remaining_text(spark):
    records = [
        (1, "a b c"),
        (2, " x\n\ty  a b\nc  z\n"),
        (3, "v\n\nw a b c\n"),
        (4, "a  b  c"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, records), window=3
    ).orderBy("doc_id")
    assert rows(deduplicated_df.select("text", "removed.start", "score")) == [
        ("a b c", [], "extra"),
        (" x\n\ty  z\n", [2], "extra"),
        ("v\n\nw", [2], "extra"),
        ("", [0], "extra"),
    ]


def test_downstream_filter_does_not_evaluate_udf_twice(spark):
    filtered_df = remove_duplicate_substrings(
        create_documents_df(spark, [(1, "a b c")])
    ).filter("n_removed = 0")
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert run_substring_removal(spark, []) == []


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300])
def test_matching_statistics_match_brute_force(alphabet):
    rng = np.random.default_rng(alphabet)

    def generate_texts(alphabet_size):
        texts = [rng.integers(alphabet_size, size=rng.integers(40)) for _ in range(25)]
        doc_ids = rng.integers(10, size=len(texts))
        docs = [
            ("".join(map(chr, text)), doc_id) for text, doc_id in zip(texts, doc_ids)
        ]
        return (
            np.concatenate(texts),
            lengths_to_offsets(list(map(len, texts))),
            doc_ids,
        ), docs

    (index_arrays, indexed_docs), (query_arrays, query_docs) = generate_texts(
        alphabet
    ), generate_texts(alphabet + 1)
    expected = [
        sum(
            any(
                text[start:end] in indexed_text
                for indexed_text, indexed_id in indexed_docs
                if indexed_id < doc_id
            )
            for end in range(start + 1, len(text) + 1)
        )
        for text, doc_id in query_docs
        for start in range(len(text))
    ]
    assert (
        FmIndex(*index_arrays, alphabet + 1).matching_statistics(*query_arrays).tolist()
        == expected
    )

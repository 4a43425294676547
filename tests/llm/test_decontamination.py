import math
from collections import Counter

import numpy as np
import pytest

from cabinvoice.llm.bm25 import Bm25Index
from cabinvoice.llm.decontamination import (
    build_continuation_items,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from cabinvoice.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from tests.llm.corpus import (
    create_documents_df,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, rows

QUESTIONS = [
    generate_words(seed, length) for seed, length in enumerate([14, 30, 45, 300, 2])
]
ANSWERS = [
    ["yes"],
    generate_words(11, 12),
    generate_words(12, 5),
    generate_words(13, 20),
    ["no"],
]


@pytest.fixture
def items(spark):
    records = [
        (item_id, *map(" ".join, qa_pair))
        for item_id, qa_pair in enumerate(zip(QUESTIONS, ANSWERS))
    ]
    records += [records[0], (8, None, None), (None, "", "")]
    return with_conflicting_columns(
        create_df(spark, "item_id long, question string, answer string", records)
    )


def around(words, before=40):
    return " ".join([f"before{i}" for i in range(before)] + words + ["after"] * 9)


def test_finds_leaked_item_at_any_offset(spark, items):
    records = [
        (doc_id, around(QUESTIONS[doc_id % 4] + ANSWERS[doc_id % 4], doc_id // 4))
        for doc_id in range(280)
    ]
    records += [
        (doc_id, " ".join(generate_words(doc_id, 400))) for doc_id in range(300, 400)
    ]
    leaks_df = find_leaks(create_documents_df(spark, records), items, index_bytes=1500)
    actual_df = leaks_df.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert_rows_equal(
        actual_df, [(doc_id, doc_id % 4, 1.0, 1.0) for doc_id in range(280)]
    )


def test_handles_partial_leaks_reformatted_leaks_and_edge_cases(spark, items):
    leaked = [
        (1, around(QUESTIONS[1]), (1, 1, 1.0, 0.0)),
        (2, around(ANSWERS[1]), (1, 1, 0.0, 1.0)),
        (3, "“" + ",\n".join(QUESTIONS[0]).upper() + "”", (1, 0, 1.0, 0.0)),
        (4, around(mutate_words(QUESTIONS[2], 0, 1), 100_000), (1, 2, 44 / 45, 0.0)),
        *[(None, around(QUESTIONS[2] + QUESTIONS[1]), (2, 1, 1.0, 0.0))] * 2,
    ]
    near_misses = (
        QUESTIONS[2][:10],
        ANSWERS[2],
        QUESTIONS[4] + ANSWERS[4],
        sorted(QUESTIONS[1]),
    )
    clean = [(None, None), (1, ""), *enumerate(map(around, near_misses), start=10)]
    docs_df = create_documents_df(spark, [record[:2] for record in leaked] + clean)
    expected = [(doc_id, True, *leak_stats) for doc_id, _, leak_stats in leaked]
    expected += [(doc_id, False, 0, None, 0.0, 0.0) for doc_id, _ in clean]
    assert_rows_equal(flag_contaminated(docs_df, items), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, items), create_documents_df(spark, clean)
    )


def test_handles_empty_input(spark, items):
    assert rows(flag_contaminated(create_documents_df(spark, []), items)) == []
    docs_df = create_documents_df(spark, [(1, around(QUESTIONS[0]))])
    assert rows(flag_contaminated(docs_df, items.limit(0))) == [
        (1, False, 0, None, 0.0, 0.0)
    ]


def test_continuation_items_use_text_suffix_as_answer(spark):
    benchmark_df = create_df(
        spark, "item_id long, text string", [(1, "a b c\nd"), (2, "a"), (3, None)]
    )
    items_df = build_continuation_items(benchmark_df, min_question_words=2)
    assert_rows_equal(items_df, [(1, "a b c", "d"), (2, "a", ""), (3, "", "")])


@pytest.mark.parametrize("threshold", [0.11, 0.43, 0.87])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    texts = [rng.zipf(1.3, rng.integers(1, 25)) % 500 for _ in range(460)]
    entries, queries = texts[:400], texts[380:]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))

    def bm25(query, entry):
        return sum(
            math.log(1 + (400.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
            if term in query
        )

    self_scores = [bm25(set(entry), entry) for entry in entries]
    scores = [
        (query_idx, entry_idx, bm25(query, entry) / self_scores[entry_idx])
        for query_idx, query in enumerate(map(set, queries))
        for entry_idx, entry in enumerate(entries)
    ]
    index = Bm25Index(
        np.concatenate(entries), lengths_to_offsets(list(map(len, entries)))
    )
    term_ids = index.term_numbers(np.concatenate(queries))
    query_ids = offsets_to_row_indices(lengths_to_offsets(list(map(len, queries))))
    actual = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    assert_rows_equal(
        actual,
        [
            (query_idx, entry_idx, float(score))
            for query_idx, entry_idx, score in scores
            if score >= threshold
        ],
    )

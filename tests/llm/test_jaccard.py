from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cabinvoice.llm.count_tree import CountTree
from cabinvoice.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from cabinvoice.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    mutate_words,
    min_reachable_nodes,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, rows


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(records):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in records]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(valid_sets, 2)
    links = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in pairs
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    component_ids = min_reachable_nodes([doc_id for doc_id, _ in shingle_sets], links)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def brute_force_clusters_with_link_counts(records):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in records]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    n_links = Counter()
    for doc_id, shingles in valid_sets:
        n_similar = sum(
            4 * len(shingles & other) >= 3 * len(shingles | other)
            for _, other in valid_sets
        )
        n_links[doc_id] = max(n_links[doc_id], n_similar - 1)
    return [(*row, n_links[row[0]]) for row in brute_force_clusters(records)]


def make_edge_case_documents():
    base_words = generate_words(1, 120)
    long_words = generate_words(2, 30_000)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [mutate_words(base_words, seed, seed % 5) for seed in range(60)]
    # Sliding windows where only adjacent ones are similar, some at exactly the 0.75 threshold.
    texts += [
        unique_words[start : start + 74]
        for start in (0, 10, 20, 31, 41, 45, 55, 66, 70, 80)
    ]
    texts += [generate_words(seed, 40) + base_words[:30] for seed in range(100, 120)]
    texts += [
        long_words,
        mutate_words(long_words, 0, 300),
        mutate_words(long_words, 1, 3000),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t",
        "one",
        "ONE\n",
        "one two",
        "É a",
        "é a",
        "a " * 9,
        "a " * 99,
    ]
    records = list(enumerate([" ".join(words) for words in texts] + edge_cases))
    records = [(doc_id * 37 % 211 - 50, text) for doc_id, text in records]
    return records + [records[3], (None, records[0][1]), (900, "one"), (900, "one two")]


def test_components_match_brute_force(spark):
    records = make_edge_case_documents()
    assert_rows_equal(
        jaccard_components(create_documents_df(spark, records)),
        brute_force_clusters(records),
    )


def test_small_tiles_and_salted_joins_match_brute_force(spark, tight_limits):
    records = make_edge_case_documents()
    actual_df = jaccard_components(
        create_documents_df(spark, records), tile_shingles=150
    )
    assert_rows_equal(actual_df, brute_force_clusters(records))


def test_links_are_counted_once_across_blocks_tiles_and_duplicates(spark):
    records = make_edge_case_documents()
    actual_df = jaccard_links(create_documents_df(spark, records), tile_shingles=1500)
    assert actual_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_rows_equal(actual_df, brute_force_clusters_with_link_counts(records))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = " ".join(generate_words(1, 80))
    other_text = " ".join(generate_words(2, 80))
    records = [
        (5, text),
        (3, text + " more"),
        (4, other_text),
        (4, other_text),
        (None, text),
        (6, None),
    ]
    docs_df = create_documents_df(spark, records)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [records[i] for i in (1, 2, 4, 5)]
    )


@pytest.mark.parametrize("join", [jaccard_components, jaccard_links])
def test_handles_empty_input(spark, join):
    assert rows(join(create_documents_df(spark, []))) == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(create_documents_df(spark, []), percent=0)


def test_count_tree_returns_all_similar_sets_and_prunes_most_others():
    rng = np.random.default_rng(0)
    base_tokens = [
        rng.integers(-(2**62), 2**62, rng.integers(1, 90)) for _ in range(60)
    ]
    token_sets = [
        set(base[start:]) or {start} for base in base_tokens for start in (0, 2, 9, 30)
    ]
    tokens = np.array([token for token_set in token_sets for token in token_set])
    tree = CountTree(tokens, lengths_to_offsets(list(map(len, token_sets))))
    n_candidates = n_similar = 0
    for probe_idx, probe_set in enumerate(token_sets):
        candidates = set(tree.candidates(probe_idx, 75, np.ones(len(token_sets), bool)))
        expected = {
            i
            for i, other in enumerate(token_sets)
            if 4 * len(probe_set & other) >= 3 * len(probe_set | other)
        }
        assert expected <= candidates
        n_candidates = n_candidates + len(candidates)
        n_similar = n_similar + len(expected)
    assert n_candidates < 2 * n_similar

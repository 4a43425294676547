import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabinvoice.llm.packing import chunk_documents, pack, sequences, shortest_pack_first
from cabinvoice.llm.subwords import SubwordEncoder
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import assert_rows_equal, create_df, rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_per_word_encoding_matches_full_text_encoding(encode):
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"\n" * 9,
        *"aé1.,\0€😀",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = SubwordEncoder()
    for batch in ([""], texts[:500], texts, texts[:5]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(encode, batch)
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_documents_round_trip_through_packed_sequences(spark, tight_limits, encode):
    records = [(seed, " ".join(generate_words(seed, seed % 70))) for seed in range(300)]
    records += [
        (300, None),
        (None, "no id"),
        records[5],
        records[5],
        (301, "long " * 20_000),
    ]
    packed_df = pack(
        chunk_documents(create_documents_df(spark, records), 64), 64
    ).cache()
    sequences_by_id = {
        sequence_id: (np.frombuffer(ids, "<u4").tolist(), lengths)
        for sequence_id, ids, lengths in rows(sequences(packed_df, 64))
    }

    chunks = rows(
        packed_df.select(
            "doc_id", "start", "doc_tokens", "length", "sequence_id", "offset"
        )
    )
    packed_df.unpersist()
    actual = [
        (*chunk, sequences_by_id[sequence_id][0][offset : offset + length])
        for *chunk, length, sequence_id, offset in chunks
    ]
    tokenized_docs = [(doc_id, [*encode(text), 0]) for doc_id, text in records]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert_rows_equal(actual, expected)
    assert sorted(sequences_by_id) == list(range(len(sequences_by_id)))
    assert all(
        len(ids) == 64 >= sum(lengths) for ids, lengths in sequences_by_id.values()
    )
    assert sum(len(ids) for _, ids in tokenized_docs) > 0.97 * 64 * len(sequences_by_id)


def test_packing_plan_covers_histogram_within_capacity():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 513)}
    plan = shortest_pack_first(histogram, 512)
    packed_counts = Counter()
    for pattern, count in plan:
        assert sum(pattern) <= 512
        packed_counts.update(
            {
                length: count * occurrences
                for length, occurrences in Counter(pattern).items()
            }
        )
    assert packed_counts == histogram and len(plan) <= 2 * len(histogram)


def test_assigns_each_length_to_shortest_pack():
    assert shortest_pack_first({7: 1, 6: 1, 2: 1}, 10) == [((6, 2), 1), ((7,), 1)]
    assert shortest_pack_first({3: 7}, 10) == [((3, 3, 3), 2), ((3,), 1)]


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 1024"):
        pack(create_df(spark, "doc_id long, start long, length long", [(1, 0, length)]))


def test_handles_empty_input(spark):
    assert rows(pack(chunk_documents(create_documents_df(spark, [])))) == []

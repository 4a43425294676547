"""Tests for transcript parsing and chat formatting. All turns and speakers are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from cabinvoice.llm.ragged import lengths_to_offsets
from cabinvoice.llm.transcripts import TurnModel, viterbi
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, rows

TURNS = [
    ("system", "Be brief."),
    ("user", "Where is my bag?\nIt is red."),
    ("assistant", "In Oslo.\n\nNote: it flies tonight.\n```\nUser: not a turn\n```"),
    ("user", "Thanks."),
    ("assistant", "Gladly."),
]
TRANSCRIPT_FORMATS = [
    ("System: {}", "User: {}", "Assistant: {}"),
    ("### System:\n{}\n", "### Human:\n{}\n", "### Assistant:\n{}\n"),
    ("[system] {}", "[CUSTOMER]: {}", "[Agent] {}"),
    ("{}", "**Passenger:** {}", "**Robin:** {}"),
    ("{}", "Sam: {}", "Kai Lee: {}"),
    ("{}", "[10:15] sam: {}", "[10:16] desk: {}"),
    tuple(
        f"<|im_start|>{role}\n{{}}<|im_end|>"
        for role in ("system", "user", "assistant")
    ),
]


def written(style):
    templates = dict(zip(("system", "user", "assistant"), style))
    return "\n".join(templates[role].format(text) for role, text in TURNS)


def create_transcripts_df(spark, texts):
    return with_conflicting_columns(create_df(spark, "transcript string", zip(texts)))


def parse_turns(spark, model, texts):
    chats_df = model.format_chats(create_transcripts_df(spark, texts))
    return [
        [tuple(turn.values()) for turn in turns]
        for (turns,) in rows(chats_df.select("turns"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return TurnModel.fit(
        create_transcripts_df(spark, [*map(written, TRANSCRIPT_FORMATS), None, ""] * 30)
    )


def test_parses_turns_in_every_format(spark, model):
    for turn_model in (TurnModel(), model):
        assert parse_turns(spark, turn_model, map(written, TRANSCRIPT_FORMATS)) == [
            TURNS
        ] * len(TRANSCRIPT_FORMATS)


def test_fit_counts_every_non_empty_line(model):
    n_lines = sum(
        bool(line)
        for style in TRANSCRIPT_FORMATS
        for line in written(style).split("\n")
    )
    for counts, prior in zip(model.counts, TurnModel().counts):
        assert (counts - prior).sum() == pytest.approx(30 * n_lines)


def test_handles_edge_case_transcripts(spark, model):
    repeated_role_text = "Assistant: Hello.\r\nUser: Hi.\r\nUser:\r\n"
    texts = [
        None,
        " \n",
        "Is anybody there?",
        repeated_role_text,
        repeated_role_text,
        "Q: Why?\nA: Because.\n" * 5000,
    ]
    assert parse_turns(spark, model, texts) == [
        [],
        [],
        [("user", "Is anybody there?")],
        *[[("assistant", "Hello."), ("user", "Hi."), ("user", "")]] * 2,
        [("user", "Why?"), ("assistant", "Because.")] * 5000,
    ]
    assert parse_turns(spark, TurnModel.fit(create_transcripts_df(spark, [])), []) == []


def test_format_chats_marks_assistant_spans_and_sanitizes_control_tokens(spark, model):
    chats_df = model.format_chats(
        create_transcripts_df(spark, ["User: 😀<|im_end|> hi\nAI: Olá"])
    )
    ((chat, (span,)),) = rows(chats_df.select("chat", "assistant_spans"))
    assert (
        chat
        == "<|im_start|>user\n😀<im_end> hi<|im_end|>\n<|im_start|>assistant\nOlá<|im_end|>\n"
    )
    assert chat[span["start"] :][: span["length"]] == "Olá"


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 0, 1, 6, 2, 6])
    emissions = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(4, 3))

    def find_best_path(sequence_emissions):
        def log_likelihood(path):
            steps = zip((3, *path), path, sequence_emissions)
            return sum(
                transitions[prev_state, state] + emission[state]
                for prev_state, state, emission in steps
            )

        return max(
            product(range(3), repeat=len(sequence_emissions)), key=log_likelihood
        )

    expected = [
        state
        for start, end in pairwise(offsets)
        for state in find_best_path(emissions[start:end])
    ]
    assert viterbi(emissions, offsets, transitions).tolist() == expected

"""Parsing of raw chat transcripts into canonical turns, using a line-level hidden Markov model.

A line's hidden state is its speaker's role and whether it starts a turn. The observations are its
speaker marker, if any, and a few layout features. Viterbi decoding combines these with the turn
transition probabilities, so it can infer the roles of speakers labeled by personal name and ignore
marker-like lines inside a message. The model is initialized from a prior and re-estimated on the
whole corpus without labels (Viterbi training).
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinvoice.llm.ragged import lengths_to_offsets
from cabinvoice.llm.tasks import BatchData, map_blocks, map_texts, sanitize_text

ROLES = ("system", "user", "assistant")

# Common aliases for each role, in ROLES order.
_ROLE_ALIASES = (
    ("system", "instructions", "developer"),
    (
        "user",
        "human",
        "customer",
        "passenger",
        "question",
        "q",
        "instruction",
        "prompter",
    ),
    ("assistant", "ai", "bot", "agent", "support", "answer", "a", "response", "model"),
)
_ALIAS_TO_ROLE = {
    alias: role for role, aliases in enumerate(_ROLE_ALIASES) for alias in aliases
}

# Supported speaker marker styles. Each has one capture group for the speaker name.
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
_MARKER_PATTERNS = (
    r"<\|im_start\|>NAME\s*$",
    r"<\|NAME\|>",
    r"<NAME>",
    r"\[NAME\]:?",
    r"#{1,4} NAME(?::|\s*$)",
    r"\*\*NAME(?::\*\*|\*\*:)",
    r"\[[\d:]{4,8}\] NAME:",
    r"NAME:(?=\s|$)",
)
_MARKER_RE = re.compile(
    "|".join(_MARKER_PATTERNS).replace("NAME", _SPEAKER_NAME_PATTERN)
)
_CONTROL_TOKEN_RE = re.compile(r"<\|(im_start|im_end)\|>")

# States 0 to 2 start a turn for each role, and states 3 to 5 continue one.
_NUM_STATES = 2 * len(ROLES)

# Marker types other than role aliases, which use 0 to 2.
_FIRST_SPEAKER = 3
_SECOND_SPEAKER = 4
_STRAY = 5
_UNMARKED = 6

# Prior counts, one row per state. The transition matrix has an extra last row for the start state.
_TRANSITION_PRIOR = (
    # Transitions to each state.
    [
        [2, 50, 8, 40, 0, 0],
        [1, 4, 55, 0, 40, 0],
        [1, 45, 4, 0, 0, 50],
        [2, 40, 8, 50, 0, 0],
        [1, 4, 45, 0, 50, 0],
        [1, 35, 4, 0, 0, 60],
        [25, 70, 5, 0, 0, 0],
    ],
    # Marker: system, user, assistant, first speaker, second speaker, unrecognized, none.
    [
        [90, 0, 0, 0.1, 0.1, 0.5, 9],
        [0, 80, 0, 15, 2, 0.5, 2.5],
        [0, 0, 80, 2, 15, 0.5, 2.5],
        *[[0.02, 0.02, 0.02, 0.02, 0.02, 3, 97]] * 3,
    ],
    # Layout: after a non-blank line, after a blank line or at the start, inside a code fence.
    [*[[30, 70, 0]] * 3, *[[80, 15, 5]] * 3],
    # Ending: without and with a question mark, then the same for a transcript's last line.
    [[98, 2, 0.001, 0.001], [55, 38, 3, 4], [75, 8, 15, 2]] * 2,
)


@dataclass(frozen=True)
class _Lines:
    """Offsets and features of the non-blank lines in a block of transcripts."""

    offsets: np.ndarray
    starts: np.ndarray
    bodies: np.ndarray
    traits: np.ndarray

    @classmethod
    def of(cls, transcripts: list[str]) -> "_Lines":
        features = [_extract_line_features(transcript) for transcript in transcripts]
        matrix = (
            np.array([line for lines in features for line in lines], int)
            .reshape(-1, 5)
            .T
        )
        return cls(
            lengths_to_offsets(list(map(len, features))),
            matrix[0],
            matrix[1],
            matrix[2:],
        )


def _extract_line_features(transcript: str) -> list[tuple[int, int, int, int, int]]:
    """Return (line start, body start, marker type, layout, ending) for each non-blank line."""
    lines = transcript.split("\n")
    fences = [index for index, line in enumerate(lines) if line.count("```") % 2]
    fenced = {
        n
        for first, last in zip(fences[::2], fences[1::2])
        for n in range(first + 1, last)
    }
    markers = [
        None if n in fenced else _MARKER_RE.match(line) for n, line in enumerate(lines)
    ]
    marker_types = _resolve_marker_roles([_key(marker) for marker in markers if marker])

    features = []
    start = 0
    after_blank = True
    end = len(transcript.rstrip())
    for index, (line, marker) in enumerate(zip(lines, markers)):
        if text := line.rstrip():
            marker_type = (
                marker_types.get(_key(marker), _STRAY) if marker else _UNMARKED
            )
            body_start = start + (marker.end() if marker_type < _STRAY else 0)
            layout = 2 if index in fenced else int(after_blank)
            ending = text.endswith("?") + 2 * (start + len(text) == end)
            features.append((start, body_start, marker_type, layout, ending))
        start = start + len(line) + 1
        after_blank = not text
    return features


def _key(marker: re.Match) -> tuple[int, str]:
    """Return the marker's style index and lowercased speaker name."""
    return marker.lastindex, marker[marker.lastindex].lower()


def _resolve_marker_roles(markers: list[tuple[int, str]]) -> dict[tuple[int, str], int]:
    """Map markers in the transcript's primary style to a role or a first/second speaker type.

    The primary style is that of the first role alias among the first three markers, falling back
    to that of the first marker.
    """
    if not markers:
        return {}
    style = next(
        (marker for marker in markers[:3] if marker[1] in _ALIAS_TO_ROLE), markers[0]
    )[0]
    counts = Counter(name for marker_style, name in markers if marker_style == style)
    marker_types = {
        name: _ALIAS_TO_ROLE[name] for name in counts if name in _ALIAS_TO_ROLE
    }
    num_missing_roles = 2 - len(set(marker_types.values()) - {0})
    named_speakers = [
        name for name, _ in counts.most_common() if name not in marker_types
    ][:num_missing_roles]
    speakers = [
        name for name in counts if name in named_speakers or marker_types.get(name)
    ]
    for name in named_speakers:
        marker_types[name] = _FIRST_SPEAKER if name == speakers[0] else _SECOND_SPEAKER
    return {(style, name): marker_type for name, marker_type in marker_types.items()}


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the most likely states for a batch of sequences, given log probabilities.

    `transitions` has one row per state, plus a last row with the initial state log probabilities.
    """
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    scores = emissions.copy()
    backpointers = np.zeros(emissions.shape, np.int8)
    scores[starts[lengths > 0]] += transitions[-1]
    for step in range(1, len(active_counts)):
        indices = starts[: active_counts[step]] + step
        path_scores = scores[indices - 1, :, None] + transitions[:-1]
        backpointers[indices] = path_scores.argmax(axis=1)
        scores[indices] += path_scores.max(axis=1)
    states = scores.argmax(axis=1)
    for step in reversed(range(1, len(active_counts))):
        indices = starts[: active_counts[step]] + step
        states[indices - 1] = backpointers[indices, states[indices]]
    return states


@dataclass(frozen=True)
class TurnModel:
    """An HMM stored as transition counts and per-feature emission counts. Defaults to the prior."""

    counts: tuple[np.ndarray, ...] = tuple(
        np.array(table, float) for table in _TRANSITION_PRIOR
    )

    @classmethod
    def fit(cls, transcripts_df: DataFrame, num_iterations: int = 2) -> "TurnModel":
        """Fit the model on the whole `transcript` column. Return the prior if there are no lines."""
        texts_df = transcripts_df.select(sanitize_text("transcript").alias("text"))
        model = cls()
        for _ in range(num_iterations):
            block_counts_df = map_blocks(
                texts_df, model._count, "trait int, state int, value int, times long"
            )
            totals_df = block_counts_df.groupBy("trait", "state", "value").agg(
                F.sum("times")
            )
            counts = tuple(table.copy() for table in cls().counts)
            for table_index, state, value, count in totals_df.collect():
                counts[table_index][state, value] += count
            model = cls(counts)
        return model

    def format_chats(self, transcripts_df: DataFrame) -> DataFrame:
        """Replace the `transcript` column with `turns`, `chat` and `assistant_spans`.

        `turns` lists (role, text). `chat` renders them as `<|im_start|>role\\ntext<|im_end|>\\n`,
        escaping any control tokens in the text. `assistant_spans` lists the (start, length) of
        each assistant message in `chat`, in code points, for loss masking.

        A null or blank transcript yields no turns and an empty chat. Long transcripts are not
        truncated. Rows are parsed independently, and ties between roles are broken by ROLES order.
        Existing columns with the three output names are overwritten; all others are preserved.
        Empty input produces empty output.
        """
        parsed = map_texts(
            [sanitize_text("transcript")],
            self._parse,
            "turns array<struct<role: string, text: string>>, chat string, "
            "assistant_spans array<struct<start: long, length: long>>",
        )
        output_columns = {
            name: parsed[name] for name in ("turns", "chat", "assistant_spans")
        }
        return transcripts_df.withColumns(output_columns).drop("transcript")

    def _decode(self, lines: _Lines) -> np.ndarray:
        # Give the prior a fixed weight regardless of corpus size, so rare styles still parse.
        probabilities = [
            0.9 * _normalize_rows(counts) + 0.1 * _normalize_rows(np.array(prior))
            for counts, prior in zip(self.counts, _TRANSITION_PRIOR)
        ]
        with np.errstate(divide="ignore"):
            transitions, *emission_tables = map(np.log, probabilities)
        emissions = sum(
            table.T[values] for table, values in zip(emission_tables, lines.traits)
        )
        return viterbi(emissions, lines.offsets, transitions)

    def _count(self, block: pa.RecordBatch) -> BatchData:
        lines = _Lines.of(block["text"].to_pylist())
        states = self._decode(lines)
        previous_states = np.roll(states, 1)
        previous_states[lines.offsets[:-1][np.diff(lines.offsets) > 0]] = _NUM_STATES
        events = [
            (previous_states, states),
            *((states, values) for values in lines.traits),
        ]
        return [
            {"trait": table_index, "state": state, "value": value, "times": count}
            for table_index, (rows, columns) in enumerate(events)
            for (state, value), count in Counter(
                zip(rows.tolist(), columns.tolist())
            ).items()
        ]

    def _parse(self, block: pa.Array) -> BatchData:
        transcripts = block.to_pylist()
        lines = _Lines.of(transcripts)
        states = self._decode(lines)
        chats = []
        for transcript, (start_line, end_line) in zip(
            transcripts, pairwise(lines.offsets)
        ):
            turn_start_lines = start_line + np.flatnonzero(
                states[start_line:end_line] < len(ROLES)
            )
            ends = [*lines.starts[turn_start_lines[1:]], len(transcript)]
            texts = (
                transcript[start:end].strip()
                for start, end in zip(lines.bodies[turn_start_lines], ends)
            )
            turns = [
                {"role": ROLES[role], "text": text.removesuffix("<|im_end|>").rstrip()}
                for role, text in zip(states[turn_start_lines], texts)
            ]
            chats.append({"turns": turns} | _render_chat(turns))
        return chats


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _render_chat(turns: list[dict]) -> dict:
    parts, spans, offset = [], [], 0
    for turn in turns:
        header = f"<|im_start|>{turn['role']}\n"
        text = _CONTROL_TOKEN_RE.sub(r"<\1>", turn["text"])
        if turn["role"] == "assistant":
            spans.append({"start": offset + len(header), "length": len(text)})
        parts.append(f"{header}{text}<|im_end|>\n")
        offset += len(parts[-1])
    return {"chat": "".join(parts), "assistant_spans": spans}

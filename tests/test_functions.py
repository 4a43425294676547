"""Test the column expressions on hand-picked and random values. All texts are synthetic."""

import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, transform

from cabinvoice.functions import (
    cells,
    delays,
    encodings,
    labels,
    numbers,
    rules,
    text,
    times,
)
from tests import brute_force
from tests.support import evaluate_expression, at


def value():
    return col("value")


def make_random_texts(fragments: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def test_clean_text(spark):
    cases = {
        None: "",
        "Great flight, thank you!": "great flight thank you",
        "Delayed AGAIN http://t.example/x1": "delayed again",
        "seehttps://x.example\u2003now": "see\u2003now",
        "http:// HTTP://X.EXAMPLE": "http httpxexample",
        "on-hold": "onhold",
        " \x1f Café ½ e\u0301 𝐀_1 😡\u3000": "café ½ e 𝐀_1",
        "İ ΟΔΟΣ": "i\u0307 οδος",
    }
    assert evaluate_expression(spark, text.clean_text(value()), list(cases)) == list(
        cases.values()
    )


def test_symbols_are_stripped_by_unicode_category(spark):
    characters = [
        chr(code_point)
        for code_point in [*range(0x800), *range(0x2000, 0x2C00), 0x3000]
    ]
    expected = [
        c
        for c in characters
        if unicodedata.category(c)[0] in "LN" or c.isspace() or c == "_"
    ]
    assert evaluate_expression(
        spark, text.strip_symbols(value()), ["".join(characters)]
    ) == ["".join(expected)]


def test_tokenize_splits_on_whitespace_and_splits_contractions(spark):
    texts = make_random_texts(
        [" ", " ", "\n", "\x85", "\u2028", "cannot", "gonna", "x", "é", "𝐀"]
    )

    def reference_tokenize(cleaned_text: str) -> list[str]:
        token_groups = [
            [w[:3], w[3:]] if w in text.FUSED_WORDS else [w]
            for w in cleaned_text.split()
        ]
        return [token for group in token_groups for token in group]

    assert evaluate_expression(spark, text.tokenize("value"), texts) == list(
        map(reference_tokenize, texts)
    )


def test_contains_any_matches_substrings_literally(spark):
    substrings = ["it's", "back\\slash", "${spark.master}", "100%"]
    actual = evaluate_expression(
        spark, text.contains_any("value", substrings), [*substrings, "its 1000", None]
    )
    assert actual == [True, True, True, True, False, None]
    assert evaluate_expression(spark, text.contains_any("value", []), ["anything"]) == [
        False
    ]


def test_delay_keywords_match_inside_words_and_ignore_only_ascii_case(spark):
    matching = [
        "Flight DELAYED",
        "canceled",
        "chocolate",
        "upheld",
        "http://x.example/late",
    ]
    non_matching = ["cancelled", "on hold", "wait", "", "waİting", "poſtponed"]
    actual = evaluate_expression(
        spark, delays.contains_keywords(value()), [*matching, *non_matching, None]
    )
    assert actual == [True] * len(matching) + [False] * len(non_matching) + [None]


def test_custom_keywords_match_literally(spark):
    expression = delays.contains_keywords(value(), ["a.b", "[x]", "^", "&&-"])
    assert evaluate_expression(
        spark, expression, ["A.B", "a-b", "[X]", "x", "2^3", "&&-"]
    ) == [1, 0, 1, 0, 1, 1]


def test_extracts_all_overlapping_keywords(spark):
    expression = delays.extract_keyword_occurrences(value())
    assert evaluate_expression(spark, expression, ["helDELAYEDeferred"]) == [
        "held\ndelayed\ndeferred"
    ]


def test_each_distinct_emoji_counts_once(spark):
    tweets = ["😡😡", "👍🏽 😡", "❤ ☺", "❤️☺️", None]
    actual = evaluate_expression(spark, array(*rules.emoji_score("value")), tweets)
    assert actual == [[-1, 1], [0, 2], [0, 0], [2, 2], [0, 0]]


def test_null_labels_never_match(spark):
    assert evaluate_expression(
        spark, labels.match_flag(value(), value()), ["neutral", None]
    ) == [1, 0]


def test_rounding_uses_decimal_representation_of_doubles(spark):
    values = [0.285, 0.575, 1.005, -0.125, 0.1 + 0.185, 1e300]
    half_up = evaluate_expression(
        spark, numbers.round_half_up(value()), values, "double"
    )
    half_even = evaluate_expression(
        spark, numbers.round_half_even(value()), values, "double"
    )
    assert half_up == [0.29, 0.58, 1.01, -0.13, 0.29, 1e300]
    assert half_even == [0.28, 0.58, 1.0, -0.12, 0.28, 1e300]


def test_percentage_rounding_distinguishes_ties_from_near_ties_for_large_counts(spark):
    expression = numbers.format_percent(
        numbers.exact_percentage(value(), lit(32 * 10**12))
    )
    numerators = [0, 10**12, 10**12 + 1, 32 * 10**12]
    assert evaluate_expression(spark, expression, numerators, "long") == [
        "0.00%",
        "3.12%",
        "3.13%",
        "100.00%",
    ]


def test_day_and_hour_truncate_in_utc_including_before_epoch(spark):
    timestamps = [at("2025-03-01 23:59:59.999999"), at("1969-12-31 23:30:00"), None]
    days = evaluate_expression(spark, times.utc_day(value()), timestamps, "timestamp")
    hours = evaluate_expression(spark, times.utc_hour(value()), timestamps, "timestamp")
    assert days == [date(2025, 3, 1), date(1969, 12, 31), None]
    assert hours == [at("2025-03-01 23:00:00"), at("1969-12-31 23:00:00"), None]


def test_detects_and_decodes_each_encoding(spark):
    files = {
        "utf-8": "café – €".encode(),
        "utf-8-sig": "café – €".encode("utf-8-sig"),
        "utf-16le": "\ufeffcafé – €".encode("utf-16le"),
        "utf-16be": "\ufeffcafé – €".encode("utf-16be"),
        "windows-1252": "café – €".encode("windows-1252"),
    }
    detected_encoding = encodings.detect_encoding(value())
    expression = array(detected_encoding, encodings.decode(value(), detected_encoding))
    assert evaluate_expression(spark, expression, list(files.values()), "binary") == [
        [e, "café – €"] for e in files
    ]


@pytest.mark.parametrize("encoding", ["utf-16le", "utf-16be"])
def test_malformed_utf16_loses_only_invalid_code_units(spark, encoding):
    # Deliberately corrupted: unpaired surrogates at random positions.
    texts = make_random_texts(
        ["\ud83d", "\ude21", "\n", ",", "Ø", "\ud7ff", "\ufffe"], count=300
    )
    files = [f"\ufeff{body}.".encode(encoding, "surrogatepass") for body in texts]
    files += [content + b"x" for content in files]
    actual = evaluate_expression(
        spark, encodings.decode(value(), lit(encoding)), files, "binary"
    )
    assert actual == [brute_force.decode(content) for content in files]


def test_malformed_utf8_detection_and_decoding_match_python(spark):
    # Deliberately corrupted: truncated, overlong, surrogate and out-of-range sequences.
    rng = random.Random(6)
    byte_values = b",\x00\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5"
    files = [bytes(rng.choices(byte_values, k=rng.randrange(6))) for _ in range(4000)]
    files += [b"\xef\xbb\xbf" + content for content in files]
    expression = encodings.decode(value(), encodings.detect_encoding(value()))
    for content, decoded in zip(
        files, evaluate_expression(spark, expression, files, "binary")
    ):
        assert decoded == brute_force.decode(content), content


def test_record_and_cell_splitting_matches_csv_module(spark):
    texts = make_random_texts(
        [",", ",", "\n", "\r\n", "\r", '"', '""', "a", " ", "\\", "😡"], 4000
    )
    actual = evaluate_expression(
        spark, transform(cells.split_records(value()), cells.split_cells), texts
    )
    for content, records in zip(texts, actual):
        header, data_rows = brute_force.parse_csv(content)
        assert records == ([header, *data_rows] if header else []), repr(content)


def test_large_quoted_cell_is_not_truncated(spark):
    cell = 'a "quote",\n' * 100_000
    record = '"' + cell.replace('"', '""') + '",end'
    expression = transform(cells.split_records(value()), cells.split_cells)
    assert evaluate_expression(spark, expression, [record]) == [[[cell, "end"]]]


@pytest.mark.parametrize("kind", ["bigint", "double", "boolean", "timestamp"])
def test_parse_cell_casts_only_strictly_formatted_values(spark, kind):
    raw_values = make_random_texts(["1", "0", "9", "-", "+", ".", "e", " "], 600) + [
        *[
            "9223372036854775807",
            "9223372036854775808",
            "0" * 30 + "7",
            "1\n",
            "1f",
            "inf",
        ],
        *["TRUE", "false", "t", "yes", "true "],
        *[
            "2024-02-29 23:59:59",
            "2025-02-29 00:00:00",
            "2025-03-01",
            "0000-01-01 00:00:00",
        ],
        *["0001-01-01 00:00:00", "1582-10-10 00:00:00", "2025-03-01 10:00:60"],
    ]
    actual = evaluate_expression(spark, cells.parse_cell(value(), kind), raw_values)
    assert actual == [brute_force.cast_cell(cell, kind) for cell in raw_values]

import random
import re

import pytest

from cabinvoice.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses
from tests.llm.corpus import ascii_lower, create_documents_df
from tests.support import assert_rows_equal, get_physical_plan, rows

LICENSE_PHRASES = {
    "mit": "under the mit license".split(),
    "apache-2": "apache license version 2".split(),
    "cc-by-nc": "cc by nc".split(),
}
BSD_LICENSE_TEXT = next(
    template.text for template in LICENSE_TEMPLATES if template.label == "bsd"
)


def find_base_phrase_positions(text):
    """Return the word count and the (start, label) of every base phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, phrase in LICENSE_PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    ]


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT License",
        "the",
        "Apache_License,",
        "version 2",
        "cc",
        "BY-NC",
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "...", "cc by", "cc by nc", "cc by nc", "under the MİT license"]
    texts += ["filler " * 100_000 + "cc by nc " * 3000]
    records = [
        *enumerate(texts),
        (5, texts[5]),
        (5, texts[6]),
        (None, texts[7]),
        (None, None),
    ]
    actual = [
        (
            doc_id,
            n_words,
            [
                (notice["start"], notice["label"])
                for notice in notices
                if notice["base"]
            ],
        )
        for doc_id, n_words, notices in rows(
            scan_licenses(create_documents_df(spark, records))
        )
    ]
    assert_rows_equal(
        actual,
        [(doc_id, *find_base_phrase_positions(text)) for doc_id, text in records],
    )


def test_merges_adjacent_alignment_diagonals_into_one_notice(spark):
    texts = [
        "See: "
        + BSD_LICENSE_TEXT.replace("forms, with", "forms, whether with").replace(
            "permitted ", ""
        ),
        BSD_LICENSE_TEXT[:70] + " filler" * 30 + BSD_LICENSE_TEXT[70:],
        "the GNU Lesser General Public License",
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [
        [tuple(notice.values()) for notice in row[2]] for row in rows(scanned_df)
    ] == [
        [(1, 22, "bsd", False, 20 / 21)],
        [],
        [(1, 6, "lgpl", False, 1.0)],
    ]


def test_scan_avoids_python_udfs_and_cross_joins_and_handles_empty_input(spark):
    plan = get_physical_plan(scan_licenses(create_documents_df(spark, [(1, "text")])))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert rows(scan_licenses(create_documents_df(spark, []))) == []


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("gpl", "GPL 3")])

"""A small edge-case dataset. All texts and corrupted files are synthetic."""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, write_dataset

WORD_SENSES = [
    dict(zip(("lemma", "pos", "sense_no", "pos_score", "neg_score"), sense))
    for sense in [
        ("good", "n", 1, 0.5, 0.0),
        ("good", "a", 1, 0.75, 0.0),
        ("great", "a", 3, 0.0, 0.25),
        ("great", "a", 2, 0.75, 0.0),
        ("bad", "a", 1, 0.0, 0.625),
        ("ill", "a", 1, 0.0, 0.125),
        ("rude", "a", 1, 0.125, 0.625),
        ("love", "v", 1, 0.625, 0.0),
        ("lose", "v", 1, 0.0, 0.5),
        ("flight", "n", 1, 0.0, 0.0),
        ("not", "r", 1, 0.0, 0.625),
        ("fine", "a", 1, 0.1, 0.0),
        ("nice", "a", 1, 0.2, 0.0),
        ("poor", "a", 1, 0.0, 0.3),
        ("leaf", "n", 1, 0.125, 0.0),
        ("leave", "n", 1, 0.0, 0.25),
        ("bus", "n", 1, 0.25, 0.0),
        ("café", "n", 1, 0.375, 0.0),
        ("gate", "x", 1, 1.0, 0.0),
    ]
]
IRREGULAR_FORMS = [
    dict(zip(("word", "pos", "lemma"), form))
    for form in [
        ("lost", "v", "lose"),
        ("lost", "v", "lose"),
        ("worst", "a", "ill"),
        ("worst", "a", "bad"),
        ("leaves", "n", "leaf"),
        ("buses", "n", "omnibus"),
    ]
]

# (tweet text, default sentiment label, default negative reason)
_TWEET_TEMPLATES = [
    ("Flight DELAYED again, still waiting", "negative", "Late"),
    ("canceled; worst experience 😡😡", "negative", "Late"),
    ("lost luggage and a broken BAG", "negative", "Bags"),
    ("rude rude crew, I cannot board", "negative", "Crew"),
    ("on-hold and on\thold, so helpful", "negative", ""),
    ("which gate? Café chocolate upheld", "neutral", None),
    ("fine nice poor buses leaves", "neutral", None),
    ("Great flight, thank you! 👍🏽", "positive", None),
    ("loved the flights ❤️ ❤ gonna gonna", "positive", None),
]
_TEXT_SUFFIXES = [
    "",
    " https://example.com/late",
    " HTTP://X.CO",
    '\n"#travel", \\',
    "\u00a0½\u2003e\u0301\x1f𝐀\u3000",
    " http:// late!",
    "\r\n\r\nПРИВЕТ 空港",
]
_AIRLINES = [
    "Alder",
    "Alder",
    "Alder",
    "Birch",
    "alder ",
    "",
    'Ü"ber',
    "𝐀ir",
    "￥",
    None,
]
_COUNTRIES = [
    "USA",
    "USA",
    " USA",
    "GBR ",
    "unknown",
    " unknown",
    "country",
    "country ",
    "",
    None,
]
_TRUST_SCORES = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    -1.0,
    0.0,
    1.0,
    9.99,
    0.285,
    0.1234565,
]
_EDGE_CASE_LABELS = [
    None,
    "Negative",
    "negative ",
    "",
    "neutral",
    "positive",
    "negative",
]
_START_TIME = at("2025-03-01 00:00:00")


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    feedback = (
        _make_judgements(rng, range(1, 901))
        + _make_colluding_judgements()
        + _make_complaint_spike()
    )
    feedback += rng.sample(feedback, 40) + [feedback[0]] * 300 + [{"judgement_id": -5}]
    rng.shuffle(feedback)
    gold = [
        _make_labelled_record(rng) | {"row_id": row_id}
        for row_id in rng.sample(range(-50, 900), 241)
    ]
    return write_dataset(
        data_dir,
        feedback=feedback,
        feedback_files=_make_delivery_records(rng, _make_export_files(rng)),
        gold=gold,
        gold_files=_make_delivery_records(rng, _make_labelled_files(rng)),
        gold_updates=_make_updates(
            rng, [tweet["row_id"] for tweet in gold[:20]] + [1000, 1001]
        ),
        senses=WORD_SENSES,
        irregular=IRREGULAR_FORMS,
    )


def _make_labelled_record(rng: random.Random) -> dict:
    text, label, reason = rng.choice(_TWEET_TEMPLATES)
    edge_case_text = rng.choice([None, "", " ", "😭", "good " * 3000])
    edge_case_reason = rng.choice([None, "N/A", "x" * 101])
    return {
        "text": (
            edge_case_text if rng.random() < 0.08 else text + rng.choice(_TEXT_SUFFIXES)
        ),
        "airline_sentiment_gold": (
            rng.choice(_EDGE_CASE_LABELS) if rng.random() < 0.15 else label
        ),
        "negativereason_gold": edge_case_reason if rng.random() < 0.2 else reason,
        "airline": rng.choice(_AIRLINES),
    }


def _make_judgements(rng: random.Random, judgement_ids: range) -> list[dict]:
    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def make_judgement(judgement_id: int, tweet: dict) -> dict:
        return {
            "judgement_id": judgement_id,
            "tweet_id": maybe_null(1 if rng.random() < 0.33 else rng.randrange(120)),
            "worker_id": maybe_null(1 if rng.random() < 0.33 else rng.randrange(25)),
            "judged_at": maybe_null(
                _START_TIME + timedelta(minutes=15 * rng.randrange(250))
            ),
            "tweet_created": maybe_null(
                _START_TIME + timedelta(hours=rng.randrange(400))
            ),
            "golden": maybe_null(rng.random() < 0.2),
            "channel": maybe_null(rng.choice(["web", "Web", "", "c" * 51])),
            "trust": (
                rng.choice(_TRUST_SCORES)
                if rng.random() < 0.3
                else round(rng.random(), 3)
            ),
            "country": rng.choice(_COUNTRIES),
            "airline_sentiment": tweet["airline_sentiment_gold"],
            "negativereason": tweet["negativereason_gold"],
            "airline": tweet["airline"],
            "sentiment_gold": rng.choice(_EDGE_CASE_LABELS),
            "negativereason_gold": None,
            "text": tweet["text"],
        }

    return [
        make_judgement(judgement_id, _make_labelled_record(rng))
        for judgement_id in judgement_ids
    ]


def _make_colluding_judgements() -> list[dict]:
    """Return identical votes from a chain of annotator pairs and from a clique of five."""
    groups = [(103, 101), (101, 104), (104, 102), (102, 100), (110, 111, 112, 113, 114)]
    votes = [
        {"tweet_id": 1000 + 20 * group_index + tweet_offset, "worker_id": worker_id}
        for group_index, group in enumerate(groups)
        for tweet_offset in range(20)
        for worker_id in group
    ]
    shared_fields = {"golden": False, "airline_sentiment": "neutral"}
    return [
        vote | shared_fields | {"judgement_id": 2000 + index}
        for index, vote in enumerate(votes)
    ]


def _make_complaint_spike() -> list[dict]:
    complaint = {"airline": "Birch", "airline_sentiment": "negative"}
    creation_time = {"tweet_created": at("2025-03-12 23:30:00")}
    return [
        complaint | creation_time | {"judgement_id": n, "tweet_id": n}
        for n in range(3000, 3012)
    ]


def to_csv_text(
    records: list[dict], header: list[str] | None = None, **csv_options
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow(header or records[0])
    for record in records:
        cells = ["" if cell is None else str(cell) for cell in record.values()]
        writer.writerow([cell.removesuffix("+00:00") for cell in cells])
    return buffer.getvalue()


def _make_export_files(rng: random.Random) -> list[bytes]:
    def make_csv(first_id: int, **csv_options) -> str:
        return to_csv_text(
            _make_judgements(rng, range(first_id, first_id + 40)), **csv_options
        )

    malformed_csv = (
        " Judgement_ID ,_TRUST,_golden,judged_at,extra,airline_sentiment_gold,_country,text\n"
        "+7001,5.7E-1,TRUE,2025-03-01 10:00:00,1,NA,N/A,kept\n"
        "7001,.5,yes,2025-02-30 10:00:00,2,null, NA,the later twin\n"
        "\n"
        '9223372036854775808,1e999, true,2025-3-1 10:00:00,3.5,"","None",5" of legroom\n'
        "7002.0,NaN,0,2025-03-01T10:00:00\n"
        "7003,1,false,2025-03-01 24:00:00,4,,,too,wide\n"
        " Judgement_ID ,_TRUST,_golden,judged_at,5,airline_sentiment_gold,_country,text\n"
        '""\n'
        " \n"
        "-9223372036854775808,0x10,False,1999-12-31 23:59:60,6,,,lone\rreturn\n"
        '٧٠٠٤,1d,,2025-03-01 10:00:00 ,7,,,"ends in a backslash\\"'
    )
    duplicate_file = make_csv(880).encode()
    return [
        duplicate_file,
        duplicate_file,
        make_csv(5000, lineterminator="\n").encode("utf-8-sig"),
        ("\ufeff" + make_csv(5030, quoting=csv.QUOTE_ALL)).encode("utf-16le"),
        ("\ufeff\r\n\n" + make_csv(5100)).encode("utf-16be"),
        (make_csv(5200) + "5300,,,,,,,,,,,,,,€ – café").encode(
            "windows-1252", "replace"
        )
        + b"\x81",
        malformed_csv.encode(),
        "\ufefftext\nhalf \ud83d\nਊ∊Ⱒ \ude00 whole 😡\nx".encode(
            "utf-16le", "surrogatepass"
        )[:-1],
        b"\xef\xbb\xbftext\nbroken \xff byte\n",
        b"trust,_trust,text\n1,2,refused\n",
        b"judgement_id,NA,\n",
        b"",
        b"\r\n\n",
        b"\xff\xfe",
    ]


def _make_labelled_files(rng: random.Random) -> list[bytes]:
    return [
        to_csv_text([_make_labelled_record(rng) for _ in range(30)]).encode(
            "utf-8-sig"
        ),
        b"note,airline_sentiment_gold,note,text\n,positive,,good\n,NA,,NA\n,neutral\n1,2,3,4,5\n",
        b"text,airline_sentiment_gold\ncaf\xe9 not UTF-8,neutral\n",
        b"Text,airline_sentiment_gold\ngood,positive\n",
        b"text,text,airline_sentiment_gold\ngood,bad,positive\n",
        b"",
    ]


def _make_delivery_records(rng: random.Random, contents: list[bytes]) -> list[dict]:
    file_names = [
        "day.csv",
        "day (copy).csv",
        "../up/a:b*[1]%41+.csv.gz",
        "_hidden",
        "",
        "é" * 200,
    ]
    return [
        {
            "file_id": index - 2,
            "file_name": file_names[index % len(file_names)],
            "delivered_at": _START_TIME + timedelta(hours=rng.randrange(300)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _make_updates(rng: random.Random, row_ids: list[int]) -> list[dict]:
    updates = [
        _make_labelled_record(rng)
        | {
            "update_id": update_id,
            "row_id": rng.choice(row_ids),
            "updated_at": _START_TIME + timedelta(minutes=rng.randrange(4)),
            "withdrawn": rng.choice([True, False, None]),
        }
        for update_id in range(90)
    ]
    updates += rng.sample(updates, 10)
    rng.shuffle(updates)
    return updates

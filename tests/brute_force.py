"""Python reference implementations of queries that SQL cannot express. Each takes a data folder."""

import codecs
import csv
import io
import math
import re
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pandas.io.parsers.readers import STR_NA_VALUES

from cabinvoice import schemas
from cabinvoice.statements import statement
from tests.support import create_arrow_table, database, read_records, rows

LABELS = ["negative", "neutral", "positive"]


def decode(content: bytes) -> str:
    if content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return content.decode("utf-16", "replace")
    if content.startswith(codecs.BOM_UTF8):
        return content.decode("utf-8-sig", "replace")
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("windows-1252", "replace")


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    """Return the header and records. Bare CRs are masked so that `csv` does not split on them."""
    lines = io.StringIO(re.sub("\r(?!\n)", "\ud800", text), newline="")
    parsed_rows = [
        [cell.replace("\ud800", "\r") for cell in row]
        for row in csv.reader(lines)
        if row
    ]
    return (parsed_rows[0], parsed_rows[1:]) if parsed_rows else ([], [])


def normalize_records(
    header: list[str], records: list[list[str]]
) -> list[list[str | None]]:
    padded = [cells + [""] * (len(header) - len(cells)) for cells in records]
    return [
        [None if cell in STR_NA_VALUES else cell for cell in cells]
        for cells in padded
        if len(cells) == len(header)
    ]


def column_name(header: str) -> str:
    name = header.strip().lower()
    if name in ("_golden", "_channel", "_trust", "_country"):
        return name[1:]
    return "sentiment_gold" if name == "airline_sentiment_gold" else name


def cast_cell(cell: str | None, dtype: str):
    if cell is None or dtype == "string":
        return cell
    if dtype == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    try:
        if dtype == "bigint" and set(cell) <= set("+-0123456789"):
            return int(cell) if -(2**63) <= int(cell) < 2**63 else None
        if dtype == "double" and set(cell) <= set("+-0123456789.eE"):
            return float(cell) if math.isfinite(float(cell)) else None
        if (
            dtype == "timestamp"
            and str(timestamp := datetime.fromisoformat(cell[:19])) == cell
        ):
            return timestamp.replace(tzinfo=UTC)
    except ValueError:
        pass
    return None


def _iter_exports(data_dir: str) -> Iterator[tuple[int, list[str], list[list[str]]]]:
    for file in sorted(
        read_records(data_dir, "feedback_files"), key=lambda file: file["file_id"]
    ):
        yield file["file_id"], *parse_csv(decode(file["content"]))


def _iter_loaded_records(data_dir: str) -> Iterator[tuple[int, dict]]:
    for file_id, header, records in _iter_exports(data_dir):
        names = [column_name(name) for name in header]
        if len(set(names)) == len(names):
            for cells in normalize_records(header, records):
                raw_record = dict(zip(names, cells))
                dtypes = {
                    field.name: field.dataType.simpleString()
                    for field in schemas.FEEDBACK_SCHEMA
                }
                yield file_id, {
                    name: cast_cell(raw_record.get(name), dtype)
                    for name, dtype in dtypes.items()
                }


def _build_database_from_exports(data_dir: str):
    records = read_records(data_dir, "feedback") + [
        record for _, record in _iter_loaded_records(data_dir)
    ]
    return database(
        data_dir, feedback=create_arrow_table(schemas.FEEDBACK_SCHEMA, records)
    )


def csv_scan(data_dir: str) -> list[tuple]:
    results = []
    for file in read_records(data_dir, "gold_files"):
        header, records = parse_csv(decode(file["content"]))
        names = [name.strip().lower() for name in header]
        if len(set(names)) == len(names):
            raw_records = [
                dict(zip(names, cells)) for cells in normalize_records(header, records)
            ]
            results += [
                tuple(map(record.get, schemas.GOLD_SCHEMA.names[1:]))
                for record in raw_records
            ]
    return results


def csv_scan_encoded(data_dir: str) -> list[tuple]:
    return [
        (file_id, cells)
        for file_id, header, records in _iter_exports(data_dir)
        for cells in normalize_records(header, records)
    ]


def csv_file_shapes(data_dir: str) -> list[tuple]:
    results = []
    for file_id, header, records in _iter_exports(data_dir):
        has_collision = len(set(map(column_name, header))) < len(header)
        status = (
            "empty" if not header else "header_collision" if has_collision else "ok"
        )
        short_count = sum(len(cells) < len(header) for cells in records)
        wide_count = sum(len(cells) > len(header) for cells in records)
        results.append(
            (file_id, status, len(header), len(records), short_count, wide_count)
        )
    return results


def csv_schema_inference(data_dir: str) -> list[tuple]:
    results = []
    for file_id, header, records in _iter_exports(data_dir):
        valid_records = normalize_records(header, records)
        for index, name in enumerate(header):
            values = [
                cells[index] for cells in valid_records if cells[index] is not None
            ]
            candidate_types = (
                ["bigint", "double", "boolean", "string"] if values else []
            )
            compatible_types = [
                dtype
                for dtype in candidate_types
                if all(cast_cell(v, dtype) is not None for v in values)
            ]
            dtype = compatible_types[0] if compatible_types else None
            results.append(
                (
                    file_id,
                    index + 1,
                    name.strip().lower(),
                    dtype,
                    len(valid_records) - len(values),
                )
            )
    return results


def normalize_headers(data_dir: str) -> list[tuple]:
    header_counts = Counter(
        name for _, header, _ in _iter_exports(data_dir) for name in set(header)
    )
    return [
        (
            name,
            column_name(name),
            column_name(name) in schemas.FEEDBACK_SCHEMA.names,
            file_count,
        )
        for name, file_count in header_counts.items()
    ]


def ingest_feedback(data_dir: str) -> list[tuple]:
    return [tuple(record.values()) for _, record in _iter_loaded_records(data_dir)]


def stream_ingest_files(data_dir: str) -> list[tuple]:
    return [
        (file_id, *record.values())
        for file_id, record in _iter_loaded_records(data_dir)
    ]


def merge_new_judgements(data_dir: str) -> list[tuple]:
    seen_ids = {
        None,
        *(record["judgement_id"] for record in read_records(data_dir, "feedback")),
    }
    new_rows = []
    for file_id, record in _iter_loaded_records(data_dir):
        if record["judgement_id"] not in seen_ids:
            seen_ids.add(record["judgement_id"])
            new_rows.append((*record.values(), file_id))
    return new_rows


def incremental_report_counts(data_dir: str) -> list[tuple]:
    return rows(_build_database_from_exports(data_dir).sql(statement("daily_summary")))


def score_gold_files(data_dir: str) -> list[tuple]:
    tweets, file_ids = [], []
    for file in sorted(
        read_records(data_dir, "gold_files"), key=lambda file: file["file_id"]
    ):
        header, records = parse_csv(file["content"].decode("utf-8-sig", "replace"))
        if header.count("text") == header.count("airline_sentiment_gold") == 1:
            for cells in normalize_records(header, records):
                tweets.append(dict(zip(header, cells)) | {"row_id": len(tweets)})
                file_ids.append(file["file_id"])
    gold: pa.Table = create_arrow_table(schemas.GOLD_SCHEMA, tweets)
    scored = sorted(
        rows(database(data_dir, gold=gold).sql(statement("score_and_store")))
    )
    return [(file_ids[row_id], *result) for row_id, *result in scored]


def refresh_dashboard(data_dir: str) -> list[tuple]:
    return rows(_build_database_from_exports(data_dir).sql(statement("control_totals")))


def latent_tweet_labels(data_dir: str) -> list[tuple]:
    votes = (
        database(data_dir).sql(statement("votes")).select("tweet_id, worker_id, answer")
    )
    if not (votes := votes.fetchall()):
        return []
    tweet_ids, tweet_idx = np.unique([vote[0] for vote in votes], return_inverse=True)
    _, worker_idx = np.unique([vote[1] for vote in votes], return_inverse=True)
    answer_idx = np.array([LABELS.index(vote[2]) for vote in votes])
    posterior = np.zeros((len(tweet_ids), 3))
    np.add.at(posterior, (tweet_idx, answer_idx), 1)
    posterior /= posterior.sum(axis=1, keepdims=True)
    for _ in range(10):
        confusion_counts = np.zeros((worker_idx.max() + 1, 3, 3))
        np.add.at(confusion_counts, (worker_idx, answer_idx), posterior[tweet_idx])
        confusion_probs = (1 + confusion_counts) / (
            3 + confusion_counts.sum(axis=1, keepdims=True)
        )
        with np.errstate(divide="ignore"):
            log_probs = np.tile(np.log(posterior.mean(axis=0)), (len(tweet_ids), 1))
        np.add.at(log_probs, tweet_idx, np.log(confusion_probs[worker_idx, answer_idx]))
        posterior = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
    return [
        (
            int(tweet_id),
            int(count),
            LABELS[np.argmax(p >= p.max() - 1e-9)],
            float(p.max()),
        )
        for tweet_id, count, p in zip(tweet_ids, np.bincount(tweet_idx), posterior)
    ]


def score_files_to_pages(data_dir: str) -> list[tuple]:
    results = score_gold_files(data_dir)
    num_pages = (len(results) + 19) // 20
    accuracy = round(
        Fraction(100 * sum(row[-1] for row in results), len(results) or 1), 2
    )
    return [
        (index // 20 + 1, index % 20 + 1, *result, num_pages, float(accuracy))
        for index, result in enumerate(results)
    ]

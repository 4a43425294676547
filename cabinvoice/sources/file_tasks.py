"""Executor-side file I/O that Spark's data sources lack: raw file writes and byte-range reads.

This module is pickled by value with its tasks, so it imports nothing else from the package.
"""

import codecs
import re
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UTF16_DTYPES = {codecs.BOM_UTF16_LE: "<u2", codecs.BOM_UTF16_BE: ">u2"}
_READ_AHEAD_BYTES = 1 << 16

# Same quoting rules as functions/cells.py, except that a match stops before an unterminated cell.
_CLOSING_QUOTE_PATTERN = rb'(?:[^"]++|"")*+"'
_QUOTE_PATTERN = rb'(?<![^,\n])"' + _CLOSING_QUOTE_PATTERN + rb'|(?<=[^,\n])"'
_RECORD_END_PATTERN = rb'(?:[^"\n]++|' + _QUOTE_PATTERN + rb")*+\n"
_UP_TO_OPEN_CELL_RE = re.compile(rb'(?:[^"]++|' + _QUOTE_PATTERN + rb")*+")
_REST_OF_CELL_RE = re.compile(_CLOSING_QUOTE_PATTERN)
_REST_OF_RECORD_RE = re.compile(_RECORD_END_PATTERN)
_HEADER_RE = re.compile(rb"(?:\r?\n)*+" + _RECORD_END_PATTERN)


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified, unescaped Spark path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(//[^/]*)?(.*)", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority}{quote(path)}"
    )


def can_open(uri: str) -> bool:
    """Return whether PyArrow, which has its own drivers and credentials, can access a Spark path."""
    try:
        file_system, path = _resolve_path(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        return is_local or file_system.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each (file_id, file_name, content) row to a file named FILEID__NAME.

    Files get their final name only once complete, and a retried task overwrites the same files.
    """
    file_system, root = _resolve_path(folder)
    for batch in batches:
        for row in batch.to_pylist():
            safe_name = re.sub(r"(?a)[^\w .()-]|\.(?=_)", "_", row["file_name"])[-120:]
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(row["content"])
            file_system.move(temp_path, f"{root}/{row['file_id']}__{safe_name}")
        yield batch.select(["file_id"])


class _CsvRangeReader:
    """Reads byte ranges from an open CSV file whose code units are one or two bytes wide."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.size = stream.size()
        self.first_bytes = self.read(0, 8)
        self._unit = np.dtype(_UTF16_DTYPES.get(self.first_bytes[:2], "u1"))
        self.width = self._unit.itemsize
        self.text_start = (
            2 if self.width == 2 else 3 * self.first_bytes.startswith(codecs.BOM_UTF8)
        )

    def read(self, start: int, end: int) -> bytes:
        return (
            self._stream.read_at(min(end, self.size) - start, start)
            if start < end
            else b""
        )

    def outline(self, data: bytes) -> bytes:
        """Narrow each code unit to one byte, preserving ASCII quotes, commas and line endings."""
        code_units = np.frombuffer(data, self._unit, len(data) // self.width)
        return np.minimum(code_units, 0xFF).astype("u1").tobytes()

    def next_line(self, offset: int) -> int:
        """Return the byte offset of the first line that starts after `offset`."""
        for start in range(offset - offset % self.width, self.size, _READ_AHEAD_BYTES):
            newline_index = self.outline(
                self.read(start, start + _READ_AHEAD_BYTES)
            ).find(b"\n")
            if newline_index >= 0:
                return start + (newline_index + 1) * self.width
        return self.size

    def header(self) -> bytes:
        """Return the bytes from the start of the file to the end of the first record."""
        end = _READ_AHEAD_BYTES
        while not (
            match := _HEADER_RE.match(self.outline(self.read(self.text_start, end)))
        ):
            if end >= self.size:
                return self.read(0, self.size)
            end *= 2
        return self.read(0, self.text_start + match.end() * self.width)


def _iter_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, _CsvRangeReader]]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            file_system, path = _resolve_path(byte_range["path"])
            with file_system.open_input_file(path) as stream:
                yield byte_range, _CsvRangeReader(stream)


def probe_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each range's lines twice, assuming they start at a record boundary or inside quotes."""
    for byte_range, reader in _iter_ranges(batches):
        start = (
            reader.next_line(byte_range["start"])
            if byte_range["start"]
            else reader.text_start
        )
        data = reader.read(start, reader.next_line(byte_range["end"]))
        lines = reader.outline(data)
        cell_match = _REST_OF_CELL_RE.match(lines)
        record_match = cell_match and _REST_OF_RECORD_RE.match(lines, cell_match.end())
        probe = {
            "first_bytes": reader.first_bytes,
            "is_utf8": data.decode("utf-8", "replace").encode() == data,
            "start_if_outside": start if byte_range["start"] else 0,
            "start_if_inside": record_match
            and start + record_match.end() * reader.width,
            "open_if_outside": not _UP_TO_OPEN_CELL_RE.fullmatch(lines),
            "open_if_inside": not (
                cell_match and _UP_TO_OPEN_CELL_RE.fullmatch(lines, cell_match.end())
            ),
        }
        yield pa.RecordBatch.from_pylist([byte_range | probe], schema)


def read_pieces(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each record-aligned split as a standalone CSV, with the file's header prepended."""
    for split, reader in _iter_ranges(batches):
        header = reader.header() if split["start"] else b""
        records = reader.read(max(split["start"], len(header)), split["end"])
        yield pa.RecordBatch.from_pylist(
            [split | {"content": header + records}], schema
        )

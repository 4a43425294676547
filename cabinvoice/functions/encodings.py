"""Detect the character encoding of export files and decode their content."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    substr,
    substring,
    translate,
    unhex,
    when,
)

BYTE_ORDER_MARKS = {
    "utf-8-sig": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}

# Windows-1252 differs from ISO-8859-1, which Spark can decode, in these bytes only.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))

# Maps the Python codec name of each supported encoding to its canonical name in this package.
_SUPPORTED_ENCODINGS = {
    "ascii": "utf-8",
    "utf-8": "utf-8",
    "utf-8-sig": "utf-8-sig",
    "utf-16-le": "utf-16le",
    "utf-16-be": "utf-16be",
    "cp1252": "windows-1252",
    "iso8859-1": "iso-8859-1",
}

# Sentinel encoding for compressed files, which cannot be decoded as text.
COMPRESSED = "compressed"

# Magic bytes of gzip, zip, bzip2, xz, zstd and lz4 files, in hexadecimal.
_COMPRESSION_MAGIC_PATTERN = (
    "1F8B08|504B0304|425A683.3141|FD377A585A00|28B52FFD|04224D18"
)


def normalize_encoding_name(encoding: str) -> str:
    """Return the canonical name for an encoding alias such as UTF-8, cp1252 or latin-1."""
    try:
        return _SUPPORTED_ENCODINGS[codecs.lookup(encoding).name]
    except LookupError:
        supported = ", ".join(dict.fromkeys(_SUPPORTED_ENCODINGS.values()))
        raise ValueError(
            f"Cannot read the encoding {encoding!r}; choose from {supported}"
        ) from None


def flag_if_compressed(first_bytes: Column, encoding: Column) -> Column:
    """Return COMPRESSED if the magic bytes match, regardless of file name, else `encoding`."""
    prefix_hex = F.hex(substring(first_bytes, 1, 6))
    return when(
        prefix_hex.rlike(f"^(?:{_COMPRESSION_MAGIC_PATTERN})"), COMPRESSED
    ).otherwise(encoding)


def choose_encoding(first_bytes: Column, is_utf8: Column) -> Column:
    """Choose the encoding from the BOM, falling back to UTF-8 if valid, else Windows-1252."""
    bom_matches = [
        when(substring(first_bytes, 1, len(bom)) == lit(bom), name)
        for name, bom in BYTE_ORDER_MARKS.items()
    ]
    return coalesce(*bom_matches, when(is_utf8, "utf-8").otherwise("windows-1252"))


def detect_encoding(content: Column) -> Column:
    """Detect a file's encoding from its full binary content."""
    return choose_encoding(content, is_valid_utf8(content.cast("string")))


def decode(content: Column, encoding: Column) -> Column:
    """Decode a file's content, stripping the BOM and replacing invalid bytes with U+FFFD.

    Expects encoding names from `normalize_encoding_name`. Compressed content decodes to "".
    """
    cp1252_text = translate(
        F.decode(content, "ISO-8859-1"),
        _WINDOWS_BYTES.decode("latin-1"),
        _WINDOWS_BYTES.decode("windows-1252", errors="replace"),
    )
    utf8_text = make_valid_utf8(_strip_bom(content, "utf-8-sig").cast("string"))
    return (
        when(encoding.isin("utf-8", "utf-8-sig"), utf8_text)
        .when(encoding == "windows-1252", cp1252_text)
        .when(encoding == "iso-8859-1", F.decode(content, "ISO-8859-1"))
        .when(encoding == COMPRESSED, "")
        .when(encoding == "utf-16le", _decode_utf16(content, "utf-16le"))
        .when(encoding == "utf-16be", _decode_utf16(content, "utf-16be"))
        .otherwise(raise_error(concat(lit("Unsupported encoding: "), encoding)))
    )


def _strip_bom(content: Column, encoding: str) -> Column:
    bom = BYTE_ORDER_MARKS[encoding]
    has_bom = substring(content, 1, len(bom)) == lit(bom)
    return when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(content)


def _decode_utf16(content: Column, encoding: str) -> Column:
    """Decode UTF-16, first replacing unpaired surrogates and any odd trailing byte.

    Spark's decoder fails on both. Bytes are matched as a hex string, four digits per code unit.
    """
    unit_template = "..{}" if encoding == "utf-16le" else "{}.."
    non_surrogate = (
        f"{unit_template.format('[0123456789ABCEF].')}|{unit_template.format('D[0-7]')}"
    )
    surrogate_pair = unit_template.format("D[89AB]") + unit_template.format("D[C-F]")
    sanitized_hex = regexp_replace(
        F.hex(_strip_bom(content, encoding)),
        rf"(?s)\G((?:{non_surrogate}|{surrogate_pair})*+).{{2,4}}",
        "$1" + "\ufffd".encode(encoding).hex(),
    )
    return F.decode(unhex(sanitized_hex), encoding)

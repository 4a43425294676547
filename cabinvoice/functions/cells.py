"""Split CSV text into records and cells, and parse cells into typed values.

Spark's CSV source assumes one header and one encoding per scan and cannot distinguish a short
record from one with empty cells. Input files vary in all three, so column expressions are used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    startswith,
    transform,
    when,
)

from cabinvoice.functions.numbers import finite_or_null

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A quote is special only at the start of a cell; elsewhere it is literal data, as is a lone CR.
# All quantifiers are possessive to avoid a stack overflow in Java's regex engine on long cells.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_CELL_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"?'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_CELL_PATTERN}|"|\r(?!\n))++'
_CELL_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_CELL_PATTERN})?[^,]*+)"

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def extract_header(text: Column) -> Column:
    """Return a file's header line, or null if the file contains only empty lines."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def split_records(text: Column) -> Column:
    """Split a file's text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    cells = regexp_extract_all(
        concat(lit(","), record), lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    """Unquote a cell, leaving any text after the closing quote unchanged."""
    quote = lit('"')
    unescaped = replace(
        regexp_extract(cell, f'^"({_QUOTED_CONTENT_PATTERN})', 1), lit('""'), quote
    )
    return (
        when(~startswith(cell, quote), cell)
        .when(locate('"', cell, 2) == length(cell), replace(cell, quote))
        .otherwise(
            concat(unescaped, regexp_replace(cell, f"^{_QUOTED_CELL_PATTERN}", ""))
        )
    )


def null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(*MISSING_VALUES), cell)


def parse_cell(cell: Column, type_name: str) -> Column:
    """Parse a cell as the given SQL type, returning null if it is malformed.

    Stricter than a cast, which would accept padding, 'yes' and bare dates. Timestamps are UTC.
    """
    match type_name:
        case "string":
            return cell
        case "bigint":
            return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))
        case "double":
            return when(
                cell.rlike(_NUMBER_PATTERN), finite_or_null(cell.try_cast("double"))
            )
        case "boolean":
            return when(cell.rlike(_BOOLEAN_PATTERN), cell.try_cast("boolean"))
        case "timestamp":
            return when(
                cell.rlike(_TIMESTAMP_PATTERN),
                concat(cell, lit("Z")).try_cast("timestamp"),
            )
    raise ValueError(f"Cells cannot be read as {type_name}")

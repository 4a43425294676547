"""Reference DuckDB SQL for the queries, used to cross-check their results on a single machine.

Each package keeps its statements in `sql/NAME.sql`. A `${other}` placeholder expands to the
statement with that name, so shared steps such as tokenization are defined once.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


class _StatementResolver(dict):
    def __missing__(self, name: str) -> str:
        return statement(name)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the SQL statement called `name`, with its placeholders expanded recursively."""
    return Template(_SQL_FILES[name].read_text(encoding="utf-8")).safe_substitute(
        _StatementResolver()
    )

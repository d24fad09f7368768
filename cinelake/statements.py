"""DuckDB reference queries for validating the exact (non-approximate) jobs on small datasets.

The statements live in the ``sql`` folder next to their jobs and expect the input tables as views.
``{{name}}`` includes another file, and ``{{name:x}}`` also substitutes ``x`` for its ``$input``.
"""

import re
from importlib.resources import files

_SQL_PACKAGES = ("cinelake.plans", "cinelake.streaming")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::(\$?\w+))?\}\}")


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    for package in _SQL_PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(
                _expand_include, sql_file.read_text(encoding="utf-8")
            )
    raise KeyError(name)


def _expand_include(match: re.Match) -> str:
    name, argument = match.groups()
    return "(\n" + load_statement(name).replace("$input", argument or "") + ")"

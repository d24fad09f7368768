"""Serialization of string arrays to and from CSV cells."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cinelake.functions.sql import quote

_QUOTED_LIST_PATTERN = quote(r"\A\[(?:'[^']*+'(?:, '[^']*+')*+)?\]\z")
_QUOTED_ITEM_PATTERN = quote(r"'([^']*)'")
_UNQUOTED_LIST_PATTERN = quote(r"(?s)\A\[[^'].*\]\z")


def encode(items: str) -> Column:
    """Serialize an array as JSON, which can represent any string element."""
    return expr(f"to_json({items})")


def decode(cell: str) -> Column:
    """Parse a JSON array of strings written by :func:`encode`."""
    return expr(f"from_json({cell}, 'array<string>')")


def decode_legacy(cell: str) -> Column:
    """Parse the unescaped ``['a', 'b']`` or ``[a, b]`` of legacy hand-off files; null otherwise."""
    return expr(f"""CASE
            WHEN {cell} RLIKE {_QUOTED_LIST_PATTERN} THEN regexp_extract_all({cell}, {_QUOTED_ITEM_PATTERN}, 1)
            WHEN {cell} RLIKE {_UNQUOTED_LIST_PATTERN} THEN split(substr({cell}, 2, length({cell}) - 2), ', ')
        END""")

"""Helpers for formatting Python values as Spark SQL literals."""


def quote(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a full-precision double literal; Spark would parse a bare ``0.5`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"

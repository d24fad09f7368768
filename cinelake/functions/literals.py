"""Parsers for cells containing Python literals, such as ``[{'id': 5, 'name': "Ka's Saga"}]``.

``from_json`` rejects ``None`` and ``\\xa0`` and coerces the number 5 to the string ``'5'``, so it
only handles the simplest cells. Other *flat* cells, whose records contain scalars in ``repr``
format, are parsed with regexes. Only the rest fall back to a Python UDF using ``ast.literal_eval``.
"""

import ast
import json
import warnings
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, from_json, when

from cinelake.functions.sql import quote

# Python's single-character escape sequences. Unrecognized escapes keep their backslash.
_SHORT_ESCAPES = {
    "\n": "",
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
}

_HEX = "[0-9a-fA-F]"
_CODE_POINT = f"x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}"
_ESCAPE = rf"\\(?:{_CODE_POINT}|[0-7]{{1,3}}|[^xuUN\r\x00])"
_STRING = "|".join(
    rf"{delim}(?:[^{delim}\\\r\n\x00]++|{_ESCAPE})*+{delim}" for delim in "'\""
)
_NUMBER = r"[+-]?(?:(?:\d++\.\d*+|\.\d++|\d++(?=[eE]))(?:[eE][+-]?\d++)?|[1-9]\d*+|0++)"
_SCALAR = f"{_STRING}|{_NUMBER}|None|True|False"
_PLAIN_VALUES = {
    "string": "|".join(rf"{delim}[^{delim}\\\x00-\x1f]*+{delim}" for delim in "'\""),
    "bigint": r"[1-9]\d{0,17}+|0",
}


def _delimited_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening} *+(?:(?:{item}) *+(?:, *+|(?=\{closing})))*+\{closing}"


def _full_match_pattern(pattern: str) -> str:
    return quote(rf"\A *+(?:{pattern}) *+\z")


_ENTRY = f"(?:{_SCALAR}) *+: *+(?:{_SCALAR})"
_RECORD = _delimited_pattern("{", _ENTRY, "}")
_RECORD_LIST = _delimited_pattern("[", _RECORD, "]")

# Flat cells that can be converted to JSON by rewriting individual tokens.
_JSON_STRING = r"""'[^'"\\\x00-\x1f]*+'|"[^"\\\x00-\x1f]*+\""""
_JSON_ENTRY = (
    rf"(?:{_JSON_STRING}): (?:{_JSON_STRING}|-?[1-9]\d{{0,17}}+|0|None|True|False)"
)
_JSON_RECORD = rf"\{{(?:{_JSON_ENTRY}(?:, {_JSON_ENTRY})*+)?\}}"
_JSON_CELL = rf"{_JSON_RECORD}|\[(?:{_JSON_RECORD}(?:, {_JSON_RECORD})*+)?\]"


def _unescape_sql(body: str) -> str:
    def decode_hex(hex_digits: str) -> str:
        return f"decode(unhex('0000FEFF' || lpad({hex_digits}, 8, '0')), 'UTF-32')"

    cases = " ".join(
        f"WHEN {quote(key)} THEN {quote(char)}" for key, char in _SHORT_ESCAPES.items()
    )
    segment_pattern = quote(rf"{_ESCAPE}|[^\\]+")
    return rf"""array_join(transform(regexp_extract_all({body}, {segment_pattern}, 0), piece -> CASE
        WHEN NOT startswith(piece, '\\') THEN piece
        WHEN substr(piece, 2, 1) IN ('x', 'u', 'U') THEN {decode_hex("substr(piece, 3)")}
        WHEN substr(piece, 2, 1) BETWEEN '0' AND '7'
            THEN {decode_hex("conv(substr(piece, 2), 8, 16)")}
        ELSE CASE substr(piece, 2) {cases} ELSE piece END
    END), '')"""


_TOKEN_BODY_SQL = "substr(token, 2, length(token) - 2)"
_TOKEN_PARSERS = {
    "string": rf"""CASE WHEN left(token, 1) IN ('\'', '"')
        THEN if(contains(token, '\\'), {_unescape_sql(_TOKEN_BODY_SQL)}, {_TOKEN_BODY_SQL}) END""",
    "bigint": "CASE WHEN token RLIKE '^[+-]?[0-9]+$' THEN try_cast(token AS BIGINT) END",
}


def _build_struct_sql(record_text: str, fields: Mapping[str, str]) -> str:
    struct_args = []
    for name, data_type in fields.items():
        entry = f"""(?:'{name}'|"{name}") *+: *+({_SCALAR})|{_ENTRY}"""
        token = f"regexp_extract({record_text}, {quote(_delimited_pattern('{', entry, '}'))}, 1)"
        # Bind the token with a single-element transform so that it is extracted only once.
        value = f"transform(array({token}), token -> {_TOKEN_PARSERS[data_type]})[0]"
        struct_args.append(f"{quote(name)}, {value}")
    return f"named_struct({', '.join(struct_args)})"


def _plain_record_pattern(fields: Mapping[str, str]) -> str:
    """Build the ``from_json`` fast-path regex: exactly these fields, no ``None`` or escapes."""
    entries = (
        f"'{name}': (?:{_PLAIN_VALUES[data_type]})"
        for name, data_type in fields.items()
    )
    return rf"\{{{', '.join(entries)}\}}"


def _struct_type(fields: Mapping[str, str]) -> str:
    return f"struct<{', '.join(map(':'.join, fields.items()))}>"


def record(cell: str, fields: Mapping[str, str]) -> Column:
    """Parse a dict literal into a struct of the given ``string`` and ``bigint`` fields.

    Returns null unless the cell is a single record. Fields that are missing, ``None`` or of the
    wrong type become null, and extra fields are ignored.
    """
    plain_pattern = _plain_record_pattern(fields)
    convert = partial(_as_record, fields=fields)
    return _decode(
        cell,
        _struct_type(fields),
        plain_pattern,
        _RECORD,
        _build_struct_sql(cell, fields),
        convert,
    )


def parse_record_list(cell: str, fields: Mapping[str, str]) -> Column:
    """Parse a list of dicts into an array of structs as in :func:`record`; null for other input."""
    plain_pattern = rf"\[(?:{_plain_record_pattern(fields)}(?:, {_plain_record_pattern(fields)})*+)?\]"
    records = f"regexp_extract_all({cell}, {quote(_RECORD)}, 0)"
    structs = f"transform({records}, item -> {_build_struct_sql('item', fields)})"
    convert = partial(_as_record_list, fields=fields)
    return _decode(
        cell,
        f"array<{_struct_type(fields)}>",
        plain_pattern,
        _RECORD_LIST,
        structs,
        convert,
    )


def to_json(cell: str) -> Column:
    """Convert any Python literal to a JSON string; null if malformed or not JSON-serializable."""
    is_simple = expr(f"{cell} RLIKE {_full_match_pattern(_JSON_CELL)}")
    token_pattern = quote(rf"""{_JSON_STRING}|[^'"]++""")
    json_sql = rf"""array_join(transform(regexp_extract_all(trim({cell}), {token_pattern}, 0), token ->
        if(left(token, 1) IN ('\'', '"'), '"' || {_TOKEN_BODY_SQL} || '"',
            lower(replace(token, 'None', 'null')))
    ), '')"""
    fallback_json = _parse_with_udf(when(~is_simple, expr(cell)), lambda value: value)
    return when(is_simple, expr(json_sql)).otherwise(fallback_json)


def _decode(
    cell: str,
    schema: str,
    plain_pattern: str,
    flat_pattern: str,
    flat_sql: str,
    convert: Callable,
) -> Column:
    patterns = (plain_pattern, flat_pattern, f"{_RECORD}|{_RECORD_LIST}|{_SCALAR}")
    is_plain, is_flat, is_any_flat = (
        expr(f"{cell} RLIKE {_full_match_pattern(pattern)}") for pattern in patterns
    )
    fallback_json = _parse_with_udf(
        when(~(is_plain | is_any_flat), expr(cell)), convert
    )
    return (
        when(is_plain, from_json(expr(cell), schema))
        .when(is_flat, expr(flat_sql))
        .otherwise(from_json(fallback_json, schema))
    )


def _as_record(value: object, fields: Mapping[str, str]) -> dict:
    def matches_type(item: object, data_type: str) -> bool:
        if data_type == "string":
            return type(item) is str
        return type(item) is int and -(2**63) <= item < 2**63

    if not isinstance(value, dict):
        raise TypeError("not a record")
    return {
        name: value[name]
        for name in fields
        if matches_type(value.get(name), fields[name])
    }


def _as_record_list(value: object, fields: Mapping[str, str]) -> list[dict]:
    if not isinstance(value, list):
        raise TypeError("not a list")
    return [_as_record(item, fields) for item in value]


def _json_text(literal: str, convert: Callable) -> str | None:
    try:
        text = json.dumps(
            convert(ast.literal_eval(literal)), allow_nan=False, ensure_ascii=False
        )
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None
    return text.encode(errors="backslashreplace").decode()


def _parse_with_udf(cells: Column, convert: Callable) -> Column:
    """Parse each literal in an Arrow UDF, apply ``convert`` and return the result as JSON.

    Spark evaluates the UDF on every row, so callers should null out cells that don't need it.
    """

    @arrow_udf("string")
    def evaluate_literals(literals: pa.Array) -> pa.Array:
        encoded = literals.dictionary_encode()
        with warnings.catch_warnings(action="ignore"):
            texts = [
                _json_text(literal, convert)
                for literal in encoded.dictionary.to_pylist()
            ]
        return pa.array(texts, pa.string()).take(encoded.indices)

    return evaluate_literals(cells)

"""Lenient parsers for string cells: invalid values become null, with ANSI mode on or off.

Spark's casts are both too permissive (``NaN``, ``1f``, tabs around a number, year 0) and too strict
(``57.0`` as an integer), so values are validated with a regex and the cast only converts them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cinelake.functions.sql import quote

# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = quote(
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_PLAIN_NUMBER_PATTERN = quote(r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z")
_INTEGER_PATTERN = quote(r"\A *[+-]?[0-9]+ *\z")
_DATE_PATTERN = quote(
    r"(?s)\A *(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)? *\z"
)


def _is_number(cell: str) -> str:
    return f"{cell} RLIKE {_NUMBER_PATTERN} AND abs(try_cast({cell} AS DOUBLE)) < double('inf')"


def number(cell: str) -> Column:
    """Parse a finite double such as ``6.4``, ``.5``, ``7.`` or ``1e2``, ignoring outer spaces."""
    return expr(f"CASE WHEN {_is_number(cell)} THEN try_cast({cell} AS DOUBLE) END")


def integer(cell: str) -> Column:
    """Parse a number and truncate it to a bigint, returning null on overflow.

    Truncation is done on the string, because casting through a double would alter IDs above 2**53.
    """
    sign, whole, fraction, exponent = (
        f"regexp_extract({cell}, {_NUMBER_PATTERN}, {group})" for group in (1, 2, 3, 4)
    )
    width = f"length({whole}) + coalesce(try_cast({exponent} AS INT), 0)"
    return expr(f"""CASE
            WHEN {cell} RLIKE {_PLAIN_NUMBER_PATTERN}
                THEN try_cast(substring_index({cell}, '.', 1) AS BIGINT)
            WHEN NOT {cell} RLIKE {_NUMBER_PATTERN} THEN NULL
            WHEN abs(try_cast({cell} AS DOUBLE)) < 1 THEN 0
            WHEN abs(try_cast({cell} AS DOUBLE)) < 1e19
                THEN try_cast({sign} || '0' || rpad({whole} || {fraction}, {width}, '0') AS BIGINT)
        END""")


def date(cell: str) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``, ignoring any time of day after a full date."""
    return expr(
        f"CASE WHEN {cell} RLIKE {_DATE_PATTERN} THEN try_cast({cell} AS DATE) END"
    )


def boolean(cell: str) -> Column:
    """Parse a boolean, accepting only the exact strings ``True`` and ``False``."""
    return expr(f"CASE {cell} WHEN 'True' THEN true WHEN 'False' THEN false END")


def kind(cell: str) -> Column:
    """Infer a cell's type: ``empty``, ``boolean``, ``integer``, ``decimal`` or ``text``."""
    return expr(f"""CASE
            WHEN {cell} IS NULL OR trim({cell}) = '' THEN 'empty'
            WHEN trim({cell}) IN ('True', 'False') THEN 'boolean'
            WHEN {cell} RLIKE {_INTEGER_PATTERN} AND try_cast({cell} AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN {_is_number(cell)} THEN 'decimal'
            ELSE 'text'
        END""")

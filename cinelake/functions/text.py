"""Tokenization and search term extraction for movie text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cinelake.functions.sql import quote

# Two or more Unicode letters, numbers or underscores. Java's \w would only match ASCII.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def words(text: str) -> Column:
    """Split text on single spaces, keeping empty tokens; null input returns null."""
    return expr(f"split({text}, ' ')")


def tagline_tokens(tagline: str) -> Column:
    """Split like :func:`words`, replacing ``'`` with ``_`` so that "don't" stays one term.

    Null input returns an empty array.
    """
    return expr(rf"coalesce(split(replace({tagline}, '\'', '_'), ' '), array())")


def feature_text(genres: str = "genres", tokens: str = "tagline_tokens") -> Column:
    """Concatenate genre names and tagline tokens into the text used for movie similarity."""
    return expr(f"array_join({genres}, ' ') || ' ' || array_join({tokens}, ' ')")


def terms(text: str) -> Column:
    """Extract lowercase terms from text, preserving order and duplicates."""
    return expr(f"regexp_extract_all(lower({text}), {quote(TERM_PATTERN)}, 0)")

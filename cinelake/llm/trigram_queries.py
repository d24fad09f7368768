"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A pattern is expanded into a bounded set of outlines that describe its possible matches. An outline
lists the characters allowed at each position, with ``None`` as a wildcard for an unknown substring.
Unsupported constructs and those with too many alternatives become wildcards, so a query may return
false positives but never false negatives.
"""

import re
import string
from itertools import product
from re import _parser as regex_syntax

# A clause is an OR of trigrams, a term is an AND of clauses, and a query is an OR of terms.
Clause = frozenset[str]
Term = frozenset[Clause]
Outline = tuple[frozenset[str] | None, ...]

_UNKNOWN_OUTLINES: frozenset[Outline] = frozenset({(None,)})
_EMPTY_OUTLINES: frozenset[Outline] = frozenset({()})
_MAX_OUTLINES = 64
_MAX_CLAUSE_SIZE = 64
# Syntax that Java parses differently from Python: \v, and nested or intersected character classes.
_JAVA_ONLY_SYNTAX = re.compile(r"\\v|(?<!\\)\[(?:\\.|[^\]\\])*?(?:\[|&&)")


def build_trigram_query(pattern: str) -> frozenset[Term] | None:
    """Return a query that every matching text satisfies, or None if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        parsed = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return None
    terms = {
        _outline_to_term(outline)
        for outline in _sequence_outlines(parsed, parsed.state.flags)
    }
    minimal_terms = frozenset(
        term for term in terms if not any(other < term for other in terms)
    )
    return minimal_terms if all(minimal_terms) else None


def _outline_to_term(outline: Outline) -> Term:
    return frozenset(
        frozenset(map("".join, product(first, second, third)))
        for first, second, third in zip(outline, outline[1:], outline[2:])
        if first
        and second
        and third
        and len(first) * len(second) * len(third) <= _MAX_CLAUSE_SIZE
    )


def _sequence_outlines(sequence, flags: int) -> frozenset[Outline]:
    return _concat_outlines(
        [_item_outlines(str(opcode), operand, flags) for opcode, operand in sequence]
    )


def _concat_outlines(items: list[frozenset[Outline]]) -> frozenset[Outline]:
    outlines = _EMPTY_OUTLINES
    for item in items:
        suffixes = (
            item if len(outlines) * len(item) <= _MAX_OUTLINES else _UNKNOWN_OUTLINES
        )
        outlines = frozenset(
            prefix + suffix for prefix in outlines for suffix in suffixes
        )
    return outlines


def _item_outlines(opcode: str, operand, flags: int) -> frozenset[Outline]:
    match opcode:
        case "LITERAL":
            return frozenset({(_expand_character_class([(opcode, operand)], flags),)})
        case "IN":
            return frozenset({(_expand_character_class(operand, flags),)})
        case "BRANCH":
            return frozenset().union(
                *(_sequence_outlines(branch, flags) for branch in operand[1])
            )
        case "SUBPATTERN":
            _, added_flags, removed_flags, body = operand
            return _sequence_outlines(body, (flags | added_flags) & ~removed_flags)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = operand
            body_outlines = _sequence_outlines(body, flags)
            if max_count <= 3:
                return frozenset().union(
                    *(
                        _concat_outlines([body_outlines] * n)
                        for n in range(min_count, max_count + 1)
                    )
                )
            # A long repeat has a known prefix and suffix, and three repetitions cover any trigram.
            repetitions = [body_outlines] * min(min_count, 3)
            return _concat_outlines([*repetitions, _UNKNOWN_OUTLINES, *repetitions])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY_OUTLINES
    return _UNKNOWN_OUTLINES


def _expand_character_class(members, flags: int) -> frozenset[str] | None:
    """Return the characters in a class, or None unless they are all known and ASCII."""
    characters = ""
    for opcode, operand in members:
        if str(opcode) == "LITERAL":
            characters += chr(operand)
        elif str(opcode) == "RANGE" and operand[1] < 128:
            characters += "".join(map(chr, range(operand[0], operand[1] + 1)))
        elif str(operand) == "CATEGORY_DIGIT":
            characters += string.digits
        else:
            return None
    if flags & (re.UNICODE | re.VERBOSE) or not characters.isascii():
        return None
    return frozenset(
        characters + characters.swapcase() if flags & re.IGNORECASE else characters
    )

"""Extract the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII, so one index supports both case-sensitive and case-insensitive patterns. Extraction is
conservative: unsupported constructs add no constraints, so there are no false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from re import _constants as opcodes
from re import _parser

# A text satisfies a clause if it contains every trigram in at least one of the clause's sets.
TrigramClause = frozenset[frozenset[str]]

_MAX_CLASS_CHARACTERS = 8
_MAX_STRINGS = 64
_MAX_UNROLLED = 3
# Syntax that differs between Java, which runs the pattern, and Python, which parses it here: nested
# and intersected classes, vertical whitespace, octal escapes and the comments (verbose) flag.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\(?:[v0]|\d{3})|\(\?[a-zA-Z-]*x"
)


def extract_required_trigrams(pattern: str) -> list[TrigramClause]:
    """Return clauses that every matching text satisfies. An empty list requires a full scan."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return []
    try:
        parsed = _parser.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return []
    return list(dict.fromkeys(filter(None, _extract_clauses(parsed))))


def _extract_clauses(sequence: Iterable) -> Iterator[TrigramClause | None]:
    """Split a sequence into segments that match only a few strings and yield a clause for each."""
    expansions = {""}
    for item in _flatten_sequence(sequence):
        strings = _expand_item(item)
        if strings and len(expansions) * len(strings) <= _MAX_STRINGS:
            expansions = _cross_concat(expansions, strings)
            continue
        yield _build_clause(expansions)
        expansions = strings or {""}
        if not strings and item[0] is opcodes.BRANCH:
            yield _build_alternation_clause(item[1][1])
    yield _build_clause(expansions)


def _flatten_sequence(sequence: Iterable) -> Iterator[tuple]:
    """Flatten groups and unroll required repetitions."""
    for opcode, argument in sequence:
        if opcode is opcodes.SUBPATTERN:
            yield from _flatten_sequence(argument[-1])
        elif opcode in (
            opcodes.MAX_REPEAT,
            opcodes.MIN_REPEAT,
            opcodes.POSSESSIVE_REPEAT,
        ):
            min_repeats, max_repeats, body = argument
            for _ in range(min(min_repeats, _MAX_UNROLLED)):
                yield from _flatten_sequence(body)
            if (min_repeats, max_repeats) == (0, 1):
                yield opcodes.BRANCH, (None, [body, []])
            elif max_repeats > min(min_repeats, _MAX_UNROLLED):
                yield opcodes.ANY, None
        else:
            yield opcode, argument


def _expand_item(item: tuple) -> set[str] | None:
    """Return all strings ``item`` can match, lowercased, or None if they cannot be enumerated."""
    opcode, argument = item
    if opcode in (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT):
        return {""}
    if opcode is opcodes.LITERAL:
        return {chr(argument).lower()} if argument < 0x80 else None
    if opcode is opcodes.RANGE and argument[1] < 0x80:
        return {
            chr(code_point).lower()
            for code_point in range(argument[0], argument[1] + 1)
        }
    if opcode is opcodes.IN:
        return _bounded_union(map(_expand_item, argument), _MAX_CLASS_CHARACTERS)
    if opcode is opcodes.BRANCH:
        return _bounded_union(map(_expand_sequence, argument[1]), _MAX_STRINGS)
    return None


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    expansions = {""}
    for strings in map(_expand_item, _flatten_sequence(sequence)):
        if not strings or len(expansions) * len(strings) > _MAX_STRINGS:
            return None
        expansions = _cross_concat(expansions, strings)
    return expansions


def _cross_concat(prefixes: set[str], suffixes: set[str]) -> set[str]:
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _bounded_union(
    string_sets: Iterable[set[str] | None], max_size: int
) -> set[str] | None:
    string_sets = list(string_sets)
    merged = set().union(*string_sets) if all(string_sets) else None
    return merged if merged and len(merged) <= max_size else None


def _build_alternation_clause(branches: Iterable) -> TrigramClause | None:
    """Combine the most selective clause from each branch of an alternation with OR."""
    alternatives: set[frozenset[str]] = set()
    for branch in branches:
        clauses = list(filter(None, _extract_clauses(branch)))
        if not clauses:
            return None
        alternatives |= max(clauses, key=lambda clause: min(map(len, clause)))
    return frozenset(alternatives)


def _build_clause(strings: set[str]) -> TrigramClause | None:
    alternatives = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    if not all(alternatives):
        return None
    return frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )

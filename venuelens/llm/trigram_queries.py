"""Derive the trigrams that every match of a regular expression must contain (after Cox, 2012).

A query is a Boolean formula over lower-case ASCII trigrams. It may produce false positives, but
never false negatives. Unsupported regex constructs add no constraints.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXACT_STRINGS = 16
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Spark and Python interpret nested character classes and these escapes differently.
UNSUPPORTED_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*\[|\\[v0]")


@dataclass(frozen=True)
class AllOf:
    """Logical AND of terms, true when empty. A term is a trigram or a nested query."""

    terms: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of terms."""

    terms: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the query lower-cased text must satisfy, or `MATCH_ALL` if no trigram is required."""
    if UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_of, query.terms))


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings a sequence can match, or its implied query if there are too many."""
    exact_strings, required = {""}, []
    for item in items:
        part = _analyse_item(*item)
        if (
            isinstance(part, set)
            and len(exact_strings) * len(part) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
        elif isinstance(part, set):
            required.append(exact_strings)
            exact_strings = part
        else:
            required += [exact_strings, part]
            exact_strings = {""}
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_item(opcode, operand) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else MATCH_ALL
    if opcode is syntax.IN:
        return _merge_alternatives([_analyse_item(*member) for member in operand])
    if opcode is syntax.BRANCH:
        return _merge_alternatives([_analyse_sequence(branch) for branch in operand[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(operand[-1])
    if opcode in REPEAT_OPCODES:
        min_repeats, max_repeats, body = operand
        if max_repeats == 1:
            return _merge_alternatives(
                [_analyse_sequence(body), *([] if min_repeats else [{""}])]
            )
        return _as_query(_analyse_sequence([*body] * min(min_repeats, 3)))
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return MATCH_ALL


def _merge_alternatives(parts: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in parts):
        return set().union(*parts)
    return _any_of(map(_as_query, parts))


def _as_query(part: set[str] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping any whose terms are a strict superset of another's."""
    clauses = {q.terms if isinstance(q, AllOf) else frozenset({q}) for q in queries}
    minimal = [
        _all_of(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    ]
    return minimal[0] if len(minimal) == 1 else AnyOf(frozenset(minimal))

"""Convert a regular expression to a Boolean query over the trigrams that any matching text must contain.

A trigram is three consecutive UTF-8 bytes, with A-Z lowercased, packed into one integer. The analysis follows
R. Cox, "Regular Expression Matching with a Trigram Index": it tracks the exact set of strings that a subpattern can
match while that set is small. When the set grows too large, its trigrams are added to the query and the set is reset.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_EMPTY_STRING_SET = frozenset([b""])


@dataclass(frozen=True)
class Query:
    """An AND of the terms if ``needs_all`` is true, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[Query | int]

    def trigrams(self) -> set[int]:
        """Return every trigram referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, int) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, get_postings: Callable[[int], np.ndarray]) -> np.ndarray:
        """Evaluate the query by combining postings, which are Boolean masks over the same documents."""
        masks = [
            get_postings(term) if isinstance(term, int) else term.evaluate(get_postings)
            for term in self.terms
        ]
        return (np.logical_and if self.needs_all else np.logical_or).reduce(masks)


MATCH_ALL = Query(True, frozenset())

# The result of analysing a subpattern: either the exact set of strings it can match, or a trigram query.
_MatchInfo = frozenset[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text in which the pattern, compiled with ``re.ASCII``, finds a match."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms -= {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Query(needs_all, terms)


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in known
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concatenate(part for node in nodes for part in _analyze_node(*node))


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    strings, required = _EMPTY_STRING_SET, []
    for part in parts:
        if isinstance(part, Query):
            required += [_to_query(strings), part]
            strings = _EMPTY_STRING_SET
            continue
        if len(strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_to_query(strings))
            suffixes = frozenset(text[-2:] for text in strings)
            strings = (
                suffixes
                if len(suffixes) * len(part) <= _MAX_EXACT_STRINGS
                else _EMPTY_STRING_SET
            )
        strings = frozenset(left + right for left in strings for right in part)
    return (
        _combine_queries(True, [*required, _to_query(strings)]) if required else strings
    )


def _analyze_node(opcode, value) -> list[_MatchInfo]:
    """Convert one node of a parsed pattern into a sequence of parts to concatenate."""
    match opcode:
        case syntax.LITERAL:
            return [_analyze_char_class([(opcode, value)])]
        case syntax.IN:
            return [_analyze_char_class(value)]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return [part for node in value[3] for part in _analyze_node(*node)]
        case syntax.BRANCH:
            return [
                _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyze_sequence(value[2])
            if (min_repeats, max_repeats) == (0, 1):
                return [_merge_alternatives([body, _EMPTY_STRING_SET])]
            required = [body] * min(min_repeats, 3)
            return (
                required
                if len(required) == max_repeats
                else [*required, MATCH_ALL, *required]
            )
    return [MATCH_ALL]


def _merge_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        not any(isinstance(branch, Query) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return frozenset().union(*branches)
    return _combine_queries(False, map(_to_query, branches))


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    code_points = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
            code_points += range(value[0], value[1] + 1)
        else:
            return MATCH_ALL
    strings = frozenset(
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    )
    return strings if len(strings) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL

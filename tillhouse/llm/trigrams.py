"""An inverted index of byte trigrams, and conversion of regexes to Boolean trigram queries.

See Cox, "Regular expression matching with a trigram index", 2012. A query may return false
positives but has no false negatives. A-Z is lowercased in both the index and the query, so one
index supports case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import pack_arrays, find_runs, unpack_arrays
from tillhouse.llm.words import build_translation_table, grams, encode_texts

# Each 32-bit entry packs a 3-byte trigram and a 1-byte text id local to the segment.
SEGMENT_TEXTS = 256
_LOWERCASE_TABLE = build_translation_table(lambda character: False)
# Larger sets of alternatives have such low selectivity that they are treated as wildcards.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64


class TrigramQuery(NamedTuple):
    """An AND (if `needs_all`) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(regex: re.Pattern[str]) -> TrigramQuery:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    if not regex.flags & re.ASCII:
        raise ValueError(
            "Compile with re.ASCII: the index knows the cases of A-Z only."
        )
    return _to_trigram_query(
        _analyse_sequence(syntax.parse(regex.pattern, regex.flags))
    )


class Segment(NamedTuple):
    """An index over a small batch of texts: sorted trigrams and their posting lists."""

    size: int
    trigrams: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the ids of the texts that satisfy a query or contain a trigram."""
        if isinstance(query, bytes):
            code = int.from_bytes(query, "little")
            start, end = self.bounds[self.trigrams.searchsorted([code, code + 1])]
            return self.postings[start:end]
        if not query.needs_all:
            return reduce(np.union1d, map(self.candidates, query.terms))
        text_ids = np.arange(self.size)
        for term in query.terms:
            if not len(
                text_ids := np.intersect1d(
                    text_ids, self.candidates(term), assume_unique=True
                )
            ):
                break
        return text_ids

    def to_bytes(self) -> bytes:
        deltas = np.diff(self.trigrams, prepend=0), np.diff(self.bounds, prepend=0)
        return pack_arrays(np.array([self.size]), *deltas, self.postings)


def load_segment(serialized: bytes) -> Segment:
    (size,), trigram_deltas, lengths, postings = unpack_arrays(serialized)
    return Segment(size, np.cumsum(trigram_deltas), np.cumsum(lengths), postings)


def build_segment(texts: pa.Array) -> Segment:
    """Index up to `SEGMENT_TEXTS` whole texts."""
    data, offsets = encode_texts(texts, _LOWERCASE_TABLE)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
    entries = grams(data, 4) << 8 | text_ids
    entries.sort()
    entries = entries[find_runs(entries)[0]].astype(np.int64)
    starts, _ = find_runs(entries >> 8)
    return Segment(
        len(texts), entries[starts] >> 8, np.append(starts, len(entries)), entries & 255
    )


# Analysis result for a subexpression: the exact set of strings it can match, or else a query.
_MatchInfo = set[bytes] | TrigramQuery


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    term_groups = (query.terms if query.needs_all else [query] for query in queries)
    return TrigramQuery(True, frozenset().union(*term_groups))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _to_trigram_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True, frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        )
        for literal in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand consecutive nodes into exact strings, falling back to an AND of partial queries."""
    required, literals = [], {b""}
    for operator, argument in nodes:
        info = _analyse_node(operator, argument)
        if isinstance(info, TrigramQuery):
            required += [_to_trigram_query(literals), info]
            literals = {b""}
            continue
        if len(literals) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_to_trigram_query(literals))
            suffixes = {literal[-2:] for literal in literals}
            literals = (
                suffixes if len(suffixes) * len(info) <= _MAX_EXACT_STRINGS else {b""}
            )
        literals = {prefix + suffix for prefix in literals for suffix in info}
    return _all_of([*required, _to_trigram_query(literals)]) if required else literals


def _analyse_node(operator, argument) -> _MatchInfo:
    match str(operator), argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
            return _merge_alternatives(
                [_analyse_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members if len(members) <= _MAX_CHAR_CLASS_SIZE:
            return _merge_alternatives([_analyse_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([{b""}, _analyse_sequence(body)])
            unrolled = _analyse_sequence(list(body) * min(min_count, 3))
            return (
                unrolled if min_count == max_count <= 3 else _to_trigram_query(unrolled)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(alternative, TrigramQuery) for alternative in alternatives):
        return _any_of(map(_to_trigram_query, alternatives))
    return set().union(*alternatives)

"""Boolean trigram queries that every match of a regular expression satisfies.

A query is a list of clauses that must all hold. A clause is a list of trigram sets, one
of which must occur whole in the text. A regex without mandatory trigrams has an empty
query, which holds for every text. Trigrams are lower-case, for texts in lower case.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser

#: Alternatives followed at once; beyond it a literal run is cut, which only weakens the query.
MOST_STRINGS = 64

Clause = list[frozenset[str]]


def _strings(op, value) -> list[str] | None:
    """All strings that a part of the regex matches, or None if they are too many."""
    if op is ops.LITERAL:
        return [chr(value)]
    if op is ops.IN:
        if any(o is not ops.LITERAL for o, _ in value) or len(value) > 4:
            return None
        return [chr(v) for _, v in value]
    if op is ops.SUBPATTERN:
        return _sequence_strings(value[-1])
    if op is ops.BRANCH:
        parts = [_sequence_strings(branch) for branch in value[1]]
        return None if None in parts else [s for part in parts for s in part]
    if op is ops.MAX_REPEAT and value[1] == 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner + [""] * (value[0] == 0)
    return None


def _sequence_strings(parts) -> list[str] | None:
    out = [""]
    for op, value in parts:
        more = _strings(op, value)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = [a + b for a in out for b in more]
    return out


def _clause(strings: list[str]) -> Clause | None:
    """One of the strings' trigram sets must occur; None if a string is too short to say."""
    if min(map(len, strings)) < 3:
        return None
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in (s.lower() for s in strings)}
    return [s for s in sets if not any(other < s for other in sets)]


def trigram_query(regex: str) -> list[Clause]:
    """The query for ``regex``."""
    clauses, run = [], [""]
    for op, value in _parser.parse(regex):
        more = _strings(op, value)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            clauses.append(_clause(run))
            run = [""]
        else:
            run = [a + b for a in run for b in more]
    clauses.append(_clause(run))
    return [c for c in clauses if c is not None]


def trigrams_of(queries: list[list[Clause]]) -> list[str]:
    """All trigrams that the queries ask for, sorted."""
    return sorted({t for query in queries for clause in query for s in clause for t in s})

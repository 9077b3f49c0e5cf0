"""Boolean trigram queries derived from regular expressions, and posting lists to answer them.

A text can only match a pattern if it holds the pattern's mandatory trigrams. The query of a pattern
is a nested tuple: ``("all", ...)``, ``("any", ...)`` or a trigram; ``("all",)`` holds for every text.
Trigrams are lower-case ASCII bytes, so one index serves patterns in either case.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np

ALWAYS = ("all",)
#: Alternatives followed side by side before they are settled as one condition.
MOST_STRINGS = 64


def _strings(node) -> set[str] | None:
    """All strings that one parsed element matches, if they are few."""
    kind, arg = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(arg).lower()} if arg < 128 else None
    if kind == "IN" and len(arg) <= 8 and all(str(k) == "LITERAL" and c < 128 for k, c in arg):
        return {chr(c).lower() for _, c in arg}
    if kind == "SUBPATTERN":
        return _sequence_strings(arg[3])
    if kind == "BRANCH":
        parts = [_sequence_strings(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and arg[1] <= 4:
        one = _sequence_strings(arg[2])
        if one is not None and len(one) ** arg[1] <= MOST_STRINGS:
            return {"".join(x) for n in range(arg[0], arg[1] + 1) for x in product(one, repeat=n)}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _any_of(strings: set[str]) -> tuple:
    if min(map(len, strings)) < 3:
        return ALWAYS
    return ("any", *[("all", *[s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _query(nodes) -> tuple:
    out, open_strings = [], {""}
    for node in nodes:
        more = _strings(node)
        if more is not None and len(open_strings) * len(more) <= MOST_STRINGS:
            open_strings = {a + b for a in open_strings for b in more}
            continue
        out.append(_any_of(open_strings))
        open_strings = {""}
        kind, arg = str(node[0]), node[1]
        if kind == "SUBPATTERN":
            out.append(_query(arg[3]))
        elif kind == "BRANCH":
            parts = [_query(x) for x in arg[1]]
            out.append(ALWAYS if ALWAYS in parts else ("any", *parts))
        elif kind.endswith("REPEAT") and arg[0] > 0:
            out.append(_query(arg[2]))
    out = [x for x in [*out, _any_of(open_strings)] if x != ALWAYS]
    return out[0] if len(out) == 1 else ("all", *out)


def trigram_query(pattern: str) -> tuple:
    """What a text must hold to match ``pattern``; ``ALWAYS`` if the pattern has no mandatory trigram."""
    return _query(re._parser.parse(pattern))


def trigrams_of(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(trigrams_of, query[1:]))


class TrigramIndex:
    """Posting lists of chosen trigrams over a block of texts: per trigram, which rows hold it."""

    def __init__(self, trigrams: set[str]):
        self.numbers = {t: i + 1 for i, t in enumerate(sorted(trigrams))}
        self.table = np.zeros(1 << 24, np.uint16)
        for t, i in self.numbers.items():
            options = [{ord(c), ord(c.upper())} for c in t]
            for a, b, c in product(*options):
                self.table[a << 16 | b << 8 | c] = i

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of booleans over the texts for each trigram; row 0 is unused."""
        held = np.zeros((len(self.numbers) + 1, len(offsets) - 1), bool)
        if len(data) > 2:
            wide = data.astype(np.uint32)
            found = self.table[wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]]
            at = np.flatnonzero(found)
            row = np.searchsorted(offsets, at, "right") - 1
            whole = at + 3 <= offsets[row + 1]
            held[found[at[whole]], row[whole]] = True
        return held

    def matching(self, query, held: np.ndarray) -> np.ndarray:
        """Intersect and unite posting lists as ``query`` says."""
        if isinstance(query, str):
            return held[self.numbers[query]]
        parts = [self.matching(x, held) for x in query[1:]]
        if query[0] == "any":
            return np.logical_or.reduce(parts)
        return np.logical_and.reduce(parts) if parts else np.ones(held.shape[1], bool)

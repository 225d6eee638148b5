"""Terms that occur in texts as substrings, from a handful to a watch list of many thousands."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to so many terms, looking for one after the other is the fastest.
FEW = 24


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """True if ``text`` contains at least one term; null for a null text, unless there are no terms."""
    if not terms:
        return F.lit(False)
    if len(terms) > FEW:
        return F.size(_all_at_once(text, terms)) > 0
    return F.exists(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(text, t))


def matching_terms(text: Column, terms: Sequence[str]) -> Column:
    """Array of the terms (in the given order) that occur in ``text``."""
    if not terms:
        return F.array().cast("array<string>")
    if len(terms) > FEW:
        return F.coalesce(_all_at_once(text, terms), F.array().cast("array<string>"))
    return F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(text, t))


def _all_at_once(text: Column, terms: Sequence[str]) -> Column:
    """The terms in ``text``, found in one pass over it however many there are; null for a null text."""
    chosen = tuple(terms)

    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        places = _automaton(chosen)
        # An empty term is in every text.
        always = [i for i, term in enumerate(chosen) if not term]
        found = []
        for t in texts:
            if t is None:
                found.append(None)
                continue
            hits = {i for _, same in places.iter(t) for i in same} if len(places) else set()
            found.append([chosen[i] for i in sorted(hits.union(always))])
        return pd.Series(found, dtype=object)

    return find(text)


@lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton that gives the places of each term in ``terms``; a worker builds it once."""
    places: dict[str, list[int]] = {}
    for i, term in enumerate(terms):
        places.setdefault(term, []).append(i)
    automaton = ahocorasick.Automaton()
    for term, same in places.items():
        if term:
            automaton.add_word(term, same)
    automaton.make_automaton()
    return automaton

"""Tracked-keyword configuration.

The configuration table is small by nature (one row per tracked keyword); it is
read onto the driver once and then used as literals in
column expressions so that no job needs a join against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge import config


@dataclass(frozen=True)
class TrackedTerms:
    """Active keywords in report order with their titles, feed terms and language."""

    keywords: tuple[str, ...]
    positions: dict[str, int]
    titles: dict[str, str]
    track_terms: tuple[str, ...]
    languages: tuple[str, ...]

    def position_of(self, keyword: Column) -> Column:
        """Report position of a keyword column (null for other keywords)."""
        return _lookup(self.positions, keyword, "int")

    def title_of(self, keyword: Column) -> Column:
        """Chart title of a keyword column (null for other keywords)."""
        return _lookup(self.titles, keyword, "string")


def _lookup(mapping: dict, key: Column, kind: str) -> Column:
    """Value of ``key`` in a literal map (null when absent)."""
    if not mapping:
        return F.lit(None).cast(kind)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(kind)]
    return F.try_element_at(F.create_map(*pairs), key)


def load_tracked_terms(tracked_terms: DataFrame) -> TrackedTerms:
    """Collect the active rows of the keyword configuration table."""
    rows = (
        tracked_terms.where(F.col("active"))
        .select("keyword", "position", "title", "track_term", "lang")
        .collect()
    )
    rows.sort(key=lambda r: (r.position is None, r.position if r.position is not None else 0, r.keyword))
    keywords: list[str] = []
    for r in rows:
        if r.keyword is not None and r.keyword not in keywords:
            keywords.append(r.keyword)
    terms: list[str] = []
    for r in rows:
        if r.track_term is not None and r.track_term not in terms:
            terms.append(r.track_term)
    langs: list[str] = []
    for r in rows:
        if r.lang is not None and r.lang not in langs:
            langs.append(r.lang)
    return TrackedTerms(
        keywords=tuple(keywords),
        positions={r.keyword: r.position for r in rows if r.keyword is not None},
        titles={r.keyword: r.title for r in rows if r.keyword is not None},
        track_terms=tuple(terms),
        languages=tuple(langs),
    )


def default_terms() -> TrackedTerms:
    """The six standard keywords with their titles and the English feed filter."""
    kws = config.KEYWORDS
    return TrackedTerms(
        keywords=kws,
        positions={k: i + 1 for i, k in enumerate(kws)},
        titles={k: k.capitalize() for k in kws},
        track_terms=tuple(k.upper() for k in kws),
        languages=(config.LANGUAGE,),
    )

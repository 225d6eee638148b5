"""Keyword tagging on cleaned text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.once import with_columns_once
from moodgauge.functions.terms import contains_any, matching_terms
from moodgauge.functions.text import clean_text


def with_clean_text(df: DataFrame, text_col: str = "text", out_col: str = "text") -> DataFrame:
    """Replace (or add) ``out_col`` with the cleaned form of ``text_col``."""
    return with_columns_once(df, {out_col: clean_text(F.col(text_col))})


def with_keywords(df: DataFrame, keywords: Sequence[str], text_col: str = "text", out_col: str = "keywords") -> DataFrame:
    """Add the array of keywords found as substrings of ``text_col`` (null text: none)."""
    found = F.coalesce(matching_terms(F.col(text_col), keywords), F.array().cast("array<string>"))
    return with_columns_once(df, {out_col: found})


def tag_mentions(df: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per input row and keyword found in ``text_col``.

    A keyword repeated in one text gives one row; rows without a match vanish.
    The explode keeps every row in its task, so tagging never shuffles.
    """
    return df.withColumn("keyword", F.explode(matching_terms(F.col(text_col), keywords)))


def filter_keyword(df: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    """Rows whose ``text_col`` contains ``keyword`` as a substring."""
    return df.where(F.col(text_col).contains(keyword))


def mentions_any(df: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """Rows whose ``text_col`` contains at least one keyword."""
    return df.where(contains_any(F.col(text_col), keywords))


def union_mentions(df: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """One filtered branch per keyword, concatenated with duplicates kept.

    Equal to :func:`tag_mentions` as a multiset; ``tag_mentions`` does it in
    one pass over the input, which is what the jobs use.
    """
    branches = [filter_keyword(df, k, text_col).withColumn("keyword", F.lit(k)) for k in keywords]
    if not branches:
        return df.withColumn("keyword", F.lit(None).cast("string")).where(F.lit(False))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out

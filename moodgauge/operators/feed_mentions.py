"""Keyword mentions and frozen-model scores of feed posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.text import clean_text
from moodgauge.operators.frozen_model import Classifier
from moodgauge.operators.keywords import with_keywords
from moodgauge.operators.mentions import score_texts


def with_post_keywords(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add ``clean`` (cleaned text) and ``keywords`` found in it; null text mentions none."""
    return with_keywords(posts.withColumn("clean", clean_text(F.col("text"))), keywords, text_col="clean")


def mentioning_posts(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Posts whose cleaned text mentions at least one keyword, with ``clean`` and ``keywords``."""
    return with_post_keywords(posts, keywords).where(F.size("keywords") > 0)


def score_posts(
    posts: DataFrame,
    word_vectors: DataFrame,
    classifier: Classifier,
    key_col: str = "post_id",
    carry_cols: Sequence[str] = (),
) -> DataFrame:
    """Frozen-model score of each post's cleaned text (null text scores as empty).

    ``posts`` must have ``clean``; ``key_col`` must identify rows.
    """
    return score_texts(posts, [key_col], word_vectors, classifier, "clean", carry_cols=carry_cols)

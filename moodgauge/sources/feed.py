"""Raw feed handling: latest version per post, landing by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.time import utc_day
from moodgauge.sources.tables import FEED_COLUMNS


def latest_post_versions(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``post_id``: every column (or ``columns``) from the copy fetched last.

    ``max_by`` is a mergeable aggregate, so re-deliveries collapse map-side
    before the shuffle on ``post_id``.  Copies with equal ``post_id`` and
    ``fetched_at`` are identical, so ties cannot change the result.  Naming
    ``columns`` keeps the scan to the columns a job reads.
    """
    wanted = FEED_COLUMNS if columns is None else columns
    others = [c for c in wanted if c != "post_id"]
    return (
        feed.groupBy("post_id")
        .agg(F.max_by(F.struct(*others), F.col("fetched_at")).alias("_latest"))
        .select("post_id", *[F.col("_latest." + c).alias(c) for c in others])
    )


def with_day(feed: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``created_at``."""
    return feed.withColumn("day", utc_day(F.col("created_at")))


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with a usable text (not null), with ``day`` added."""
    return with_day(feed).where(F.col("text").isNotNull())


def quarantined_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows without a usable text, with ``day`` and a reason."""
    return with_day(feed).where(F.col("text").isNull()).withColumn("reason", F.lit("null_text"))

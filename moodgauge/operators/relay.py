"""Relay side: term and language filters, per-cycle cap and message encoding.

The relay keeps raw feed posts that contain a tracked term and are in the
tracked languages, at most 4,000 of them per 120 s ingest cycle, and encodes
them as JSON topic messages; every step is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.functions.terms import contains_any, matching_terms
from moodgauge.functions.text import unicode_lower
from moodgauge.functions.time import epoch_floor, iso_utc_millis
from moodgauge.operators.topk import top_k_per_group
from moodgauge.session import stored

CYCLE_ORDER = ("created_at", "post_id", "fetched_at")


def term_filter(feed: DataFrame, terms: Sequence[str], text_col: str = "text") -> DataFrame:
    """Rows whose lower-cased text contains some lower-cased term (null or empty text fails)."""
    lowered = [t.lower() for t in terms if t]
    text = F.col(text_col)
    return feed.where(text.isNotNull() & contains_any(F.lower(text), lowered))


# Terms of a watch list that are looked for in one pass over the posts.
TERMS_PER_PASS = 100_000


def preview_terms(posts: DataFrame, terms: DataFrame, tracked: Sequence[str], per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """How many ``posts`` each ``term`` of a watch list is in, and how many of these no tracked term is in.

    Returns ``term``, ``posts`` and ``new_posts`` for every distinct term, also
    without any post.  ``posts`` has one row per post.  Texts are lower-cased,
    the terms taken as they are.  All terms of a pass are found at once, so a
    post is read once per ``per_pass`` terms.
    """
    terms = stored(
        terms.select("term").where("term is not null").distinct().repartitionByRange("term").sortWithinPartitions("term")
        .withColumn("number", F.monotonically_increasing_id()),
        "watch-list",
    )
    lowered = posts.select(unicode_lower("text").alias("text")).where("text is not null")
    lowered = stored(lowered.withColumn("missed", ~contains_any(F.col("text"), [t.lower() for t in tracked if t])), "lowered-posts")
    found, after = [], -1
    while block := terms.where(F.col("number") > after).orderBy("number").limit(per_pass).collect():
        hits = lowered.select("missed", F.explode(matching_terms(F.col("text"), [r.term for r in block])).alias("term"))
        found.append(hits.groupBy("term").agg(F.count(F.lit(1)).alias("posts"), F.count_if("missed").alias("new_posts")))
        after = block[-1].number
    if not found:
        return terms.select("term", F.lit(0).cast("bigint").alias("posts"), F.lit(0).cast("bigint").alias("new_posts"))
    none = F.lit(0).cast("bigint")
    return terms.join(reduce(DataFrame.unionAll, found), "term", "left").select(
        "term", F.coalesce("posts", none).alias("posts"), F.coalesce("new_posts", none).alias("new_posts")
    )


def language_filter(feed: DataFrame, languages: Sequence[str], lang_col: str = "lang") -> DataFrame:
    """Rows whose language code equals one of ``languages`` exactly (case-sensitive)."""
    return feed.where(F.col(lang_col).isin(list(languages)))


def with_cycle(df: DataFrame, seconds: int = config.INGEST_INTERVAL_SECONDS, ts_col: str = "created_at") -> DataFrame:
    """Add ``cycle_start``: the epoch-aligned ingest cycle holding ``ts_col``."""
    return df.withColumn("cycle_start", epoch_floor(F.col(ts_col), seconds))


def cap_per_cycle(df: DataFrame, cap: int = config.INGEST_CAP) -> DataFrame:
    """Keep the first ``cap`` rows of every cycle by (created_at, post_id, fetched_at).

    Adds ``rank`` (1-based); exact repeats take consecutive ranks.  Identical
    rows are first collapsed into one row with a multiplicity (a partial
    aggregate, so a post copied a million times is one row before any
    shuffle).  Distinct rows are ranked with the two-pass top-k, their rank
    ranges come from a running sum of multiplicities, and each kept row is
    expanded back into its copies, up to the cap.
    """
    columns = df.columns
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    order = [F.col(c).asc() for c in CYCLE_ORDER]
    candidates = top_k_per_group(distinct, ["cycle_start"], order, cap, spread_col="post_id", rank_col="_pos")
    running = Window.partitionBy("cycle_start").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = F.coalesce(F.sum("_copies").over(running), F.lit(0)) + F.lit(1)
    ranged = candidates.withColumn("_first", first_rank).where(F.col("_first") <= cap)
    last_rank = F.least(F.col("_first") + F.col("_copies") - F.lit(1), F.lit(cap).cast("bigint"))
    return ranged.select(
        *columns, F.explode(F.sequence(F.col("_first").cast("int"), last_rank.cast("int"))).alias("rank")
    )


def cycle_counts(df: DataFrame, cap: int = config.INGEST_CAP) -> DataFrame:
    """Per cycle: passing rows, rows the cap keeps and rows it drops."""
    return (
        df.groupBy("cycle_start")
        .agg(F.count(F.lit(1)).alias("passing"))
        .withColumn("kept", F.least(F.col("passing"), F.lit(cap).cast("bigint")))
        .withColumn("dropped", F.col("passing") - F.col("kept"))
    )


def encode_value(df: DataFrame) -> DataFrame:
    """Add ``value``: the post as UTF-8 JSON bytes.

    Fields: post_id, ts (created_at as ISO-8601 UTC with milliseconds), lang,
    user {id, handle}, text and hashtags; nulls are written as JSON null.
    """
    payload = F.struct(
        F.col("post_id").alias("post_id"),
        iso_utc_millis(F.col("created_at")).alias("ts"),
        F.col("lang").alias("lang"),
        F.struct(F.col("user_id").alias("id"), F.col("user_handle").alias("handle")).alias("user"),
        F.col("text").alias("text"),
        F.col("hashtags").alias("hashtags"),
    )
    return df.withColumn("value", F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary"))


def relay_messages(
    feed: DataFrame,
    terms: Sequence[str],
    languages: Sequence[str],
    cap: int = config.INGEST_CAP,
    interval_seconds: int = config.INGEST_INTERVAL_SECONDS,
) -> DataFrame:
    """Filtered, capped and encoded feed rows: ``cycle_start, post_id, created_at, value``."""
    passing = language_filter(term_filter(feed, terms), languages)
    capped = cap_per_cycle(with_cycle(passing, interval_seconds), cap)
    return encode_value(capped).select("cycle_start", "post_id", "created_at", "value")

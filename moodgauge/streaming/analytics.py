"""Stream-side analytics written as per-batch partial aggregates.

Each micro-batch writes a small partial aggregate replay-safe; readers merge
the partials.  The merge is exact for counts, exact for distinct post ids
(kept per window), uses mergeable HLL sketches for approximate distinct users
and mergeable Misra-Gries summaries for frequent hashtags, so no aggregate
state has to live in executor memory between batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodgauge.functions.time import epoch_floor, utc_day
from moodgauge.operators.keywords import tag_mentions, with_clean_text
from moodgauge.operators.sketches import merge_summaries, misra_gries
from moodgauge.operators.topk import top_k_per_group
from moodgauge.sources.messages import DECODED_COLUMNS, decode_messages
from moodgauge.streaming.sinks import batch_handler, read_batches, write_batch


def _start(stream: DataFrame, checkpoint: str, process, trigger_seconds: int | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_handler(checkpoint, process)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    return writer.start()


# Event-time window counts of topic mentions -------------------------------------------------

EVENT_PARTIAL_SCHEMA = "keyword string, window_start timestamp, post_id bigint, mentions bigint"


def start_event_time_counts(
    topic_stream: DataFrame,
    keywords: Sequence[str],
    out_path: str,
    checkpoint: str,
    window_minutes: int = 10,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Mentions per keyword and event-time window (decoded ``ts``), with no lateness cut-off."""

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        decoded = decode_messages(batch).where(F.col("reason").isNull() & F.col("ts").isNotNull())
        mentions = tag_mentions(with_clean_text(decoded.select(*DECODED_COLUMNS)), keywords)
        partial = (
            mentions.withColumn("window_start", epoch_floor(F.col("ts"), window_minutes * 60))
            .groupBy("keyword", "window_start", "post_id")
            .agg(F.count(F.lit(1)).alias("mentions"))
        )
        write_batch(partial, out_path, sid, batch_id)

    return _start(topic_stream, checkpoint, process, trigger_seconds)


def read_event_time_counts(spark: SparkSession, out_path: str, window_minutes: int = 10) -> DataFrame:
    """Merge the partials: mentions and distinct non-null post ids per keyword and window."""
    partial = read_batches(spark, out_path, EVENT_PARTIAL_SCHEMA)
    return (
        partial.groupBy("keyword", "window_start")
        .agg(F.sum("mentions").cast("bigint").alias("mentions"), F.countDistinct("post_id").alias("distinct_posts"))
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES"))
        .select("keyword", "window_start", "window_end", "mentions", "distinct_posts")
    )


# Approximate distinct authors per keyword and hour ------------------------------------------

USERS_PARTIAL_SCHEMA = "keyword string, window_start timestamp, sketch binary"


def start_distinct_users(
    feed_stream: DataFrame,
    keywords: Sequence[str],
    out_path: str,
    checkpoint: str,
    lg_config_k: int = 14,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """HLL sketch of mentioning authors per keyword and 1-hour window of ``created_at``."""
    mentions = tag_mentions(with_clean_text(feed_stream, "text", "clean"), keywords, "clean")

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        partial = (
            batch.withColumn("window_start", epoch_floor(F.col("created_at"), 3600))
            .groupBy("keyword", "window_start")
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
        )
        write_batch(partial, out_path, sid, batch_id)

    return _start(mentions.select("keyword", "created_at", "user_id"), checkpoint, process, trigger_seconds)


def read_distinct_users(spark: SparkSession, out_path: str) -> DataFrame:
    """Merge the sketches and estimate distinct authors per keyword and hour."""
    partial = read_batches(spark, out_path, USERS_PARTIAL_SCHEMA)
    return (
        partial.groupBy("keyword", "window_start")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("keyword", "window_start", F.hll_sketch_estimate("sketch").cast("double").alias("users_approx"))
    )


# Daily frequent hashtags -------------------------------------------------------------------

HASHTAG_PARTIAL_SCHEMA = "day date, hashtag string, n bigint"

# Counters kept per day; estimates are low by at most a 1/(k+1) share of the day's hashtags.
HASHTAG_COUNTERS = 1000


def start_hashtag_counts(
    feed_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    counters: int = HASHTAG_COUNTERS,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Per batch: a Misra-Gries summary of lower-cased hashtags per UTC day of ``created_at``.

    Each batch stores at most ``counters`` rows per day, so the stream's state
    stays bounded however many distinct hashtags appear.
    """

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        counts = (
            batch.select(utc_day(F.col("created_at")).alias("day"), F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .withColumn("hashtag", F.lower("hashtag"))
            .groupBy("day", "hashtag")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        write_batch(misra_gries(counts, ["day"], "hashtag", "n", counters), out_path, sid, batch_id)

    return _start(feed_stream.select("created_at", "hashtags"), checkpoint, process, trigger_seconds)


def read_top_hashtags(spark: SparkSession, out_path: str, top: int = 20, counters: int = HASHTAG_COUNTERS) -> DataFrame:
    """Merge the per-batch summaries and report the ``top`` hashtags per day."""
    merged = merge_summaries(read_batches(spark, out_path, HASHTAG_PARTIAL_SCHEMA), ["day"], "hashtag", "n", counters)
    ranked = top_k_per_group(
        merged.withColumnRenamed("n", "count_estimate"),
        ["day"],
        [F.col("count_estimate").desc(), F.col("hashtag").asc()],
        top,
        spread_col="hashtag",
    )
    return ranked.select("day", "hashtag", "count_estimate")


# First copy of each post ----------------------------------------------------------------------

DEDUPE_SCHEMA = "copy_key string, partition int, offset bigint, post_id bigint, text string"


def start_dedupe(
    topic_stream: DataFrame, out_path: str, checkpoint: str, trigger_seconds: int | None = None
) -> StreamingQuery:
    """Append each batch's first copy of every post; :func:`read_dedupe` picks the first of all.

    Nothing stored is rewritten and no state is kept between batches, so the
    cost of a batch depends on its own size only, and the result does not
    depend on the order in which copies arrive.
    """

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        accepted = decode_messages(batch).where(F.col("reason").isNull())
        # A message without a post id is no copy of any other: its position is its key.
        key = F.when(F.col("post_id").isNotNull(), F.concat(F.lit("p"), F.col("post_id").cast("string"))).otherwise(
            F.concat_ws(":", F.lit("m"), F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        )
        write_batch(_first_copies(accepted.withColumn("copy_key", key)), out_path, sid, batch_id)

    return _start(topic_stream, checkpoint, process, trigger_seconds)


def read_dedupe(spark: SparkSession, out_path: str) -> DataFrame:
    """The copy of each post with the lowest (partition, offset)."""
    return _first_copies(read_batches(spark, out_path, DEDUPE_SCHEMA)).drop("copy_key")


def _first_copies(messages: DataFrame) -> DataFrame:
    """Per ``copy_key`` the message with the lowest (partition, offset)."""
    message = F.struct("partition", "offset", "post_id", "text")
    first = F.min_by(message, F.struct("partition", "offset")).alias("first")
    return messages.groupBy("copy_key").agg(first).select("copy_key", "first.*")

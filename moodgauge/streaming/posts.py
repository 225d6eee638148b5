"""Post tables: latest version per post (appended per batch) and the raw feed landed by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodgauge.sources.feed import latest_post_versions, quarantined_feed_rows, valid_feed_rows
from moodgauge.sources.tables import FEED_COLUMNS, SCHEMAS
from moodgauge.streaming.sinks import batch_handler, read_batches, read_folder, write_batch


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of every post in the table at ``path``."""
    return latest_post_versions(read_batches(spark, path, SCHEMAS["feed_posts"]).select(*FEED_COLUMNS))


def append_posts(batch: DataFrame, path: str, sid: str, batch_id: int) -> None:
    """Add the latest version of each post in ``batch`` to the table at ``path``.

    Stored posts are not rewritten: :func:`read_posts` picks the version
    fetched last.  Repeating a batch changes nothing.
    """
    write_batch(latest_post_versions(batch), path, sid, batch_id)


def start_post_upserts(feed_stream: DataFrame, path: str, checkpoint: str, trigger_seconds: int | None = None) -> StreamingQuery:
    """Add every micro-batch of the feed to the post table."""

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        append_posts(batch, path, sid, batch_id)

    writer = feed_stream.writeStream.foreachBatch(batch_handler(checkpoint, process)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    return writer.start()


def land_by_day(feed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Land valid feed rows partitioned by UTC day of creation; quarantine rows without text.

    Re-landing replaces only the days present in ``feed``.  The rebalance hint
    lets adaptive execution size the files of each day instead of sending a
    whole day to one task.
    """
    for rows, path in ((valid_feed_rows(feed), table_path), (quarantined_feed_rows(feed), quarantine_path)):
        (
            rows.hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(path)
        )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed with its ``day`` partition column."""
    return read_folder(spark, path, SCHEMAS["feed_posts"] + ", day date").select(*FEED_COLUMNS, "day")

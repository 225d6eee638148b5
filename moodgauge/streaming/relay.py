"""The relay stream: raw feed in, capped JSON topic messages out.

Every micro-batch stages the posts that pass the filters.  A cycle's messages
are released once the cycle is complete: in a live run a stated delay after its
end, and in a run over stored data when all input has been read.  A live run
tells the time by the posts' own times and goes on by a clock while the feed is
silent, so the last posts are sent as well.  A release keeps the first ``cap`` posts of each cycle.  A post that
arrives after the release of its cycle takes one of the slots left there.

Messages are only ever added.  Each release is one partition of the output
folder, so a reader that streams the folder sees every message once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodgauge import config
from moodgauge.operators import relay
from moodgauge.streaming.sinks import batch_handler, read_batches, stream_id, write_batch

# ``partition``/``offset``/``timestamp`` give each message a position on the
# relay topic like a broker would.
RELAY_SCHEMA = (
    "cycle_start timestamp, rank int, post_id bigint, created_at timestamp, "
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, cycle bigint"
)

STAGED_COLUMNS = [
    "post_id", "created_at", "fetched_at", "user_id", "user_handle", "lang", "text", "hashtags",
    "cycle_start", "cycle", "cycle_hour",
]
STAGED_SCHEMA = (
    "post_id bigint, created_at timestamp, fetched_at timestamp, user_id bigint, user_handle string, lang string, "
    "text string, hashtags array<string>, cycle_start timestamp, cycle bigint, cycle_hour bigint, arrived_at timestamp"
)

# Slots used per release and cycle.  One row without a cycle says from which
# cycle on the release left posts waiting.
RELEASES_SCHEMA = "cycle bigint, slots bigint, open_from bigint"

BEFORE_ALL_CYCLES = -(2**62)


@dataclass(frozen=True)
class Relay:
    """A relay's filters, cap and folders.

    ``publish``, when given, receives the messages of each release (for a sink
    such as a Kafka topic) before the release counts as done.  If it fails, the
    next run hands over the same messages again: at least once, never less.
    Posts without a creation time share one cycle of their own.
    """

    terms: Sequence[str]
    languages: Sequence[str]
    out_path: str
    staging_path: str
    checkpoint: str
    cap: int = config.INGEST_CAP
    interval_seconds: int = config.INGEST_INTERVAL_SECONDS
    topic: str = "relay"
    publish: Callable[[DataFrame], None] | None = None

    def start(self, feed_stream: DataFrame, trigger_seconds: int, delay_seconds: int) -> StreamingQuery:
        """Relay live; a cycle is released ``delay_seconds`` after its end, whether or not more posts arrive."""

        def process(batch: DataFrame, batch_id: int, sid: str) -> None:
            now = batch.agg(F.max(F.unix_seconds("arrived_at"))).first()[0]
            self._stage(batch.where("cycle IS NOT NULL"), batch_id, sid)
            self._release(batch.sparkSession, sid, batch_id, delay_seconds, now)

        writer = self._writer(feed_stream, process, ticking=True)
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def run(self, feed_stream: DataFrame) -> None:
        """Relay all stored posts, then release every cycle and stop."""
        spark = feed_stream.sparkSession
        self._release_staged(spark, begun_only=True)
        self._writer(feed_stream, self._stage).trigger(availableNow=True).start().awaitTermination()
        self._release_staged(spark)

    def _writer(self, feed_stream: DataFrame, process, ticking: bool = False):
        # Readers may start before the first release.
        empty = feed_stream.sparkSession.createDataFrame([], f"{RELAY_SCHEMA}, stream_id string, batch_id bigint")
        empty.write.mode("append").partitionBy("stream_id", "batch_id").parquet(self.out_path)
        passing = relay.language_filter(relay.term_filter(feed_stream, self.terms), self.languages)
        cycles = (
            relay.with_cycle(passing, self.interval_seconds)
            .withColumn("cycle", F.coalesce(F.unix_seconds("cycle_start"), F.lit(0)))
            .withColumn("cycle_hour", F.col("cycle") - F.pmod(F.col("cycle"), F.lit(3600)))
        )
        rows = cycles.select(*STAGED_COLUMNS, F.current_timestamp().alias("arrived_at"))
        if ticking:
            # A row without a cycle every second: batches then run also while no posts arrive.
            ticks = feed_stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
            empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in STAGED_COLUMNS]
            rows = rows.unionByName(ticks.select(*empty, F.current_timestamp().alias("arrived_at")))
        return (
            rows.writeStream.foreachBatch(batch_handler(self.checkpoint, process))
            .option("checkpointLocation", self.checkpoint)
        )

    def _stage(self, batch: DataFrame, batch_id: int, sid: str) -> None:
        write_batch(batch, f"{self.staging_path}/posts", sid, batch_id, by=("cycle_hour",))

    def _staged(self, spark: SparkSession, sid: str) -> DataFrame:
        return read_batches(spark, f"{self.staging_path}/posts", STAGED_SCHEMA).where(F.col("stream_id") == sid)

    def _releases(self, spark: SparkSession, sid: str) -> DataFrame:
        return read_batches(spark, f"{self.staging_path}/releases", RELEASES_SCHEMA).where(F.col("stream_id") == sid)

    def _released(self, spark: SparkSession, sid: str) -> DataFrame:
        return read_batches(spark, self.out_path, RELAY_SCHEMA).where(F.col("stream_id") == sid)

    def _release_staged(self, spark: SparkSession, begun_only: bool = False) -> None:
        """Release all staged posts, or only finish a release that was interrupted."""
        try:
            sid = stream_id(spark, self.checkpoint)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return
        if not begun_only:
            self._release(spark, sid, None, -self.interval_seconds)
            return
        last = self._released(spark, sid).agg(F.max("batch_id")).first()[0]
        if last is not None and self._releases(spark, sid).where(F.col("batch_id") >= last).isEmpty():
            self._release(spark, sid, last, -self.interval_seconds)

    def _release(self, spark: SparkSession, sid: str, batch_id: int | None, delay_seconds: int, now: int | None = None) -> None:
        """Write, publish and record the messages of the cycles complete after batch ``batch_id``.

        Without a ``batch_id`` it is the last staged batch, unless that one is released already.
        The feed's time is that of its newest post, plus what has passed from
        its arrival until ``now``.
        """
        earlier, staged = self._releases(spark, sid), self._staged(spark, sid)
        if batch_id is not None:
            earlier, staged = earlier.where(F.col("batch_id") < batch_id), staged.where(F.col("batch_id") <= batch_id)
        done = earlier.agg(F.max("open_from").alias("open_from"), F.max("batch_id").alias("batch_id")).first()
        done_until = BEFORE_ALL_CYCLES if done.open_from is None else done.open_from
        done_batch = -1 if done.batch_id is None else done.batch_id

        arrived = F.col("batch_id") > done_batch
        # This condition reads partition columns only, so old hours are not scanned.
        recent = staged.where(arrived | (F.col("cycle_hour") > done_until - 3600))
        written = F.coalesce(F.unix_seconds("created_at"), "cycle")
        waiting = arrived | (F.col("cycle") >= done_until)
        # All that is asked about the staged posts, in one scan.
        seen = recent.agg(
            F.max(F.struct(written.alias("at"), (-F.unix_seconds("arrived_at")).alias("before"))).alias("newest"),
            F.min(F.when(waiting, F.col("cycle"))).alias("first_cycle"), F.max("batch_id").alias("batch_id"),
        ).first()
        newest = seen.newest
        if newest is None:
            return
        any_arrived = seen.batch_id > done_batch
        if batch_id is None and not any_arrived:
            return
        batch_id = seen.batch_id if batch_id is None else batch_id
        feed_time = newest.at if now is None or newest.before is None else newest.at + max(0, now + newest.before)
        open_from = max(done_until, (feed_time - delay_seconds) // self.interval_seconds * self.interval_seconds)
        none_ready = seen.first_cycle is None or seen.first_cycle >= open_from
        if none_ready and (now is not None or not any_arrived):
            return
        ready = recent.where(waiting & (F.col("cycle") < open_from))
        # A repeated release keeps the messages it has already written.
        messages = self._released(spark, sid).where(F.col("batch_id") == batch_id)
        if messages.isEmpty():
            write_batch(self._messages(ready.select(*STAGED_COLUMNS), earlier), self.out_path, sid, batch_id)
            messages = self._released(spark, sid).where(F.col("batch_id") == batch_id)
        if self.publish is not None:
            self.publish(messages.drop("stream_id", "batch_id"))
        slots = messages.groupBy("cycle").agg(F.count(F.lit(1)).alias("slots")).withColumn("open_from", F.lit(open_from))
        mark = spark.createDataFrame([(None, 0, open_from)], RELEASES_SCHEMA)
        write_batch(slots.unionByName(mark), f"{self.staging_path}/releases", sid, batch_id)

    def _messages(self, posts: DataFrame, earlier: DataFrame) -> DataFrame:
        """The first posts of each cycle, up to the slots that earlier releases left, as topic messages."""
        used = earlier.where(F.col("cycle").isNotNull()).groupBy("cycle").agg(F.sum("slots").cast("int").alias("used"))
        ranked = relay.cap_per_cycle(posts, self.cap).join(used, "cycle", "left")
        ranked = ranked.withColumn("rank", F.col("rank") + F.coalesce("used", F.lit(0))).where(F.col("rank") <= self.cap)
        return relay.encode_value(ranked).select(
            "cycle_start",
            "rank",
            "post_id",
            "created_at",
            F.lit(self.topic).alias("topic"),
            F.lit(0).alias("partition"),
            (F.col("cycle") / F.lit(self.interval_seconds) * F.lit(self.cap) + F.col("rank") - F.lit(1)).cast("bigint").alias("offset"),
            F.col("created_at").alias("timestamp"),
            F.lit(None).cast("binary").alias("key"),
            "value",
            "cycle",
        )

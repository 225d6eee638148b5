"""The relay only adds messages: failed publishes, late posts, new checkpoints and live runs."""

import datetime as dt
import os
import time

import pytest

from moodgauge.sources.tables import SCHEMAS, stream_table
from moodgauge.streaming import relay as relay_stream
from moodgauge.streaming.relay import Relay

START = dt.datetime(2026, 5, 4, 12, 0)


def _add_posts(spark, folder, posts):
    """Store made-up posts, given as (id, seconds after the start), as one more file of the feed."""
    rows = [
        (i, START + dt.timedelta(seconds=s), START, 1, "made-up", "en", "a comey post", None, None, None, "test", 0, None)
        for i, s in posts
    ]
    spark.createDataFrame(rows, SCHEMAS["feed_posts"]).coalesce(1).write.mode("append").parquet(f"{folder}/feed_posts.parquet")


def _relay(folder, **settings):
    return Relay(["comey"], ["en"], **{
        "out_path": f"{folder}/topic_messages.parquet", "staging_path": f"{folder}/staging",
        "checkpoint": f"{folder}/checkpoint", "cap": 3, **settings,
    })


def _ids(df):
    return sorted(r.post_id for r in df.select("post_id").collect())


def _read_as_stream(spark, folder):
    """How many messages a stream over the topic folder has seen since its last run."""
    seen = []
    stream_table(spark, folder, "topic_messages").writeStream.foreachBatch(
        lambda df, _: seen.append(df.count())
    ).option("checkpointLocation", f"{folder}/reader").trigger(availableNow=True).start().awaitTermination()
    return sum(seen)


def test_failed_publish_is_repeated_and_readers_see_each_message_once(spark, tmp_path):
    folder = str(tmp_path)
    _add_posts(spark, folder, [(1, 0), (2, 1), (3, 130)])
    feed = stream_table(spark, folder, "feed_posts")

    def refuse(messages):
        raise ConnectionError("broker away")

    with pytest.raises(ConnectionError):
        _relay(folder, publish=refuse).run(feed)
    assert _read_as_stream(spark, folder) == 3
    sent = []
    keep = _relay(folder, publish=lambda df: sent.extend(_ids(df)))
    keep.run(feed)
    assert sent == [1, 2, 3]
    keep.run(feed)
    assert sent == [1, 2, 3]
    assert _read_as_stream(spark, folder) == 0


def test_late_posts_take_the_slots_left_and_old_messages_stay(spark, tmp_path):
    folder = str(tmp_path)
    sent = []
    relay = _relay(folder, publish=lambda df: sent.append(_ids(df)))
    _add_posts(spark, folder, [(1, 50), (2, 60), (3, 130)])
    relay.run(stream_table(spark, folder, "feed_posts"))
    _add_posts(spark, folder, [(4, 0), (5, 1), (6, 131)])
    relay.run(stream_table(spark, folder, "feed_posts"))
    assert sent == [[1, 2, 3], [4, 6]]
    out = spark.read.parquet(relay.out_path)
    assert {(r.cycle_start, r["rank"]) for r in out.collect()} == {
        (START, 1), (START, 2), (START, 3), (START + dt.timedelta(seconds=120), 1), (START + dt.timedelta(seconds=120), 2),
    }
    assert out.select("offset").distinct().count() == 5


def test_new_checkpoint_erases_nothing(spark, tmp_path):
    folder = str(tmp_path)
    _add_posts(spark, folder, [(1, 0), (2, 1)])
    feed = stream_table(spark, folder, "feed_posts")
    _relay(folder).run(feed)
    _relay(folder, checkpoint=f"{folder}/second").run(feed)
    assert _ids(spark.read.parquet(f"{folder}/topic_messages.parquet")) == [1, 1, 2, 2]


def test_cycles_split_over_batches_are_capped_as_a_whole(spark, tmp_path):
    folder = str(tmp_path)
    for posts in ([(1, 50), (2, 60)], [(3, 5), (4, 6)]):
        _add_posts(spark, folder, posts)
    _relay(folder).run(stream_table(spark, folder, "feed_posts", files_per_trigger=1))
    assert _ids(spark.read.parquet(f"{folder}/topic_messages.parquet")) == [1, 3, 4]


def test_a_stored_run_asks_for_the_staged_posts_once(spark, tmp_path, monkeypatch):
    folder, asked, read_batches = str(tmp_path), [], relay_stream.read_batches
    monkeypatch.setattr(relay_stream, "read_batches", lambda spark, path, schema: asked.append(path) or read_batches(spark, path, schema))
    # Repeated posts, and one without a creation time.
    _add_posts(spark, folder, [(1, 0), (1, 0), (2, 130)])
    untimed = spark.read.schema(SCHEMAS["feed_posts"]).parquet(f"{folder}/feed_posts.parquet").where("post_id = 2")
    untimed.selectExpr("3L AS post_id", "CAST(NULL AS TIMESTAMP) AS created_at", *untimed.columns[2:]).write.parquet(f"{folder}/untimed")
    spark.read.parquet(f"{folder}/untimed").write.mode("append").parquet(f"{folder}/feed_posts.parquet")
    _relay(folder).run(stream_table(spark, folder, "feed_posts"))
    assert asked.count(f"{folder}/staging/posts") == 1
    assert _ids(spark.read.parquet(f"{folder}/topic_messages.parquet")) == [1, 1, 2, 3]


def _until(query, condition):
    """Wait for a live query; its clock ticks on, so it never runs out of input."""
    for _ in range(300):
        if condition():
            return True
        if query.exception():
            raise query.exception()
        time.sleep(0.2)
    return False


def _staged(spark, relay):
    posts = f"{relay.staging_path}/posts"
    return spark.read.parquet(posts).count() if os.path.isdir(posts) and any("=" in name for name in os.listdir(posts)) else 0


def test_live_relay_waits_for_a_cycle_to_be_complete(spark, tmp_path):
    folder = str(tmp_path)
    sent = []
    relay = _relay(folder, interval_seconds=1200, publish=lambda df: sent.extend(_ids(df)))
    _add_posts(spark, folder, [(1, 10), (2, 1250)])
    query = relay.start(stream_table(spark, folder, "feed_posts"), trigger_seconds=1, delay_seconds=600)
    try:
        assert _until(query, lambda: _staged(spark, relay) == 2) and sent == []
        _add_posts(spark, folder, [(3, 5), (4, 1810)])
        assert _until(query, lambda: sorted(sent) == [1, 3])
        _add_posts(spark, folder, [(5, 4000)])
        assert _until(query, lambda: sorted(sent) == [1, 2, 3, 4])
    finally:
        query.stop()


def test_live_relay_sends_the_last_posts_of_a_silent_feed(spark, tmp_path):
    folder = str(tmp_path)
    sent = []
    relay = _relay(folder, interval_seconds=2, publish=lambda df: sent.extend(_ids(df)))
    _add_posts(spark, folder, [(1, 0)])
    query = relay.start(stream_table(spark, folder, "feed_posts"), trigger_seconds=1, delay_seconds=3)
    try:
        assert _until(query, lambda: sent == [1])
        _add_posts(spark, folder, [(2, 100)])
        assert _until(query, lambda: sent == [1, 2])
        # Batches of the clock alone leave no folders behind.
        releases = lambda: len(list((tmp_path / "staging" / "releases").glob("stream_id=*/batch_id=*/*.parquet")))
        assert _until(query, lambda: releases() >= 2)
        time.sleep(3)
        assert releases() == 2
    finally:
        query.stop()
